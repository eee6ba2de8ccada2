"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import pyarrow as pa
import pytest

from cabstand.llm.decontamination import drop_contaminated, flag_contamination
from cabstand.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize_texts
from cabstand.operators import lookup
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    make_df,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour and gives {3} {4} to {1}. Later {1} bakes bread and hands some of it"
    " to {5}. How much flour does {5} still own when {6} has finished?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", "Tom", 12, 5, "kg", "Mara", "Tom")


def test_numbers_names_and_units_become_typed_slots():
    sentence = "The Mary Jane paid $1,200.50 for twenty-five 3m rods"
    tokens_with_names, caseless_tokens = tokenize_texts(pa.array([sentence]))
    assert list(tokens_with_names.types) == [
        WORD,
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        WORD,
    ]
    assert NAME not in caseless_tokens.types


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_flags_copies_with_consistent_slots(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
    cases = {
        ORIGINAL_QUESTION: (True, False),
        ORIGINAL_QUESTION.upper().replace(" ", "!! "): (True, False),
        ORIGINAL_QUESTION.lower().replace(".", "\n"): (True, False),
        QUESTION_TEMPLATE.format(
            "Ann Lee", "Raj", "forty", 2.5, "pounds", "Ann Lee", "Raj"
        ): (True, True),
        QUESTION_TEMPLATE.format("Ann", "Raj", 7, 2, "cups", "Zoe", "Kim"): (
            False,
            False,
        ),
        " ".join(ORIGINAL_QUESTION.split()[10:23]): (True, False),
        " ".join(ORIGINAL_QUESTION.split()[10:20]): (False, False),
        "Mara buys 12 kg of nails, and Tom sells 5 kg of screws to a builder.": (
            False,
            False,
        ),
    }
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(3, 1)} then {text} and {generate_text(3, 2)}"
            for text in cases
        ],
    )
    flagged_df = flag_contamination(
        docs_df,
        make_df(spark, [(4, ORIGINAL_QUESTION), (5, generate_text(4, 9))], ITEM_SCHEMA),
    )
    actual = zip(
        collect_ordered_column(flagged_df, "contaminated"),
        collect_ordered_column(flagged_df, "reparameterised"),
    )
    assert list(actual) == list(cases.values())
    assert collect_ordered_column(flagged_df, "item_ids") == [
        [4] * is_contaminated for is_contaminated, _ in cases.values()
    ]


def test_matches_brute_force_substring_search(spark):
    items = [generate_text(1 + n % 3, f"item {n}") for n in range(30)] + [
        "which river feeds this lake"
    ]
    texts = [
        f"{generate_text(4, n)} {items[n % 31] * (n % 3 == 0)} {generate_text(2, -n)}"
        for n in range(150)
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, texts), make_df(spark, enumerate(items), ITEM_SCHEMA)
    )
    expected = [[n for n, item in enumerate(items) if item in text] for text in texts]
    assert collect_ordered_column(flagged_df, "item_ids") == expected


def test_handles_edge_cases(spark):
    null_id_item = generate_text(3, 5)
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
        (4, "7 8 9"),
        (None, null_id_item),
    ]
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    rows = [
        (0, None),
        (1, ""),
        (2, "7 8 9"),
        (3, f"{generate_text(8_000, 1)} {ORIGINAL_QUESTION}"),
        (4, null_id_item),
    ]
    rows += [
        (None, ORIGINAL_QUESTION),
        (None, "fine"),
        (5, "fine"),
        (5, "fine"),
        (5, ORIGINAL_QUESTION),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted((row.doc_id for row in clean_df.collect()), key=str) == [
        0,
        1,
        2,
        5,
        5,
        None,
    ]
    assert_clashing_columns_preserved(clean_df)
    unflagged_df = flag_contamination(docs_df, make_df(spark, [], ITEM_SCHEMA))
    assert [row.contaminated for row in unflagged_df.collect()] == [False] * len(rows)
    assert_clashing_columns_preserved(unflagged_df)
    assert flag_contamination(make_df(spark, []), benchmark_df).collect() == []
    blank_items_df = make_df(spark, items[2:4], ITEM_SCHEMA)
    assert (
        drop_contaminated(make_documents_df(spark, ["", None]), blank_items_df).count()
        == 2
    )
