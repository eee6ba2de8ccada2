"""Test repetition metrics against brute force, and the filter at its threshold boundaries."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cabstand.llm.repetition import (
    RepetitionLimits,
    drop_repetitive,
    flag_repetition,
    suffix_array,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    make_df,
    with_clashing_columns,
    generate_words,
)


def find_repeated_windows(tokens, width):
    windows = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
    counts = Counter(windows)
    return [i for i, window in enumerate(windows) if counts[window] > 1]


def brute_force_repetition_stats(text):
    tokens = re.findall(r"[^\x20\x09-\x0d]+", text)
    repeated_positions = {
        start + offset
        for start in find_repeated_windows(tokens, 5)
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    widths = [
        width for width in range(5, len(tokens)) if find_repeated_windows(tokens, width)
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(tokens[i]) for i in repeated_positions),
        "longest_repeat": max(widths, default=0),
    }


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_sorts_suffixes_and_computes_lcp(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert list(order) == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    for first, second, length in zip(order, order[1:], lcp):
        assert symbols[first : first + length] == symbols[second : second + length]
        assert symbols[first + length] != symbols[second + length]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a b ",
        "é # ",
        "😀\t",
        "\n",
        "\r\n",
        "<b>\x0b",
        "\0 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    for row in flag_repetition(make_documents_df(spark, texts)).collect():
        expected = brute_force_repetition_stats(row.text)
        assert {name: row[name] for name in expected} == expected


def test_spans_merge_overlapping_repeats_and_do_not_cross_documents(spark):
    repeat = "é b c d e f"
    text = f"{repeat} x {repeat} y b c d e f"
    rows = flag_repetition(
        make_documents_df(spark, [text, text], partitions=1)
    ).collect()
    for row in rows:
        assert [text[start:end] for start, end in row.repeat_spans] == [
            repeat,
            repeat,
            repeat[2:],
        ]
        assert (row.n_maximal_repeats, row.longest_repeat) == (3, 6)


def test_limits_are_inclusive(spark):
    def make_text(repeated_words, n_unique_words):
        return " ".join(
            [
                *repeated_words,
                *(f"w{n:03}" for n in range(n_unique_words)),
                *repeated_words,
            ]
        )

    short_words = [f"r{n:03}" for n in range(8)]
    long_words = [f"{n}" * 30 for n in range(5)]
    texts = [
        make_text(short_words[:5], 40),
        make_text(short_words[:5], 39),
        make_text(long_words, 40),
        make_text(short_words[:7], 90),
    ]
    texts += [make_text(short_words, 90), make_text([], 10), make_text([], 9)]
    flagged_df = flag_repetition(
        make_documents_df(spark, texts), RepetitionLimits(max_repeat_words=7)
    )
    assert collect_ordered_column(flagged_df, "base_failed") == [
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert collect_ordered_column(flagged_df, "kept") == [
        True,
        False,
        False,
        True,
        False,
        True,
        False,
    ]


def test_handles_edge_cases(spark):
    long_text = " ".join(generate_words(60_000, 1))
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, f"{long_text} {long_text[:150_000]}"),
        (4, "ha " * 50_000),
    ]
    rows += [
        (None, generate_text(5, 1)),
        (5, generate_text(5, 2)),
        (5, generate_text(5, 2)),
    ]
    filtered_df = drop_repetitive(with_clashing_columns(make_df(spark, rows)))
    assert Counter(row.doc_id for row in filtered_df.collect()) == {2: 1, None: 1, 5: 2}
    assert_clashing_columns_preserved(filtered_df)
    assert_clashing_columns_preserved(
        flag_repetition(with_clashing_columns(make_df(spark, rows[:2]))), ["kept"]
    )
    assert flag_repetition(make_df(spark, [])).collect() == []
