"""Tests for sentence-level deduplication, checked against a brute-force reference."""

import random
import textwrap

import pytest

from cabstand.llm.sentence_dedup import PassageThresholds, remove_repeated_sentences
from cabstand.operators import lookup
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    sentences,
    make_df,
    with_clashing_columns,
    generate_words,
)


def brute_force_dedup(corpus, size):
    """Scan all sentence spans in corpus order and drop duplicates that meet the thresholds."""
    seen, results = set(), []
    for doc in corpus:
        dropped_indices = set()
        for start in range(len(doc)):
            for end in range(start + 1, len(doc) + 1):
                span = tuple(doc[start:end])
                n_words = len(" ".join(span).split())
                meets_minimums = (
                    len(span) >= size.sentences and n_words >= size.min_words
                )
                if span in seen and (meets_minimums or n_words >= size.ample_words):
                    dropped_indices.update(range(start, end))
                seen.add(span)
        results.append(
            " ".join(
                sentence for i, sentence in enumerate(doc) if i not in dropped_indices
            )
        )
    return results


@pytest.mark.parametrize(("partitions", "broadcast_limit"), [(1, 2**20), (5, 0)])
def test_matches_brute_force(spark, monkeypatch, partitions, broadcast_limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(2)
    sentence_pool = [
        sentences(1, length, length)[0] for length in (1, 2, 3, 5, 8, 13, 16, 21, 34)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(80)]
    docs_df = make_documents_df(spark, map(" ".join, corpus)).repartition(partitions)
    assert collect_ordered_column(
        remove_repeated_sentences(docs_df), "text"
    ) == brute_force_dedup(corpus, PassageThresholds())


def test_keeps_first_occurrence_ignoring_case_and_whitespace(spark):
    passage = generate_text(4, 0)
    prefix = generate_text(2, 1)
    suffix = generate_text(2, 2)
    reformatted = passage.upper().replace(" ", "  ")
    texts = [
        passage,
        f"{prefix}\n{reformatted} {suffix}",
        f"{suffix} {passage}",
        prefix,
    ]
    deduped_df = remove_repeated_sentences(make_documents_df(spark, texts))
    assert collect_ordered_column(deduped_df, "text") == [
        passage,
        f"{prefix}\n{suffix}",
        suffix,
        prefix,
    ]
    assert collect_ordered_column(deduped_df, "removed_chars") == [
        0,
        len(reformatted),
        len(passage),
        0,
    ]
    [(start, end)] = collect_ordered_column(deduped_df, "removed_spans")[1]
    assert texts[1][start:end] == reformatted


@pytest.mark.parametrize("sentence_words", [4, 13, 20, 26, 45, 200])
def test_detects_fifty_word_duplicates_at_any_offset(spark, sentence_words):
    passages, sources, duplicates = [], [], []
    for start in range(60):
        source = " ".join(sentences(200 // sentence_words, start, sentence_words))
        passage = " ".join(source.split()[start : start + 50])
        passages.append(passage)
        sources.append(source)
        duplicates.append(
            " ".join(
                [
                    *generate_words(30, f"before {start}"),
                    passage,
                    *generate_words(30, f"by {start}"),
                ]
            )
        )
    deduped_df = remove_repeated_sentences(
        make_documents_df(spark, sources + duplicates)
    )
    spans_by_doc = collect_ordered_column(deduped_df, "removed_spans")
    assert not any(spans_by_doc[: len(sources)])
    for passage, duplicate, spans in zip(
        passages, duplicates, spans_by_doc[len(sources) :]
    ):
        assert spans and all(
            start < end and duplicate[start:end] in passage for start, end in spans
        )


def test_detects_unpunctuated_duplicate_with_different_line_wrapping(spark):
    passage = " ".join(generate_words(300, 0))
    texts = [textwrap.fill(passage, 72), textwrap.fill(passage, 1_000)]
    first, second = collect_ordered_column(
        remove_repeated_sentences(make_documents_df(spark, texts)), "text"
    )
    assert first == texts[0]
    assert len(second.split()) <= 20


def test_short_sentence_with_one_changed_word_is_kept_intact(spark):
    original = sentences(21, 0, length=15)
    changed = original[10].replace(original[10].split()[7], "other")
    texts = [" ".join(original), " ".join([*original[:10], changed, *original[11:]])]
    deduped_df = remove_repeated_sentences(make_documents_df(spark, texts))
    assert collect_ordered_column(deduped_df, "text") == [texts[0], changed]


def test_partial_sentence_removal_is_independent_of_partitioning(spark):
    word_pool = generate_words(400, 0)
    rng = random.Random(3)
    texts = [
        " ".join(word_pool[rng.randrange(340) :][: rng.randrange(90)])
        for _ in range(60)
    ]
    single_partition, multi_partition = (
        collect_ordered_column(
            remove_repeated_sentences(
                make_documents_df(spark, texts).repartition(num_partitions)
            ),
            "text",
        )
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition != texts


def test_handles_edge_case_rows(spark):
    passage = generate_text(4, 0)
    long_text = generate_text(8_000, 1)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, " \n "),
    ]
    rows += [(5, f"{long_text} {passage}"), (6, passage), (6, passage), (1, passage)]
    deduped_df = remove_repeated_sentences(with_clashing_columns(make_df(spark, rows)))
    expected = [(None, ""), *rows[1:6], (5, long_text), (6, ""), (6, ""), (1, passage)]
    actual = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_clashing_columns_preserved(deduped_df)
    assert remove_repeated_sentences(make_df(spark, [])).collect() == []
    assert collect_ordered_column(
        remove_repeated_sentences(make_documents_df(spark, ["", None])), "text"
    ) == ["", None]


def test_keeps_passage_once_when_different_texts_share_an_id(spark):
    rows = [(7, f"{generate_text(2, seed)} {generate_text(4, 0)}") for seed in (1, 2)]
    removed_chars = collect_ordered_column(
        remove_repeated_sentences(make_df(spark, rows)), "removed_chars"
    )
    assert sorted(removed_chars) == [0, len(generate_text(4, 0))]
