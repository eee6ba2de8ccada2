"""Test the built-in corpus reports on the sample tables against SQL or brute-force results."""

import hashlib
import math
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from cabstand.llm import queries, queries_sql
from cabstand.sources.tables import table_path
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import collect_ordered_column
from tests.llm.test_near_dedup import brute_force_cluster_ids


def read_document_texts(data_dir):
    return list(
        pd.read_parquet(table_path(data_dir, "documents")).sort_values("doc_id").text
    )


@pytest.fixture(scope="module")
def texts(small_tables):
    return read_document_texts(small_tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.url_verdicts, queries_sql.URL_RULE_MATCHES, id="urls"),
        pytest.param(
            queries.repetition_report, queries_sql.REPETITION_COUNTS, id="repetition"
        ),
    ],
)
def test_report_matches_sql(spark, small_tables, query, sql):
    expected = run_sql(sql, small_tables)
    assert_same_rows(
        query(spark, small_tables).select(*expected.column_names), expected
    )


def test_packing_is_within_one_percent_of_lower_bound(
    spark, small_tables, texts, tokenizer
):
    packed_pdf = (
        queries.packed_pieces(spark, small_tables).toPandas().sort_values("offset")
    )
    ids = [np.array([*tokenizer.encode(text).ids, 2], "<u4") for text in texts]
    assert list(packed_pdf.groupby("doc_id").length.sum()) == list(map(len, ids))
    for piece in packed_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == packed_pdf.offset + packed_pdf.length
    ).all() and end_offsets.max() == 1024
    assert packed_pdf.sequence_id.nunique() <= math.ceil(
        1.01 * packed_pdf.length.sum() / 1024
    )


def test_near_duplicate_clusters_match_brute_force(spark, small_tables, texts):
    assert collect_ordered_column(
        queries.near_duplicates(spark, small_tables), "class_id"
    ) == brute_force_cluster_ids(texts)


def test_sentence_dedup_empties_later_duplicates_and_preserves_most_documents(
    spark, small_tables, texts
):
    cleaned_texts = collect_ordered_column(
        queries.repeated_sentences(spark, small_tables), "text"
    )
    duplicate_indices = [
        n
        for n, text in enumerate(texts)
        if text in texts[:n] and len(text.split()) >= 30
    ]
    assert duplicate_indices and not any(cleaned_texts[n] for n in duplicate_indices)
    assert sum(map(str.__eq__, cleaned_texts, texts)) > 0.75 * len(texts)


def test_contamination_matches_brute_force_substring_search(spark, small_tables, texts):
    items = pd.read_parquet(table_path(small_tables, "benchmark")).text
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    flagged_df = queries.benchmark_contamination(spark, small_tables)
    assert collect_ordered_column(flagged_df, "contaminated") == expected


def test_quality_model_has_high_held_out_recall_for_both_classes(spark, medium_tables):
    labels_pdf = pd.read_parquet(table_path(medium_tables, "labels"))
    scored_pdf = queries.quality_scores(spark, medium_tables).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.85
