"""Tests for the corpus pipeline stages on documents with injected defects. The secret is fake."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from cabstand.llm.packing import assemble_sequences
from cabstand.scratch import materialize
from cabstand.sources.tables import load_table, table_path
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    make_df,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(3, "question")
SECRET_TEXT_TEMPLATE = f"{generate_text(9, 6)} token = {{}}"

TEXTS = [
    (0, generate_text(30, 0)),
    (0, generate_text(30, 0)),
    (1, replace_random_words(generate_text(30, 0), 2, 1)),
    (2, generate_text(2, 2) * 9),
    (3, None),
    (4, ""),
    (5, f"{generate_text(9, 5)} {QUESTION}"),
    (6, SECRET_TEXT_TEMPLATE.format("not-a-real-one")),
    (7, generate_text(5_000, 7)),
    (None, generate_text(9, 8)),
]


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(table_path(folder, "documents"))
    make_df(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        table_path(folder, "benchmark")
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


def test_each_stage_takes_effect_and_preserves_schema(spark, folder, tokenizer):
    docs_df = original_df = load_table(spark, folder, "documents")
    expected_ids_by_stage = [
        [0, 0, 1, 5, 6, 7, None],
        [0, 5, 6, 7, None],
        [0, 6, 7, None],
        [0, 6, 7, None],
    ]
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == original_df.dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == expected

    redacted = SECRET_TEXT_TEMPLATE.format("[SECRET]")
    assert docs_df.filter("doc_id = 6").select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )
    [piece] = pack_stage(spark, docs_df, folder).filter("doc_id = 6").collect()
    assert piece.ids_crc32 == zlib.crc32(
        np.array([*tokenizer.encode(redacted).ids, 2], "<u4")
    )


@pytest.fixture(scope="module")
def packed(spark, folder):
    return corpus_pipeline.run(spark, folder)


def test_run_packs_documents_that_pass_all_stages(packed):
    assert {row.doc_id for row in packed.collect()} == {0, 6, 7, None}


def test_assembled_sequences_match_tokenized_cleaned_texts(packed, tokenizer):
    assembled_rows = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    }
    assert max(map(len, sequences.values())) == 1024

    token_ids_by_doc = defaultdict(list)
    for piece in packed.orderBy("piece").collect():
        token_ids_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    texts = dict(TEXTS) | {6: SECRET_TEXT_TEMPLATE.format("[SECRET]")}
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(texts[doc_id]).ids, 2] for doc_id in (0, 6, 7, None)
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
