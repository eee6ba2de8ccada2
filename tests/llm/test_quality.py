"""Test k-NN quality scores against brute force, and classification accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm.quality import (
    KnnQualityModel,
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from cabstand.llm.terms import term_counts
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    make_df,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(text, mode):
    """Corrupt the text by uppercasing it, inserting symbols or repeating words, depending on ``mode``."""
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        " ".join(word for word in text.split()[:12] for _ in range(9)),
    )[mode % 3]


TEXTS = [
    generate_text(4 + n % 9, n) if n % 2 else corrupt_text(generate_text(8, n), n)
    for n in range(160)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 2) for n in range(100)] + [
        (0, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        make_documents_df(spark, TEXTS), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_texts_and_scores_match_brute_force_knn(spark, model):
    scored_df = score_quality(make_documents_df(spark, TEXTS[100:]), model)
    assert collect_ordered_column(scored_df, "predicted") == [0, 1] * 30
    for text, score in zip(TEXTS[100:], collect_ordered_column(scored_df, "score")):
        [vector] = model.embed(term_counts(pa.array([text])))
        similarities, labels = zip(
            *sorted(zip(model.examples @ vector, model.labels))[-15:]
        )
        assert score == pytest.approx(
            np.average(labels, weights=similarities), abs=0.001
        )


def test_training_sample_is_capped_but_idf_uses_all_documents(spark, model):
    labels_df = make_df(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    capped_model = fit_quality_model(
        make_documents_df(spark, TEXTS), labels_df, QualitySettings(max_examples=20)
    )
    doc_frequencies = np.count_nonzero(term_counts(pa.array(TEXTS)), axis=0)
    assert (len(model.labels), len(capped_model.labels)) == (100, 20)
    assert capped_model.idf == pytest.approx(1 + np.log(161 / (1 + doc_frequencies)))


def test_vote_includes_all_ties_for_kth_neighbour():
    examples = np.array([[1.0, 0], [1, 0], [0, 1]])
    model = KnnQualityModel(
        np.ones(2), np.eye(2), examples, np.array([0.0, 1, 0.5]), neighbours=1
    )
    assert model.vote(examples[:1]) == pytest.approx([0.5])


def test_handles_edge_cases(spark, model):
    text_with_corrupt_suffix = (
        f"{generate_text(300, 1)} {corrupt_text(generate_text(8_000, 2), 0)}"
    )
    rows = [
        (0, None),
        (1, ""),
        (2, text_with_corrupt_suffix),
        (3, TEXTS[1]),
        (3, TEXTS[1]),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))
    scored_df = score_quality(docs_df, model)
    assert collect_ordered_column(scored_df, "score")[:2] == pytest.approx([0.5, 0.5])
    assert collect_ordered_column(scored_df, "predicted")[2:] == [0, 1, 1]
    assert_clashing_columns_preserved(scored_df)

    assert (
        len(
            fit_quality_model(
                docs_df, make_df(spark, [(0, 1), (3, 1)], LABEL_SCHEMA)
            ).labels
        )
        == 2
    )
    empty_model = fit_quality_model(
        make_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        collect_ordered_column(score_quality(docs_df, empty_model), "score")
        == [0.5] * 5
    )
    assert score_quality(make_df(spark, []), model).collect() == []
