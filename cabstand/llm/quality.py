"""Document quality scoring with a k-nearest-neighbours classifier.

Texts are compared by the cosine similarity of their latent semantic analysis (LSA) embeddings:
TF-IDF vectors projected onto the top singular vectors of the training examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.characters import lengths_to_offsets
from cabstand.llm.frames import (
    add_text_features,
    map_batches,
    map_slices,
    slice_by_bytes,
    text_key,
    sanitize_text,
)
from cabstand.llm.terms import NUM_TERMS, term_counts

# Smoothing weight of the class prior in each vote, relative to the neighbours' similarity weights.
_PRIOR_WEIGHT = 0.01
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality model.

    Training uses at most ``max_examples`` labelled documents, sampled by hash. This bounds the data
    collected to the driver and caps the broadcast embeddings at ``max_examples * dimensions`` values.
    """

    max_examples: int = 10_000
    dimensions: int = 64
    neighbours: int = 15


@dataclass(frozen=True)
class KnnQualityModel:
    """Labelled training embeddings, plus the IDF weights and LSA components to embed new texts."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Return an L2-normalized embedding per row of term counts, or zeros if it has no terms."""
        return _l2_normalize(_tf_idf(counts, self.idf) @ self.axes)

    def vote(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each embedding's nearest neighbours."""
        prior = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        scores = np.full(len(embeddings), prior)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(embeddings) if k else 0, _BLOCK_ROWS):
            similarities = embeddings[start : start + _BLOCK_ROWS] @ self.examples.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            row_idx, example_idx = np.divmod(
                np.flatnonzero(similarities >= kth_similarity), len(self.labels)
            )
            weights = np.maximum(similarities[row_idx, example_idx], 0)
            positive_weight = (
                np.bincount(row_idx, weights * self.labels[example_idx])
                + _PRIOR_WEIGHT * prior
            )
            scores[start : start + _BLOCK_ROWS] = positive_weight / (
                np.bincount(row_idx, weights) + _PRIOR_WEIGHT
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> KnnQualityModel:
    """Fit the model on documents whose id has a ``label`` of 0 or 1 in ``labels``.

    Document frequencies are computed over all documents. Labels that are null, have a null id or
    match no document are ignored. A text with multiple labels becomes one example with their mean.
    """
    idf = _inverse_document_frequencies(docs.select(sanitize_text(text).alias("text")))
    labels_df = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")
    )
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    texts_df = docs.select(
        F.col(doc_id).alias("id"),
        text_key(text).alias("key"),
        sanitize_text(text).alias("text"),
    )
    matched_df = labels_df.join(texts_df.select("id").distinct(), "id")
    sampled_df = matched_df.orderBy(F.xxhash64("id")).limit(settings.max_examples)

    schema = "key long, label double, terms array<short>, counts array<float>"
    examples = (
        map_slices(texts_df.join(F.broadcast(sampled_df), "id"), _sparse_counts, schema)
        .groupBy("key")
        .agg(
            F.avg("label").alias("label"),
            *(F.first(name).alias(name) for name in ("terms", "counts")),
        )
        .orderBy("key")
        .limit(settings.max_examples)
        .toArrow()
    )
    terms, values = (examples[name].combine_chunks() for name in ("terms", "counts"))
    counts = np.zeros((len(examples), NUM_TERMS), np.float32)
    counts[terms.value_parent_indices(), terms.flatten()] = values.flatten()

    tfidf = _tf_idf(counts, idf)
    _, components = np.linalg.eigh(tfidf.T @ tfidf)
    components = components[
        :, NUM_TERMS - min(settings.dimensions, len(examples), NUM_TERMS) :
    ].copy()
    embeddings = _l2_normalize(tfidf @ components)
    return KnnQualityModel(
        idf, components, embeddings, examples["label"].to_numpy(), settings.neighbours
    )


def score_quality(
    docs: DataFrame, model: KnnQualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted``: 1 if the score is >= 0.5.

    Runs an exact, brute-force neighbour search in blocks, without a shuffle. All examples tied for
    the k-th neighbour are included in the vote. Null or empty texts get the class prior, and a model
    with no examples returns 0.5. Duplicate rows are all scored. Empty input gives empty output, and
    existing columns with the same name as an output column are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> dict:
        model = KnnQualityModel(**broadcast_model.value)
        scores = model.vote(model.embed(term_counts(texts)))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return add_text_features(
        docs, sanitize_text(text), score_batch, "score double, predicted int"
    )


def _inverse_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freq = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            doc_freq[NUM_TERMS] += len(batch)
            for row_slice in slice_by_bytes(batch["text"]):
                doc_freq[:NUM_TERMS] += np.count_nonzero(
                    term_counts(batch["text"][row_slice]), axis=0
                )
        yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "holding": doc_freq})

    partial_counts_df = map_batches(
        texts_df, count_doc_frequencies, "term long, holding long"
    )
    terms, counts = partial_counts_df.groupBy("term").sum("holding").toArrow().columns
    doc_freq = np.zeros(NUM_TERMS + 1)
    doc_freq[terms.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + doc_freq[NUM_TERMS]) / (1 + doc_freq[:NUM_TERMS]))).astype(
        np.float32
    )


def _sparse_counts(batch: pa.RecordBatch) -> dict:
    counts = term_counts(batch["text"])
    rows, terms = np.nonzero(counts)
    offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
    return {
        "key": batch["key"],
        "label": batch["label"],
        "terms": pa.ListArray.from_arrays(offsets, terms.astype(np.int16)),
        "counts": pa.ListArray.from_arrays(offsets, counts[rows, terms]),
    }


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
