"""Find and remove near-duplicate documents using LSH banding of DartMinHash signatures."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.darts import lsh_band_keys, dart_minhash_signatures, shingle_counts
from cabstand.llm.frames import (
    add_text_features,
    isolate_columns,
    text_key,
    restore_columns,
    sanitize_text,
)
from cabstand.llm.linking import SimilaritySettings, find_similarity_components
from cabstand.operators.columns import content_hash
from cabstand.operators.graph import connected_components, relabel
from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize

_NUM_ANCHORS = 3


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s ** band_rows) ** bands: by default
    1 in 17,000 at 0.8, and 1 in 4 million at 0.85. ``block_bytes`` limits how much text a task
    compares at a time and does not affect the result.
    """

    similarity: SimilaritySettings = SimilaritySettings()
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 8 * 2**20


def cluster_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster exact and near duplicates, adding ``class_id`` and ``class_size`` to every row.

    A cluster is a connected component of matching texts, identified by its smallest id. Texts that
    share an LSH band are candidates, and every match is verified against the texts themselves.

    Null, empty and blank texts form one cluster. Texts shorter than a shingle match only if their
    words are identical; long texts are not truncated. Duplicate rows are all counted. Null ids are
    ignored when choosing ``class_id``, so it is null only if all ids in the cluster are. The
    similarity threshold is inclusive. Empty input gives empty output, and existing columns with the
    same name as an output column are overwritten.
    """
    return restore_columns(
        _assign_clusters(docs, settings, doc_id, text),
        docs,
        class_id=F.coalesce("class_id", "id"),
        class_size=F.coalesce("class_size", F.lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    clustered = _assign_clusters(docs, settings, doc_id, text)
    input_columns = clustered.columns[: len(docs.columns)]
    representatives = (
        clustered.filter("node = first_node AND id <=> class_id")
        .groupBy("node")
        .agg(
            F.min_by(
                F.struct(*input_columns), content_hash(clustered.select(*input_columns))
            ).alias("row")
        )
        .select("row.*")
    )
    return restore_columns(
        clustered.filter("class_size IS NULL")
        .select(*input_columns)
        .unionByName(representatives),
        docs,
    )


def _assign_clusters(
    docs: DataFrame, settings: NearDuplicateSettings, doc_id: str, text: str
) -> DataFrame:
    """Isolate the input columns and add ``id``, ``node`` and cluster columns (null for singletons)."""
    isolated_df = isolate_columns(
        docs, id=F.col(doc_id), node=text_key(text), text=sanitize_text(text)
    )
    texts = isolated_df.select("id", "node", "text")
    signature_fn = partial(_compute_signatures, settings=settings)
    signatures = add_text_features(
        texts, F.col("text"), signature_fn, "buckets array<long>, anchors array<long>"
    )
    # Collapse each set of exact duplicates into a single node for all later steps.
    nodes = materialize(
        signatures.groupBy("node").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
            F.first("anchors").alias("anchors"),
        )
    )

    candidate_groups = _find_candidate_groups(nodes).join(
        nodes.select("node", "anchors"), "node"
    )
    candidates = Lookup.compute(candidate_groups).join_to(texts.drop("id"), ["node"])
    components = find_similarity_components(
        candidates.dropDuplicates(["node"]), settings.similarity, settings.block_bytes
    )

    members = nodes.select("node", "id", "copies", F.col("node").alias("class"))
    members = relabel(members, components, "class")
    clusters = members.groupBy("class").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", F.struct(F.isnull("id"), "id", "node")).alias("first_node"),
    )
    duplicate_nodes = Lookup.compute(clusters.filter("class_size > 1")).join_to(
        members, ["class"]
    )
    cluster_lookup = Lookup.compute(
        duplicate_nodes.select("node", "class_id", "class_size", "first_node")
    )
    return cluster_lookup.join_to(isolated_df.drop("text"), ["node"], "left")


def _compute_signatures(texts: pa.Array, settings: NearDuplicateSettings) -> dict:
    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))

    shingle_sets = shingle_counts(texts, settings.similarity.shingle_words)
    signatures = dart_minhash_signatures(
        shingle_sets, settings.bands * settings.band_rows
    )
    return {
        "buckets": to_list_array(lsh_band_keys(signatures, settings.bands)),
        "anchors": to_list_array(signatures[:, :_NUM_ANCHORS]),
    }


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group nodes connected by shared LSH buckets, linking each only to its bucket's minimum node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    shared_buckets = Lookup.compute(bucket_bounds.filter("a != last").drop("last"))
    star_edges = shared_buckets.join_to(members, ["bucket"]).selectExpr(
        "a", "node AS b"
    )
    return connected_components(star_edges).withColumnRenamed(
        "component", "neighbourhood"
    )
