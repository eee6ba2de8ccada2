"""Exact similarity verification of near-duplicate candidates.

Texts are compared only within their candidate group (``neighbourhood``), in blocks of bounded
size. Each block emits its connected components rather than all matching pairs, and compares only
texts that are not yet connected and share one of their rarest shingles (prefix filtering).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.characters import (
    combine_hashes,
    expand_counts,
    lengths_to_offsets,
    concat_ranges,
)
from cabstand.llm.darts import shingle_counts
from cabstand.llm.frames import map_slices
from cabstand.operators.graph import connected_components, relabel
from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize, materialize_with_metric
from cabstand.session import get_shuffle_partitions

# Fixed overhead added to each text's length, which bounds the number of texts per block.
_TEXT_OVERHEAD_BYTES = 512

# Floating-point tolerance, so that a similarity exactly at the threshold is not rounded below it.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size and weighted Jaccard threshold for matching texts by word shingle counts."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and up to 1"
            )


def find_similarity_components(
    texts: DataFrame, similarity: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that matches another in its candidate group.

    ``texts`` has one row per ``node``, with its ``text``, ``neighbourhood`` and ``anchors`` (a few
    MinHash values). The result does not depend on ``block_bytes``: a group larger than a block is
    split, and matches across its blocks are still found.
    """
    find_edges = partial(_find_edges_in_blocks, similarity=similarity)
    texts = materialize(texts)
    blocked, any_split = _assign_blocks(texts, F.col("neighbourhood"), block_bytes)
    if not any_split:
        return connected_components(find_edges(blocked))

    # Near duplicates usually share anchors, so blocking by anchor merges large clusters in linear
    # time. Only texts that remain unconnected then need to be compared against other blocks.
    oversized = materialize(blocked.filter("pieces > 1").drop("group", "pieces"))
    anchored = oversized.drop("block").withColumn("anchor", F.explode("anchors"))
    anchor_blocked, _ = _assign_blocks(
        anchored, F.xxhash64("neighbourhood", "anchor"), block_bytes
    )
    components = connected_components(
        find_edges(blocked).unionByName(find_edges(anchor_blocked))
    )

    probes = _find_candidate_blocks(oversized, components, similarity).join(
        oversized.select("node", "text"), "node"
    )
    probe_texts, _ = _assign_blocks(materialize(probes), F.col("host"), block_bytes)
    block_pairs = probe_texts.select("host", "block").distinct()
    target_texts = oversized.withColumnRenamed("block", "host").join(
        block_pairs, "host"
    )
    combined = probe_texts.select("block", "node", "text").union(
        target_texts.select("block", "node", "text")
    )
    return connected_components(
        components.toDF("a", "b").unionByName(find_edges(combined))
    )


def cluster_texts(
    texts: pa.Array | pa.ChunkedArray, similarity: SimilaritySettings
) -> np.ndarray:
    """Return, for each text in a block, the index of the first text in its connected component."""
    text_indices, elements = _expand_weighted_shingles(texts, similarity.shingle_words)
    _, elements, frequency = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    postings = text_indices[np.argsort(elements)]
    posting_offsets = lengths_to_offsets(frequency)
    sizes = np.bincount(text_indices)
    starts = lengths_to_offsets(sizes)
    min_overlap = np.ceil(similarity.threshold * sizes - _EPSILON).astype(np.int64)

    roots = np.arange(len(sizes))
    unvisited = np.bincount(text_indices, frequency[elements] > 1) >= min_overlap
    in_current = np.zeros(len(frequency), bool)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and unvisited.any():
            current = frontier.pop()
            current_elements = elements[starts[current] : starts[current + 1]]
            prefix = current_elements[
                np.argsort(frequency[current_elements])[
                    : sizes[current] - min_overlap[current] + 1
                ]
            ]
            candidates = postings[
                concat_ranges(posting_offsets[prefix], frequency[prefix])
            ]
            candidates = np.unique(candidates[unvisited[candidates]])

            in_current[current_elements] = True
            hits = in_current[
                elements[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            in_current[current_elements] = False
            intersection_sizes = np.diff(
                lengths_to_offsets(hits)[lengths_to_offsets(sizes[candidates])]
            )
            union_sizes = sizes[current] + sizes[candidates] - intersection_sizes
            matches = candidates[
                intersection_sizes >= similarity.threshold * union_sizes - _EPSILON
            ]
            roots[matches], unvisited[matches] = root, False
            frontier.extend(matches)
    return roots


def _expand_weighted_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Emit one element per shingle occurrence, reducing weighted Jaccard to set Jaccard."""
    shingle_sets = shingle_counts(texts, width)
    shingle_indices, occurrences = expand_counts(shingle_sets.weights)
    return shingle_sets.owners[shingle_indices], combine_hashes(
        shingle_sets.elements[shingle_indices], occurrences
    )


def _assign_blocks(
    texts: DataFrame, group_key: Column, block_bytes: int
) -> tuple[DataFrame, bool]:
    """Assign each text a ``block`` within its group, and return whether any group was split."""
    grouped = texts.withColumn("group", group_key)
    group_bytes = F.sum(F.octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES)
    split_counts = grouped.groupBy("group").agg(
        F.ceil(group_bytes / block_bytes).alias("pieces")
    )
    split_counts, num_oversized = materialize_with_metric(
        split_counts.filter("pieces > 1"), F.count("*")
    )
    if not num_oversized:
        return grouped.withColumn("block", F.col("group")), False
    salt = F.pmod(F.xxhash64("node", "group"), F.col("pieces"))
    with_split_counts = Lookup.stored(split_counts).join_to(grouped, ["group"], "left")
    return with_split_counts.withColumn("block", F.xxhash64("group", salt)), True


def _find_edges_in_blocks(
    placed: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def find_edges(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        roots = nodes[cluster_texts(block["text"], similarity)]
        return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

    # Near duplicates compress very well, so sizing partitions by bytes would yield far too few.
    num_partitions = get_shuffle_partitions(placed.sparkSession)
    repartitioned = placed.select("block", "node", "text").repartition(
        num_partitions, "block"
    )
    return repartitioned.groupBy("block").applyInArrow(find_edges, "a long, b long")


def _find_candidate_blocks(
    oversized: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each ``node`` with every ``host`` block where it could match a larger component.

    Any match lacks so few of a text's elements that it must share one in the text's prefix. A text
    therefore only needs to probe blocks where a component larger than its own has such an element.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        text_indices, elements = _expand_weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        rows = batch.drop_columns("text").take(text_indices)
        elements = combine_hashes(elements, rows["neighbourhood"].to_numpy()).view(
            np.int64
        )
        return {"element": elements} | {
            name: rows[name] for name in ("node", "block", "standing")
        }

    labelled = relabel(
        oversized.withColumn("class", F.col("node")), components, "class"
    )
    component_sizes = Lookup.compute(labelled.groupBy("class").count())
    ranked = component_sizes.join_to(labelled, ["class"]).select(
        "node",
        "block",
        "neighbourhood",
        "text",
        F.struct("count", "class").alias("standing"),
    )
    schema = (
        "element long, node long, block long, standing struct<count: long, class: long>"
    )
    elements = materialize(map_slices(ranked, explode_shingles, schema))

    block_stats = materialize(
        elements.groupBy("element", F.col("block").alias("host")).agg(
            F.count("*").alias("frequency"), F.max("standing").alias("best")
        )
    )
    global_stats = block_stats.groupBy("element").agg(
        F.sum("frequency").alias("frequency"), F.max("best").alias("best")
    )
    node_window = Window.partitionBy("node")
    set_size = F.count("*").over(node_window)
    prefix_length = set_size - F.ceil(similarity.threshold * set_size - _EPSILON) + 1
    in_larger_component = F.col("best") > F.col("standing")
    element_rank = F.row_number().over(
        node_window.orderBy(in_larger_component, "frequency", "element")
    )
    prefix_elements = materialize(
        Lookup.compute(global_stats)
        .join_to(elements, ["element"])
        .withColumn("is_rare", element_rank <= prefix_length)
        .filter(F.col("is_rare") & in_larger_component)
        .select("element", "node", "block", "standing")
    )
    candidates = Lookup.stored(block_stats).join_to(prefix_elements, ["element"])
    return (
        candidates.filter(in_larger_component & (F.col("host") != F.col("block")))
        .select("node", "host")
        .distinct()
    )
