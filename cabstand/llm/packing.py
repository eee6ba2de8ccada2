"""Pack documents into fixed-length training sequences with minimal splitting and padding.

Only documents longer than a sequence are split. The resulting pieces form a bin-packing problem,
which is divided into shards with similar length distributions. Each shard is solved by an
island-model genetic algorithm with islands in separate tasks. Between epochs, each island's best
packing migrates to the next island.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.characters import expand_counts, is_group_start, lengths_to_offsets
from cabstand.llm.evolution import Island
from cabstand.llm.frames import (
    ENCODING_SLICE_BYTES,
    map_slices,
    isolate_columns,
    restore_columns,
    sanitize_text,
)
from cabstand.llm.tokenizing import SharedTokenizer
from cabstand.operators.columns import content_hash
from cabstand.operators.ordering import number_rows
from cabstand.scratch import materialize_with_metric
from cabstand.session import get_shuffle_partitions

_ISLAND_KEYS = ["shard", "island"]
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and search budget for packing.

    A shard has at most ``shard_pieces`` pieces. Each of its ``islands`` maintains a ``population``
    of packings and generates up to ``births`` offspring in each of the ``epochs``.
    """

    capacity: int = 1024
    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 2
    births: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.capacity,
                self.shard_pieces,
                self.islands,
                self.population,
                self.epochs,
            )
            < 1
        ):
            raise ValueError(
                "the capacity and the sizes of the search must be positive"
            )


def chunk_documents(
    docs: DataFrame,
    capacity: int = PackingSettings.capacity,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    Only the first piece may be shorter. Each row has the ``doc_id``, the ``piece`` index, its
    ``start`` and ``length`` in tokens, and the token ``ids`` as little-endian 32-bit integers. A
    null or empty text yields only ``end_id``. Duplicate rows and rows with null ids are treated as
    ordinary documents. Empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    chunk_fn = partial(
        _chunk_batch, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    schema = f"{texts.select('doc_id').schema.toDDL()}, {_PIECE_SCHEMA}"
    return map_slices(texts, chunk_fn, schema, size=ENCODING_SLICE_BYTES)


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Packing uses only ``length``; a value outside 1 to the capacity raises ``ValueError``. No shard
    uses more sequences than best-fit decreasing would. Duplicate rows are placed separately, and
    ties are broken by content hash, so the result does not depend on partitioning or row order.
    Empty input gives empty output, and existing columns with the same name as an output column are
    overwritten.
    """
    keyed = isolate_columns(pieces, length=F.col("length").cast("int"))
    keyed = keyed.withColumn("content", content_hash(keyed))
    keyed = keyed.withColumn("key", F.monotonically_increasing_id())
    is_valid = F.col("length").between(1, settings.capacity).eqNullSafe(True)
    metrics = F.array(
        F.count_if(~is_valid), F.count_if(F.col("length") < settings.capacity)
    )
    materialized, (num_invalid, num_short) = materialize_with_metric(keyed, metrics)
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length from 1 to {settings.capacity}"
        )

    # Sort and pack the lengths without the payload. A sequence's id is the rank of one of its pieces.
    sort_keys = [F.col("length"), F.col("content")]
    ranked = number_rows(
        materialized.select("key", "length", "content"), sort_keys
    ).rows
    full_pieces = ranked.filter(F.col("row_no") > num_short)
    placements = full_pieces.selectExpr(
        "key", "row_no AS sequence_id", "0L AS offset"
    ).unionByName(
        _evolve_shards(ranked.filter(F.col("row_no") <= num_short), num_short, settings)
    )
    packed = materialized.join(placements, "key")
    return restore_columns(
        packed, pieces, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (all, ids) -> concat(all, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _chunk_batch(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, capacity: int, end_id: int
) -> dict:
    ids, offsets = tokenizer.encoder().encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    num_full_pieces, remainders = np.divmod(doc_lengths - 1, capacity)
    doc_indices, piece_indices = expand_counts(num_full_pieces + 1)
    ends = remainders[doc_indices] + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers),
    }


def _evolve_shards(
    ranked: DataFrame, num_pieces: int, settings: PackingSettings
) -> DataFrame:
    """Pack the ranked pieces by shard, returning a ``sequence_id`` and ``offset`` for each ``key``."""
    # Round-robin by length gives every shard the same mix, so long pieces can pair with short ones.
    shard = F.col("row_no") % max(math.ceil(num_pieces / settings.shard_pieces), 1)
    shards = ranked.groupBy(shard.alias("shard")).agg(
        F.expr("sort_array(collect_list(struct(row_no, key, length))) AS pieces")
    )
    islands = shards.selectExpr(
        "shard",
        "pieces.length AS sizes",
        f"explode(sequence(0, {settings.islands - 1})) AS island",
        "CAST(array() AS array<array<int>>) AS population",
    )

    # The rows are few and small but slow to process, so partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(ranked.sparkSession)
    for epoch in range(settings.epochs):
        migrated = _migrate(islands, settings.islands) if epoch else islands
        islands = (
            migrated.repartition(num_partitions, *_ISLAND_KEYS)
            .groupBy(*_ISLAND_KEYS)
            .agg(
                F.max("sizes").alias("sizes"),
                F.expr("sort_array(flatten(collect_list(population))) AS population"),
            )
            .withColumn("population", _evolve_population(epoch, settings))
        )

    best_packing = F.expr(
        "min_by(population[0], struct(array_max(population[0]), island)) AS packing"
    )
    solutions = islands.groupBy("shard").agg(best_packing).join(shards, "shard")
    return map_slices(
        solutions,
        _compute_placements,
        "key long, sequence_id long, offset long",
        "packing",
    )


def _migrate(islands: DataFrame, num_islands: int) -> DataFrame:
    """Keep each island's row and add one copying its best packing to the next island in the ring."""
    island_fields = "island, sizes, population"
    migrant_fields = f"(island + 1) % {num_islands}, NULL, slice(population, 1, 1)"
    return islands.selectExpr(
        "shard", f"stack(2, {island_fields}, {migrant_fields}) AS ({island_fields})"
    )


def _evolve_population(epoch: int, settings: PackingSettings) -> Column:
    def evolve_island(
        shard: pa.Scalar, island_id: pa.Scalar, sizes: pa.Scalar, population: pa.Scalar
    ) -> list:
        rng = np.random.default_rng(
            [settings.seed, shard.as_py(), island_id.as_py(), epoch]
        )
        island = Island(sizes.values.to_numpy(), settings.capacity, rng)
        parents = [packing.values.to_numpy() for packing in population.values]
        parents = parents or island.founders(settings.population)
        evolved = island.evolve(parents, settings.population, settings.births)
        return [packing.astype(np.int32) for packing in evolved]

    @F.arrow_udf("array<array<int>>")
    def evolve_islands(islands: pa.Array) -> pa.Array:
        return pa.array(
            [evolve_island(*row.values()) for row in islands],
            pa.list_(pa.list_(pa.int32())),
        )

    return evolve_islands(F.struct(*_ISLAND_KEYS, "sizes", "population"))


def _compute_placements(batch: pa.RecordBatch) -> dict:
    ranks, keys, lengths = (
        field.to_numpy() for field in batch["pieces"].flatten().flatten()
    )
    shards = np.repeat(batch["shard"], batch["packing"].value_lengths())
    bins = batch["packing"].flatten().to_numpy()
    order = np.lexsort((-ranks, bins, shards))
    is_bin_start = is_group_start(shards[order], bins[order])
    first_in_bin = np.flatnonzero(is_bin_start)[np.cumsum(is_bin_start) - 1]
    starts = lengths_to_offsets(lengths[order])[:-1]
    sequence_ids = ranks[order][first_in_bin]
    return {
        "key": keys[order],
        "sequence_id": sequence_ids,
        "offset": starts - starts[first_in_bin],
    }
