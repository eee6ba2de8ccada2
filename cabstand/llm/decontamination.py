"""Detect benchmark items in a corpus, including variants with changed numbers, names or units."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.characters import (
    Spans,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
)
from cabstand.llm.frames import (
    map_slices,
    isolate_columns,
    text_key,
    restore_columns,
    sanitize_text,
)
from cabstand.llm.templates import NAME, WORD, Tokens, tokenize_texts
from cabstand.operators.lookup import Lookup

# Size of the Bloom filter that prefilters corpus windows, in 64-bit words (8 MB in total).
_BLOOM_FILTER_WORDS = 2**20

_WINDOW_SCHEMA = "key {}, window long, place int, length int, types array<tinyint>, values array<long>"


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for matching a benchmark item in a text. All sizes are in tokens.

    Templates are matched in windows with at least ``min_words`` non-slot tokens. An item shorter
    than a window is matched in full. Aligned windows must cover ``min_tokens`` or
    ``min_item_share`` of the item, with a slot consistency of at least ``min_consistency``.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_item_share: float = 0.8
    min_consistency: float = 0.75

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError(
                "a window needs from one word up to as many as it has tokens"
            )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    text: str = "text",
) -> DataFrame:
    """Flag rows ``contaminated`` by a ``benchmark`` with ``item_id`` and ``text`` columns.

    Also adds the sorted matching ``item_ids``, their maximum ``matched_tokens``, and whether any
    was ``reparameterised``, i.e. matched with different slot values. Slots are consistent if a
    value repeated in the item always has the same replacement and distinct names stay distinct.
    A verbatim match of ``min_tokens`` contaminates a text regardless of its other slot values.

    Null and empty texts are never flagged. Null items and items with fewer than ``min_words`` words
    match nothing; an item with a null id flags rows but is omitted from ``item_ids``. Texts are not
    truncated, identical texts get identical results, and duplicate items count once. An empty
    benchmark flags nothing, empty input gives empty output, and existing columns with the same name
    as an output column are overwritten.
    """
    matches = (
        find_benchmark_matches(docs, benchmark, rules, text)
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.bool_or(F.col("changed_slots") > 0).alias("reparameterised"),
        )
    )
    keyed = isolate_columns(docs, text_key=text_key(text))
    return restore_columns(
        Lookup.compute(matches).join_to(keyed, ["text_key"], "left"),
        docs,
        contaminated=F.isnotnull("matched_tokens"),
        item_ids=F.coalesce("item_ids", F.array()),
        matched_tokens=F.coalesce("matched_tokens", F.lit(0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows not flagged by :func:`flag_contamination`, with their columns unchanged."""
    flagged = flag_contamination(
        isolate_columns(docs, text=F.col(text)), benchmark, rules
    )
    return restore_columns(flagged.filter("NOT contaminated"), docs)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    text: str = "text",
) -> DataFrame:
    """Return the best match for each matching pair of ``text_key`` and ``item_id``."""
    items = benchmark.select(
        F.col("item_id").alias("key"), sanitize_text("text").alias("text")
    )
    schema = _WINDOW_SCHEMA.format(items.schema["key"].dataType.simpleString())
    index = Lookup.compute(
        map_slices(items, partial(_extract_item_windows, rules=rules), schema)
        .distinct()
        .toDF(
            "item_id",
            "window",
            "item_place",
            "item_tokens",
            "item_types",
            "item_values",
        )
    )

    widths = sorted(
        row[0] for row in index.rows.select(F.size("item_types")).distinct().collect()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index.rows)
    )
    texts = docs.select(text_key(text).alias("key"), sanitize_text(text).alias("text"))
    extract_windows = partial(
        _extract_text_windows, widths=widths or [rules.window], sieve=bloom_filter
    )
    windows = map_slices(texts, extract_windows, _WINDOW_SCHEMA.format("long"))
    # Deduplicate the windows of identical texts before the join.
    windows = windows.selectExpr(
        "key AS text_key", "window", "place", "values"
    ).distinct()
    return _evaluate_alignments(index.join_to(windows, ["window"]), rules)


def _evaluate_alignments(window_matches: DataFrame, rules: OverlapRules) -> DataFrame:
    """Group matching windows by the item's offset in the text, and check slot consistency."""
    aligned_tokens = """transform(item_values, (was, i) ->
        struct(item_place + i AS place, item_types[i] AS type, was, values[i] AS is))"""
    positions = "sequence(item_place, item_place + size(values) - 1)"
    verbatim_positions = f"if(values = item_values, {positions}, NULL)"
    alignments = window_matches.groupBy(
        "text_key",
        "item_id",
        "item_tokens",
        F.expr("place - item_place AS first_token"),
    ).agg(
        F.expr(f"array_distinct(flatten(collect_list({aligned_tokens}))) AS tokens"),
        F.expr(
            f"size(array_distinct(flatten(collect_list({verbatim_positions})))) AS copied_tokens"
        ),
    )
    scored = alignments.selectExpr(
        "*",
        "size(array_distinct(tokens.place)) AS matched_tokens",
        f"filter(tokens, t -> t.type != {WORD}) AS slots",
        "size(filter(slots, s -> s.was != s.is)) AS changed_slots",
        "array_distinct(transform(slots, s -> struct(s.type, s.was, s.is))) AS swaps",
        f"filter(swaps, s -> s.type = {NAME}) AS renamings",
        # Penalize repeated values with different replacements, and distinct names with the same one.
        "size(array_distinct(slots.was)) AS variables",
        "try_divide(size(swaps) - variables, size(slots) - variables) AS broken",
        "size(renamings) - size(array_distinct(renamings.is)) AS merged",
        "1 - greatest(broken, try_divide(merged, size(renamings) - 1), 0) AS consistency",
    )
    required_tokens = F.least(
        F.lit(rules.min_tokens), rules.min_item_share * F.col("item_tokens")
    )
    is_copy = (F.col("copied_tokens") >= required_tokens).alias("is_copy")
    # Prefer the longest alignment, since a shorter one may simply omit the conflicting slots.
    rank = F.struct(
        is_copy, "matched_tokens", "consistency", "changed_slots", "first_token"
    )
    return (
        scored.filter(F.col("matched_tokens") >= required_tokens)
        .groupBy("text_key", "item_id")
        .agg(F.max(rank).alias("best"))
        .select("text_key", "item_id", "best.*")
        .filter(F.col("is_copy") | (F.col("consistency") >= rules.min_consistency))
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each window hash sets two bits of one word."""
    words = windows.groupBy(F.expr(f"window & {_BLOOM_FILTER_WORDS - 1} AS word")).agg(
        F.expr(
            "bit_or(shiftleft(1L, window >>> 58) | shiftleft(1L, (window >>> 52) & 63)) AS bits"
        )
    )
    word_table = words.toArrow()
    bits = np.zeros(_BLOOM_FILTER_WORDS, np.uint64)
    bits[word_table["word"].to_numpy()] = word_table["bits"].to_numpy().view(np.uint64)
    return bits


def _extract_item_windows(batch: pa.RecordBatch, rules: OverlapRules) -> dict:
    parts = []
    for tokens in tokenize_texts(batch["text"]):
        lengths = np.bincount(tokens.owners, minlength=len(batch))
        widths = np.minimum(lengths, rules.window)
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - widths + 1)
        ends = starts + np.repeat(widths, lengths - widths + 1)
        words_before = lengths_to_offsets(tokens.types == WORD)
        has_min_words = words_before[ends] - words_before[starts] >= rules.min_words
        spans = Spans(starts[has_min_words], ends[has_min_words])
        parts.append(
            _build_window_columns(
                batch, tokens, spans, span_hashes(tokens.template(), spans)
            )
        )
    return _concat_columns(parts)


def _extract_text_windows(
    batch: pa.RecordBatch, widths: list[int], sieve: Broadcast
) -> dict:
    parts = []
    for tokens in tokenize_texts(batch["text"]):
        template = tokens.template()
        for width in widths:
            starts = np.arange(len(template) - width + 1)
            hashes = span_hashes(template, Spans(starts, starts + width))
            bits = sieve.value[(hashes & (_BLOOM_FILTER_WORDS - 1)).view(np.int64)]
            starts = np.flatnonzero(
                (bits >> (hashes >> 58)) & (bits >> (hashes >> 52 & 63)) & 1
            )
            starts = starts[tokens.owners[starts] == tokens.owners[starts + width - 1]]
            parts.append(
                _build_window_columns(
                    batch, tokens, Spans(starts, starts + width), hashes[starts]
                )
            )
    return _concat_columns(parts)


def _build_window_columns(
    batch: pa.RecordBatch, tokens: Tokens, spans: Spans, hashes: np.ndarray
) -> dict:
    row_indices = tokens.owners[spans.starts]
    widths = spans.ends - spans.starts
    row_offsets = np.searchsorted(tokens.owners, np.arange(len(batch) + 1))
    token_indices = concat_ranges(spans.starts, widths)
    offsets = lengths_to_offsets(widths)
    return {
        "key": batch["key"].take(row_indices),
        "window": pa.array(hashes.view(np.int64)),
        "place": pa.array(spans.starts - row_offsets[row_indices], pa.int32()),
        "length": pa.array(np.diff(row_offsets)[row_indices], pa.int32()),
        "types": pa.ListArray.from_arrays(
            offsets, tokens.types[token_indices].astype(np.int8)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, tokens.values[token_indices].view(np.int64)
        ),
    }


def _concat_columns(parts: list[dict]) -> dict:
    return {name: pa.concat_arrays([part[name] for part in parts]) for name in parts[0]}
