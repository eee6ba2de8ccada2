"""Corpus-wide passage deduplication using sliding windows of consecutive sentences."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.characters import (
    SPACE,
    CharBuffer,
    Spans,
    combine_hashes,
    is_group_start,
    is_one_of,
    runs,
    span_hashes,
)
from cabstand.llm.frames import (
    map_batches,
    isolate_columns,
    slice_by_bytes,
    text_key,
    restore_columns,
    sanitize_text,
)
from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize

# Terminators that need a trailing space, full-width ones that don't, and punctuation allowed after either.
SENTENCE_ENDS = ".!?…"
WIDE_SENTENCE_ENDS = "。！？"
CLOSING_PUNCTUATION = "\"')]”’»"

# Each task flags duplicates locally within this many text slices (about 16 MB) before the shuffle.
_SLICES_PER_CHUNK = 64

_MAX_ID = 2**63 - 1
_DOCUMENT_KEYS = ["id", "text_key"]
_PASSAGE_SCHEMA = (
    "run long, id long, text_key long, start int, end int, is_repeat boolean"
)
_CLEANED_SCHEMA = (
    "text string, removed_spans array<struct<start: int, end: int>>, removed_chars long"
)


@dataclass(frozen=True)
class PassageThresholds:
    """Minimum lengths at which a repeated passage counts as a duplicate rather than a coincidence.

    A sentence window needs ``sentences`` sentences and ``min_words`` words, or ``ample_words`` words
    regardless of sentence count. A passage of ``passage_words`` words is detected even if it contains
    no such window, because it starts and ends mid-sentence or has different line wrapping.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.ample_words, self.passage_words)
            < 1
        ):
            raise ValueError("a run has at least one sentence and one word")


def remove_repeated_sentences(
    docs: DataFrame,
    size: PassageThresholds = PassageThresholds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove sentences that belong to a duplicate passage, keeping its first occurrence in the corpus.

    Occurrences are ordered by integer id, then by position in the text. Sentences end at terminal
    punctuation or a newline, and passages are compared by a 64-bit hash that ignores case and
    whitespace. Part of a sentence is removed only if it is at least two fifths of ``passage_words``.
    No rows are dropped. ``removed_spans`` holds the removed ranges as code point offsets into the
    original text, and ``removed_chars`` their total length.

    Texts without duplicates, including null and empty ones, are returned unchanged. Null ids sort
    last. Different texts with the same id are ordered by hash, and rows with the same id and text
    are treated as one document and get the same result. Texts are never truncated. Empty input gives
    empty output, and existing columns with the same name as an output column are overwritten.
    """
    key_cols = {
        "id": F.coalesce(F.col(doc_id).cast("long"), F.lit(_MAX_ID)),
        "text_key": text_key(text),
    }
    keyed_df = isolate_columns(
        docs, **key_cols, text=sanitize_text(text), is_null=F.isnull(text)
    )
    passages_df = map_batches(
        keyed_df.select(*_DOCUMENT_KEYS, "text"),
        partial(_extract_passages, size=size),
        _PASSAGE_SCHEMA,
    )

    # Each chunk emits a hash at most once, which limits skew even if a passage is in every document.
    passage_window = Window.partitionBy("run").orderBy(*_DOCUMENT_KEYS, "start")
    duplicate_spans_df = (
        passages_df.withColumn(
            "is_repeat", F.col("is_repeat") | (F.rank().over(passage_window) > 1)
        )
        .filter("is_repeat")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_set(shiftleft(bigint(start), 32) + end)) AS cuts"
            )
        )
    )
    # The duplicate spans grow with the corpus, so never broadcast them.
    joined_df = Lookup(materialize(duplicate_spans_df), is_small=False).join_to(
        keyed_df, _DOCUMENT_KEYS, "left"
    )
    cleaned_df = joined_df.withColumn(
        "cleaned", F.arrow_udf(_remove_spans_batch, _CLEANED_SCHEMA)("text", "cuts")
    )
    output_cols = {
        text.lower(): F.when(~F.col("is_null"), F.coalesce("cleaned.text", "text")),
        "removed_spans": F.col("cleaned.removed_spans"),
        "removed_chars": F.col("cleaned.removed_chars"),
    }
    return restore_columns(cleaned_df, docs, **output_cols)


def _extract_passages(
    batches: Iterator[pa.RecordBatch], size: PassageThresholds
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's hashed passages, flagging local duplicates and salting their keys."""
    hashed_slices = (
        _hash_passages(batch[row_slice], size)
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    for chunk in batched(hashed_slices, _SLICES_PER_CHUNK):
        hashes, ids, text_keys, starts, ends = map(np.concatenate, zip(*chunk))
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        dup_idx = np.flatnonzero(counts[inverse] > 1)
        dup_idx = dup_idx[
            np.lexsort(
                (starts[dup_idx], text_keys[dup_idx], ids[dup_idx], hashes[dup_idx])
            )
        ]
        is_duplicate_row, is_repeat = np.zeros((2, len(hashes)), bool)
        is_duplicate_row[dup_idx] = ~is_group_start(
            hashes[dup_idx], ids[dup_idx], text_keys[dup_idx], starts[dup_idx]
        )
        is_repeat[dup_idx] = ~is_group_start(hashes[dup_idx])
        hashes[is_repeat] = combine_hashes(
            combine_hashes(hashes[is_repeat], ids[is_repeat]), starts[is_repeat]
        )
        hashes[is_repeat] ^= text_keys[is_repeat].view(np.uint64)

        columns = [hashes.view(np.int64), ids, text_keys, starts, ends, is_repeat]
        names = ["run", *_DOCUMENT_KEYS, "start", "end", "is_repeat"]
        yield pa.record_batch(columns, names).filter(~is_duplicate_row)


def _hash_passages(
    batch: pa.RecordBatch, size: PassageThresholds
) -> tuple[np.ndarray, ...]:
    """Return each passage's hash, document keys, and the span to remove if it is a duplicate."""
    chars = CharBuffer(batch["text"])
    words = runs(
        chars.kinds() != SPACE, cut_after=is_one_of(chars.points, WIDE_SENTENCE_ENDS)
    )
    word_hashes = span_hashes(chars.lowered(), words)
    doc_idx = chars.owners(words.starts)
    bounds = _sentence_bounds(chars, words)

    aligned = _sentence_aligned_passages(bounds, doc_idx, size)
    unaligned = _unaligned_passages(word_hashes, doc_idx, size.passage_words)
    hashes = span_hashes(word_hashes, Spans(*np.hstack([aligned, unaligned])))
    start_words, end_words = np.hstack([aligned, _trim_to_sentences(unaligned, bounds)])

    doc_offsets = chars.offsets[doc_idx[start_words]]
    starts = words.starts[start_words] - doc_offsets
    ends = words.ends[end_words - 1] - doc_offsets
    doc_keys = (batch[name].to_numpy()[doc_idx[start_words]] for name in _DOCUMENT_KEYS)
    return hashes, *doc_keys, starts.astype(np.int32), ends.astype(np.int32)


def _sentence_aligned_passages(
    bounds: np.ndarray, doc_idx: np.ndarray, size: PassageThresholds
) -> Spans:
    """Return word spans of the shortest qualifying windows starting and ending at each sentence.

    These cover every longer window, so longer windows do not need to be hashed.
    """
    bound_idx = np.arange(len(bounds))
    end_idx = np.maximum(
        bound_idx + size.sentences, np.searchsorted(bounds, bounds + size.min_words)
    )
    end_idx = np.minimum(end_idx, np.searchsorted(bounds, bounds + size.ample_words))
    start_idx = np.searchsorted(end_idx, bound_idx, side="right") - 1
    is_new = (start_idx >= 0) & (end_idx[start_idx] != bound_idx)
    in_range = end_idx < len(bounds)
    starts = bounds[np.concatenate([bound_idx[in_range], start_idx[is_new]])]
    ends = bounds[np.concatenate([end_idx[in_range], bound_idx[is_new]])]
    in_same_doc = doc_idx[starts] == doc_idx[ends - 1]
    return Spans(starts[in_same_doc], ends[in_same_doc])


def _unaligned_passages(
    word_hashes: np.ndarray, doc_idx: np.ndarray, passage_words: int
) -> Spans:
    """Select one n-gram from every window of ``passage_words`` words, ignoring sentence boundaries.

    Uses winnowing: a window's fingerprint is its minimum-hash n-gram, with n four fifths of the window.
    Duplicates select the same n-gram wherever they occur, and overlapping windows usually share one.
    """
    if len(word_hashes) < passage_words:
        return Spans(*np.zeros((2, 0), np.int64))
    max_shift = passage_words // 5
    ngram_size = passage_words - max_shift
    positions = np.arange(len(word_hashes) - ngram_size + 1)
    hash_windows = sliding_window_view(
        span_hashes(word_hashes, Spans(positions, positions + ngram_size)),
        max_shift + 1,
    )
    in_same_doc = doc_idx[: len(hash_windows)] == doc_idx[passage_words - 1 :]
    selected = (positions[: len(hash_windows)] + hash_windows.argmin(axis=1))[
        in_same_doc
    ]
    starts = selected[is_group_start(selected)]
    return Spans(starts, starts + ngram_size)


def _trim_to_sentences(spans: Spans, bounds: np.ndarray) -> Spans:
    """Trim the partial sentence from each end of a span, unless it is at least half the span."""
    starts, ends = spans
    half_lengths = (ends - starts) / 2
    aligned_starts = bounds[np.searchsorted(bounds, starts)]
    aligned_ends = bounds[np.searchsorted(bounds, ends, side="right") - 1]
    return Spans(
        np.where(aligned_starts - starts < half_lengths, aligned_starts, starts),
        np.where(ends - aligned_ends < half_lengths, aligned_ends, ends),
    )


def _sentence_bounds(chars: CharBuffer, words: Spans) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_char_idx = words.ends - 1
    last_char_idx -= is_one_of(chars.points[last_char_idx], CLOSING_PUNCTUATION) & (
        last_char_idx > words.starts
    )
    is_boundary = np.append(
        True, is_one_of(chars.points[last_char_idx], SENTENCE_ENDS + WIDE_SENTENCE_ENDS)
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(chars.points == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the spans from each text. Unchanged texts come back null to avoid transferring them."""
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_fields = {
        "text": pa.string(),
        "removed_spans": pa.list_(span_type),
        "removed_chars": pa.int64(),
    }
    results = [
        (
            _remove_spans(text.as_py(), packed_spans.values.to_numpy().tolist())
            if packed_spans.is_valid
            else (None, [], 0)
        )
        for text, packed_spans in zip(texts, cuts)
    ]
    return pa.array(results, pa.struct(result_fields))


def _remove_spans(
    text: str, packed_spans: list[int]
) -> tuple[str, list[tuple[int, int]], int]:
    spans = []
    for start, end in (divmod(packed, 2**32) for packed in packed_spans):
        if spans and not text[spans[-1][1] : start].strip():
            start, end = spans[-1][0], max(spans.pop()[1], end)
        spans.append((start, end))

    starts, ends = zip(*spans)
    segments = [text[end:start] for end, start in zip((0, *ends), (*starts, len(text)))]
    parts = [segments[0]]
    for segment in segments[1:]:
        before = parts[-1].rstrip()
        after = segment.lstrip()
        whitespace = parts.pop()[len(before) :] + segment[: len(segment) - len(after)]
        separator = (
            ""
            if not (before and after)
            else "\n" if "\n" in whitespace else whitespace[:1]
        )
        parts += [before, separator, after]
    return "".join(parts), spans, sum(ends) - sum(starts)
