"""Quality filters for within-document repetition, measured with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.characters import (
    CharBuffer,
    Spans,
    combine_hashes,
    is_group_start,
    is_one_of,
    lengths_to_offsets,
    runs,
    span_hashes,
)
from cabstand.llm.frames import (
    add_text_features,
    isolate_columns,
    restore_columns,
    sanitize_text,
)

# Word delimiters, and the characters counted as symbols.
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " repeat_chars long, n_maximal_repeats long, longest_repeat long,"
    " repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Repetition filter thresholds. A repeat is a word sequence occurring more than once in a text."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeated_word_percent: int = 20
    max_repeated_char_percent: int = 25
    max_repeat_words: int = 200


def flag_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics for each text, and a ``kept`` flag for texts that pass the filter.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` and ``n_dup_lines``
    (non-blank lines that duplicate an earlier line). Maximal repeats of at least
    ``min_repeat_words``, including first occurrences, are merged into ``repeat_spans`` (code point
    offsets), covering ``n_repeat_words`` words and ``repeat_chars`` word characters.
    ``n_maximal_repeats`` counts occurrences not contained in another, and ``longest_repeat`` is
    measured in words. ``base_failed`` flags texts with too few words or too many repeated words;
    ``kept`` also requires the repeated characters and the longest repeat to be within their limits.

    Null or empty texts have no words and are rejected. Limits are inclusive. Each text is processed
    in full and independently, so duplicate rows get identical results and no shuffle is needed.
    Empty input gives empty output, and existing columns with the same name as an output column are
    overwritten.
    """
    compute_metrics = partial(
        _compute_repetition_metrics, shortest=limits.min_repeat_words
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words")
        > limits.max_repeated_word_percent * F.col("n_words")
    )
    within_limits = (F.col("longest_repeat") <= limits.max_repeat_words) & (
        100 * F.col("repeat_chars")
        <= limits.max_repeated_char_percent * F.col("word_chars")
    )
    metrics_df = add_text_features(
        docs, sanitize_text(text), compute_metrics, _METRICS_SCHEMA
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`flag_repetition`, preserving the input schema."""
    flagged_df = flag_repetition(isolate_columns(docs, text=F.col(text)), limits)
    return restore_columns(flagged_df.filter("kept"), docs)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    The last symbol must be unique. Each round of prefix doubling sorts only the suffixes that are
    still tied. The LCP array is then computed from the per-round ranks by binary lifting.
    """
    n = len(symbols)
    order = np.arange(n)
    tied = np.arange(n)
    keys = symbols
    rank, ranks_by_level = np.zeros(n, np.int32), []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_first = is_group_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        keys = (
            rank[order[tied]] * np.int64(n)
            + rank[order[tied] + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank.copy())

    match_idx = np.flatnonzero(~is_group_start(symbols[order])) - 1
    left = order[match_idx]
    right = order[match_idx + 1]
    match_len = np.zeros(len(match_idx), np.int64)
    for level in reversed(range(len(ranks_by_level) - 1)):
        match_len += (
            ranks_by_level[level][left + match_len]
            == ranks_by_level[level][right + match_len]
        ) * 2**level
    lcp = np.zeros(n, np.int64)
    lcp[match_idx] = match_len
    return order, lcp


def _compute_repetition_metrics(texts: pa.Array, shortest: int) -> dict:
    chars = CharBuffer(texts)
    words = runs(~is_one_of(chars.points, WHITE_SPACE))
    doc_idx = chars.owners(words.starts)
    word_lengths = words.ends - words.starts

    repeat_lengths = _repeat_lengths(chars, words, doc_idx)
    # A repeat shorter than the one starting at the previous word is its suffix, so it is not maximal.
    is_maximal = (repeat_lengths >= shortest) & (
        np.diff(repeat_lengths, prepend=0) >= 0
    )
    positions = np.arange(len(repeat_lengths))
    in_repeat = (
        np.maximum.accumulate(np.where(is_maximal, positions + repeat_lengths, 0))
        > positions
    )
    longest_repeat = np.zeros(chars.count, np.int64)
    np.maximum.at(longest_repeat, doc_idx[is_maximal], repeat_lengths[is_maximal])

    def sum_word_lengths(selection: np.ndarray | slice) -> np.ndarray:
        return np.bincount(
            doc_idx[selection], word_lengths[selection], chars.count
        ).astype(np.int64)

    return {
        "n_words": chars.tally(words.starts),
        "word_chars": sum_word_lengths(slice(None)),
        "n_symbols": chars.tally(np.flatnonzero(is_one_of(chars.points, SYMBOLS))),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": chars.tally(words.starts[in_repeat]),
        "repeat_chars": sum_word_lengths(in_repeat),
        "n_maximal_repeats": chars.tally(words.starts[is_maximal]),
        "longest_repeat": longest_repeat,
        "repeat_spans": _merge_spans(chars, words, doc_idx, in_repeat),
    }


def _repeat_lengths(chars: CharBuffer, words: Spans, doc_idx: np.ndarray) -> np.ndarray:
    """Return the length of the longest within-document repeat starting at each word."""
    text_ends = lengths_to_offsets(chars.tally(words.starts))[1:]
    sentinels = np.arange(chars.count, dtype=np.uint64)
    symbols = np.insert(
        combine_hashes(span_hashes(chars.points, words), doc_idx), text_ends, sentinels
    )
    order, lcp = suffix_array(symbols)
    # A suffix's longest match is always with one of its two neighbours in the suffix array.
    max_lcp = np.empty_like(lcp)
    max_lcp[order] = np.maximum(lcp, np.roll(lcp, 1))
    return np.delete(max_lcp, text_ends + np.arange(chars.count))


def _merge_spans(
    chars: CharBuffer, words: Spans, doc_idx: np.ndarray, in_repeat: np.ndarray
) -> pa.ListArray:
    merged = runs(in_repeat, cut_after=np.roll(is_group_start(doc_idx), -1))
    starts = words.starts[merged.starts]
    ends = words.ends[merged.ends - 1]
    doc_offsets = chars.offsets[doc_idx[merged.starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(chars.tally(starts)), spans)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
