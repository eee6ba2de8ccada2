"""Hashed bag-of-words and style features for text."""

import numpy as np
import pyarrow as pa

from cabstand.llm.characters import (
    SPACE,
    SYMBOL,
    CharBuffer,
    Spans,
    combine_hashes,
    is_group_start,
    runs,
    span_hashes,
)

NUM_WORD_TERMS = 768
NUM_STYLE_TERMS = 256
NUM_TERMS = NUM_WORD_TERMS + NUM_STYLE_TERMS

_PHRASE_WORDS = 3
_NUM_CHAR_CLASSES = 5

# Style term layout: repeated phrases, word shapes (first and last character class), then symbols.
_REPEATED_PHRASE_INDEX = NUM_WORD_TERMS
_SHAPE_OFFSET = _REPEATED_PHRASE_INDEX + 1
_SYMBOL_OFFSET = _SHAPE_OFFSET + _NUM_CHAR_CLASSES**2
_NUM_SYMBOL_TERMS = NUM_TERMS - _SYMBOL_OFFSET


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a term frequency matrix with one row per text and :data:`NUM_TERMS` columns.

    Texts are not truncated. Word counts alone miss all-caps text, markup and repetitive filler, so
    word shapes, symbols and repeated phrases are counted as well.
    """
    chars = CharBuffer(texts)
    char_classes = chars.kinds()
    word_spans = runs(char_classes > SYMBOL)
    text_indices = chars.owners(word_spans.starts)
    word_hashes = span_hashes(chars.lowered(), word_spans)
    shapes = (
        char_classes[word_spans.starts].astype(np.int64) * _NUM_CHAR_CLASSES
        + char_classes[word_spans.ends - 1]
    )
    symbol_positions = np.flatnonzero(
        (char_classes != SPACE) & (char_classes <= SYMBOL)
    )

    flat_indices = [
        text_indices * NUM_TERMS + (word_hashes % NUM_WORD_TERMS).view(np.int64),
        text_indices * NUM_TERMS + _SHAPE_OFFSET + shapes,
        chars.owners(symbol_positions) * NUM_TERMS
        + _SYMBOL_OFFSET
        + chars.points[symbol_positions] % _NUM_SYMBOL_TERMS,
        _find_repeated_phrases(text_indices, word_hashes) * NUM_TERMS
        + _REPEATED_PHRASE_INDEX,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=chars.count * NUM_TERMS
    )
    return counts.reshape(chars.count, NUM_TERMS).astype(np.float32)


def _find_repeated_phrases(
    text_indices: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the text index of each word n-gram that repeats an earlier one in the same text."""
    starts = np.flatnonzero(
        text_indices[_PHRASE_WORDS - 1 :] == text_indices[: 1 - _PHRASE_WORDS]
    )
    phrase_hashes = combine_hashes(
        span_hashes(word_hashes, Spans(starts, starts + _PHRASE_WORDS)),
        text_indices[starts],
    )
    order = np.argsort(phrase_hashes)
    return text_indices[starts[order[~is_group_start(phrase_hashes[order])]]]
