"""Vectorized word splitting and hashing over a batch of texts stored as one code point array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, SYMBOL, DIGIT, LETTER, CAPITAL = range(5)

_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isdecimal():
        return DIGIT
    if character.isupper():
        return CAPITAL
    return LETTER if character != "_" and f"a{character}".isidentifier() else SYMBOL


# Both lookup tables cover the Basic Multilingual Plane. Higher code points are caseless symbols.
_CHAR_CLASSES = np.array([_classify_char(chr(code)) for code in range(2**16)], np.uint8)
_LOWERCASE_XOR_MASKS = np.array(
    [ord(chr(code).lower()[0]) ^ code for code in range(2**16)], np.uint16
)


class Spans(NamedTuple):
    """Ordered index ranges of an array, with exclusive ends."""

    starts: np.ndarray
    ends: np.ndarray


class CharBuffer:
    """Concatenated texts, each terminated by a newline so that no word spans two texts."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        strings = texts.to_pylist()
        self.count = len(strings)
        self.points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = lengths_to_offsets([len(string) + 1 for string in strings])

    def kinds(self) -> np.ndarray:
        """Classify each character as a space, symbol, digit, capital or other letter."""
        return _CHAR_CLASSES.take(self.points, mode="clip")

    def lowered(self) -> np.ndarray:
        """Return the lowercased code points."""
        return self.points ^ _LOWERCASE_XOR_MASKS.take(self.points, mode="clip")

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` in each text. They must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the ascending ``positions``."""
        return np.repeat(np.arange(self.count), self.tally(positions))


def is_one_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the code points that appear in ``characters``."""
    table = np.zeros(max(map(ord, characters)) + 2, bool)
    table[list(map(ord, characters))] = True
    return table.take(code_points, mode="clip")


def runs(mask: np.ndarray, cut_after: np.ndarray | None = None) -> Spans:
    """Find the runs of true values in ``mask``, splitting after each true in ``cut_after``."""
    continues = mask[:-1] & mask[1:]
    if cut_after is not None:
        continues &= ~cut_after[:-1]
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~continues
    is_last[:-1] &= ~continues
    return Spans(np.flatnonzero(is_first), np.flatnonzero(is_last) + 1)


def span_hashes(values: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit polynomial hash of the values in each span, using prefix sums."""
    size = len(values)
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), size + 1))
    sums = np.zeros(size + 1, np.uint64)
    np.multiply(values, powers[:size], out=sums[1:])
    np.cumsum(sums, out=sums)
    inverse_powers = powers[size - spans.starts] * np.uint64(
        pow(_HASH_BASE, -size, 2**64)
    )
    return combine_hashes(
        (sums[spans.ends] - sums[spans.starts]) * inverse_powers,
        spans.ends - spans.starts,
    )


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Hash each (hash, value) pair with SplitMix64."""
    mixed = hashes + np.atleast_1d(values).astype(np.uint64) * np.uint64(_HASH_BASE)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based ordinal."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - lengths_to_offsets(counts)[index]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_first
