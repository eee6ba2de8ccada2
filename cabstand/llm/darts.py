"""DartMinHash (Christiani, 2020): weighted MinHash signatures of sparse weighted sets.

Each element's hash seeds a Poisson process that generates points ("darts") in a weight-rank plane.
A dart hits a set if its weight is below the element's weight in that set. Each dart maps to one
signature coordinate, which keeps its lowest-ranked hit. The probability that two sets match in a
coordinate equals their weighted Jaccard similarity. The cost is O(n + k log k) instead of O(nk).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabstand.llm.characters import (
    SPACE,
    CharBuffer,
    Spans,
    combine_hashes,
    expand_counts,
    lengths_to_offsets,
    concat_ranges,
    runs,
    span_hashes,
)
from cabstand.llm.frames import slice_by_bytes

# The Poisson(1) CDF scaled to uint32, for inverse transform sampling from a uniform 32-bit value.
_POISSON_CDF_THRESHOLDS = np.uint32(
    np.cumsum([2**32 / math.e / math.factorial(n) for n in range(12)])
)


class WeightedSets(NamedTuple):
    """A batch of weighted sets as parallel arrays of set index, element hash and weight."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def shingle_counts(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> WeightedSets:
    """Return each text's shingles of ``shingle_size`` lowercased words, weighted by frequency.

    A text with fewer words, or none, produces a single shingle containing all of its words.
    """
    text_counts = []
    for text_slice in slice_by_bytes(texts):
        chars = CharBuffer(texts[text_slice])
        words = runs(chars.kinds() != SPACE)
        n_words = chars.tally(words.starts)
        widths = np.minimum(n_words, shingle_size)
        n_shingles = n_words - widths + 1
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        spans = Spans(starts, starts + np.repeat(widths, n_shingles))
        shingles = span_hashes(span_hashes(chars.lowered(), words), spans)
        shingles_by_text = np.split(shingles, lengths_to_offsets(n_shingles)[1:-1])
        text_counts += [
            np.unique(hashes, return_counts=True) for hashes in shingles_by_text
        ]
    elements, counts = zip(*text_counts)
    set_ids = np.repeat(
        np.arange(len(text_counts)), [len(hashes) for hashes in elements]
    )
    return WeightedSets(set_ids, np.concatenate(elements), np.concatenate(counts))


def dart_minhash_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute one signature of ``length`` coordinates per set.

    Weights must be positive, and ideally not far below 1.
    """
    # Split each plane into strips of doubling width, and those into regions of one expected dart.
    element, level = expand_counts(np.ceil(np.log2(sets.weights + 1)).astype(np.int64))
    strip_hashes = combine_hashes(sets.elements[element], level)
    set_ids = sets.owners[element]
    widths = 2.0**level
    coverage = (sets.weights[element] + 1) / widths - 1

    totals = np.bincount(sets.owners, sets.weights)
    min_ranks = np.full((len(totals), length), np.inf)
    prev_limit = np.zeros(len(totals))
    rank_limit = length * (math.log(length) + 1) / totals
    active = np.arange(len(strip_hashes))
    while len(active):
        first_rows = (prev_limit[set_ids[active]] * widths[active]).astype(np.int64)
        end_rows = np.ceil(rank_limit[set_ids[active]] * widths[active]).astype(
            np.int64
        )
        strip = np.repeat(active, end_rows - first_rows)
        row = concat_ranges(first_rows, end_rows - first_rows)
        region_hashes = combine_hashes(strip_hashes[strip], row)
        region, dart_index = expand_counts(
            np.searchsorted(_POISSON_CDF_THRESHOLDS, region_hashes.astype(np.uint32))
        )

        # Each dart hash provides 32 bits for the rank, 16 for the weight and 16 for the coordinate.
        darts = combine_hashes(region_hashes[region], dart_index)
        strip = strip[region]
        ranks = (row[region] + (darts >> 32) / 2**32) / widths[strip]
        ranks[(darts >> 16).astype(np.uint16) >= coverage[strip] * 2**16] = np.inf
        coordinates = darts.astype(np.uint16).astype(np.int64) * length >> 16
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[strip] * length + coordinates, ranks
        )

        active = np.flatnonzero((min_ranks.max(axis=1) >= rank_limit)[set_ids])
        prev_limit = rank_limit
        rank_limit = rank_limit + 3 * length / totals
    return min_ranks.view(np.uint64)


def lsh_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute one LSH key per set and band. Sets that match on an entire band share its key."""
    keys = np.arange(bands, dtype=np.uint64)
    for coordinates in np.hsplit(signatures, signatures.shape[1] // bands):
        keys = combine_hashes(coordinates, keys)
    return keys
