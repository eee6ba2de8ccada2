"""Regression tree types and vectorized leaf lookup for a batch of rows across many trees."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_ALL_BITS = 2**_WORD_BITS - 1
_WORDS_IN_CACHE = 32_768


class Node(NamedTuple):
    """A split on ``feature``, or a leaf that predicts ``value`` if ``feature`` is None.

    A row goes right if its feature is greater than ``value`` or, for a categorical feature, is in
    ``categories``. All other rows go left, including those where the feature is missing.
    """

    feature: str | None
    value: float
    categories: list[float] | None = None


# Nodes by ID. The root is 1, the children of n are 2n and 2n + 1, and absent nodes predict 0.
Tree = dict[int, Node]
EMPTY_LEAF = Node(None, 0.0)


def get_leaf_ids(tree: Tree, node_id: int = 1) -> list[int]:
    """Return the node IDs of a tree's leaves, from left to right."""
    if tree.get(node_id, EMPTY_LEAF).feature is None:
        return [node_id]
    return get_leaf_ids(tree, 2 * node_id) + get_leaf_ids(tree, 2 * node_id + 1)


class Router:
    """Routes rows to tree leaves using lookup tables, following QuickScorer (Lucchese, 2015).

    Each leaf is one bit, and a split that sends a row right clears the bits of its left subtree.
    A per-feature table maps each value to a bitmask. The row's leaf is the leftmost one still set
    after ANDing the masks, so routing costs one lookup per feature instead of one per node.
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        splits_by_feature = defaultdict(list)
        self._width, self._words = 0, []
        for tree in trees:
            end_bit = _collect_splits(
                tree, 1, self._width * _WORD_BITS, splits_by_feature
            )
            self._words.append(range(self._width, math.ceil(end_bit / _WORD_BITS)))
            self._width = self._words[-1].stop
        self.cuts, self._tables = {}, {}
        for name, splits in splits_by_feature.items():
            self.cuts[name], self._tables[name] = _build_lookup_table(
                splits, self._width
            )

    def route(
        self, columns: Mapping[str, np.ndarray], num_rows: int
    ) -> Iterator[np.ndarray]:
        """Yield each row's index into :func:`get_leaf_ids`, one array per tree.

        Absent columns are treated as missing values.
        """
        features = self.cuts.keys() & columns.keys()
        return self.look_up(
            {n: np.searchsorted(self.cuts[n], columns[n]) for n in features}, num_rows
        )

    def look_up(
        self, bins: Mapping[str, np.ndarray], num_rows: int
    ) -> Iterator[np.ndarray]:
        """Like :meth:`route`, but take bin indices: the number of ``cuts`` below each value."""
        bit_offsets = np.empty((self._width, num_rows), dtype=np.uint8)
        chunk_size = max(_WORDS_IN_CACHE // max(self._width, 1), 1)
        for start in range(0, num_rows, chunk_size):
            chunk = slice(start, min(start + chunk_size, num_rows))
            bits = np.full(
                (chunk.stop - start, self._width), _ALL_BITS, dtype=np.uint64
            )
            for name, bin_indices in bins.items():
                bits &= self._tables[name].take(bin_indices[chunk], axis=0)
            # Count trailing zeros in each word; an all-zero word gives 64.
            bit_offsets[:, chunk] = np.bitwise_count(~bits & (bits - 1)).T

        for first_word, *other_words in self._words:
            leaf_idx = bit_offsets[first_word]
            for i, word in enumerate(other_words, start=1):
                leaf_idx = leaf_idx + (leaf_idx == i * _WORD_BITS) * bit_offsets[
                    word
                ].astype(np.uint32)
            yield leaf_idx


class RouterChain:
    """One router per block of trees, sharing a single binary search for each feature value."""

    def __init__(self, blocks: Iterable[Sequence[Tree]]) -> None:
        self._routers = list(map(Router, blocks))
        self._cuts = {}
        for router in self._routers:
            for name, cuts in router.cuts.items():
                self._cuts[name] = np.union1d(self._cuts.get(name, ()), cuts)

    def route(
        self, columns: Mapping[str, np.ndarray], num_rows: int
    ) -> Iterator[np.ndarray]:
        """Like :meth:`Router.route`, for the trees of all blocks."""
        # Rounding a value up to the next cut point does not change its route, so each router
        # only needs to bin the distinct cut points that occur in the batch.
        quantized = {}
        for name in self._cuts.keys() & columns.keys():
            cuts = self._cuts[name]
            unique_bins, inverse = np.unique(
                np.searchsorted(cuts, columns[name]), return_inverse=True
            )
            quantized[name] = cuts[unique_bins], inverse
        for router in self._routers:
            bins = {
                name: np.searchsorted(router.cuts[name], values).take(inverse)
                for name, (values, inverse) in quantized.items()
                if name in router.cuts
            }
            yield from router.look_up(bins, num_rows)


def _collect_splits(
    tree: Tree, node_id: int, first_bit: int, splits: dict[str, list]
) -> int:
    """Group splits by feature, each with its left subtree's bit range. Return the next free bit."""
    node = tree.get(node_id, EMPTY_LEAF)
    if node.feature is None:
        return first_bit + 1
    mid_bit = _collect_splits(tree, 2 * node_id, first_bit, splits)
    splits[node.feature].append((node, range(first_bit, mid_bit)))
    return _collect_splits(tree, 2 * node_id + 1, mid_bit, splits)


def _build_lookup_table(
    splits: list[tuple[Node, range]], num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature's cut points and the leaf bitmask for the bin ending at each one.

    Split outcomes are constant within a bin. The last cut point is NaN, which clears no bits.
    """
    categories = list({value for node, _ in splits for value in node.categories or ()})
    thresholds = [node.value for node, _ in splits] + [np.inf, np.nan]
    cuts = np.unique(
        np.concatenate([thresholds, categories, np.nextafter(categories, -np.inf)])
    )
    cut_index = {cut: index for index, cut in enumerate(cuts.tolist())}

    table = np.full((num_words, len(cuts)), _ALL_BITS, dtype=np.uint64)
    for node, left_bits in splits:
        bins_above = slice(cut_index.get(node.value, len(cuts)) + 1, -1)
        right_bins = (
            [cut_index[value] for value in node.categories]
            if node.categories
            else bins_above
        )
        word, shift = divmod(left_bits.start, _WORD_BITS)
        clear_mask = (2 ** len(left_bits) - 1) << shift
        while clear_mask:
            table[word, right_bins] &= ~clear_mask & _ALL_BITS
            word = word + 1
            clear_mask = clear_mask >> _WORD_BITS
    return cuts, np.ascontiguousarray(table.T)
