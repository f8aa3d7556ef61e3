"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. The
remaining ties have long common prefixes. They are inserted into blind tries, which store only
branching positions, so a shared prefix is skipped rather than compared bytewise at every level.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD_BYTES = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_ranks: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only its first ``depth`` bytes.

    Tied suffixes share a rank, which is the first index of their run.

    Args:
        data: The byte buffer.
        starts: The start offset of each suffix. At least ``depth`` bytes must follow each.
        bucket_ranks: For each suffix, the number of suffixes in preceding buckets.
        depth: The number of leading bytes to compare.
        shallow_depth: How many of those bytes quicksort compares, rounded down to 8-byte words.
    """
    # Pivots and trie insertions follow array order, so permute the input to randomize them.
    permutation = np.random.default_rng(0).permutation(len(starts))
    starts = starts[permutation]
    ranks = bucket_ranks[permutation].astype(np.int64)
    _multikey_quicksort(
        data, starts, ranks, min(shallow_depth, depth) // _WORD_BYTES * _WORD_BYTES
    )
    tied_indices = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied_indices):
        group_ids = np.unique(ranks[tied_indices], return_inverse=True)[1]
        ranks[tied_indices] += _BlindTries(
            data, starts[tied_indices], group_ids, depth
        ).ranks()
    result = np.empty_like(ranks)
    result[permutation] = ranks
    return result


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Refine ``ranks`` in place. Each pass splits every equal-rank partition three ways."""
    if not depth or not len(starts):
        return
    words = np.ndarray(len(data) - _WORD_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    num_suffixes = len(starts)
    pivots = np.empty(num_suffixes, np.uint64)
    active = np.arange(num_suffixes)
    partition = ranks.copy()
    matched_bytes = np.zeros(num_suffixes, np.int64)
    while len(active):
        keys = words[starts[active] + matched_bytes]
        pivots[partition] = keys
        pivot = pivots[partition]
        side = (keys >= pivot).astype(np.int64) + (keys > pivot)
        sizes = np.bincount(3 * partition + side, minlength=3 * num_suffixes)
        num_less = sizes[3 * partition]
        num_equal = sizes[3 * partition + 1]
        side_size = sizes[3 * partition + side]
        partition = partition + num_less * (side > 0) + num_equal * (side > 1)
        matched_bytes = matched_bytes + _WORD_BYTES * (side == 1)
        ranks[active] = partition
        unresolved = np.flatnonzero((side_size > 1) & (matched_bytes < depth))
        active = active[unresolved]
        partition = partition[unresolved]
        matched_bytes = matched_bytes[unresolved]


class _BlindTries:
    """One binary Patricia trie per group of strings, all built together in vectorized passes.

    Inserting string ``i`` creates node ``i``, which tests bit ``branch[i]`` and has child edges
    ``2 * i`` and ``2 * i + 1``. The remaining edges point to the roots. An edge points either to an
    internal node or to the leaf of string ``i``, encoded as ``~i``.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
    ) -> None:
        num_strings = len(starts)
        self._data = data
        self._starts = starts
        self._windows = sliding_window_view(data, depth)
        self._branch = np.zeros(num_strings, np.int64)
        self._edges = np.zeros(2 * num_strings + group_ids.max() + 1, np.int64)
        self._leaf_of = np.arange(num_strings)
        string_ids = np.arange(num_strings)
        edges = 2 * num_strings + group_ids
        self._edges[edges] = ~string_ids
        is_pending = self._edges[edges] != ~string_ids
        string_ids = string_ids[is_pending]
        edges = edges[is_pending]
        while len(string_ids):
            string_ids, edges = self._insert(string_ids, edges)

    def ranks(self) -> np.ndarray:
        """Return, for each string, how many in its group precede it in an in-order traversal."""
        num_strings = len(self._starts)
        # Leaf ``~i`` indexes these arrays from the end, and node ``i`` from the start.
        subtree_sizes = np.zeros(2 * num_strings, np.int64)
        offsets = np.zeros(2 * num_strings, np.int64)
        np.add.at(subtree_sizes, ~self._leaf_of, 1)
        levels = []
        frontier = self._edges[2 * num_strings :]
        while len(nodes := frontier[frontier >= 0]):
            left = self._edges[2 * nodes]
            right = self._edges[2 * nodes + 1]
            levels.append((nodes, left, right))
            frontier = np.concatenate([left, right])
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        for nodes, left, right in levels:
            offsets[left], offsets[right] = (
                offsets[nodes],
                offsets[nodes] + subtree_sizes[left],
            )
        return offsets[~self._leaf_of]

    def _insert(
        self, string_ids: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one string per edge, and return the pending strings with their current edges."""
        max_bits = np.full(len(string_ids), 8 * self._windows.shape[1])
        leaves = ~self._edges[self._descend(string_ids, edges, max_bits)]
        xor_bytes = (
            self._windows[self._starts[string_ids]]
            ^ self._windows[self._starts[leaves]]
        )
        mismatch_offset = (xor_bytes != 0).argmax(axis=1)
        mismatch_xor = xor_bytes[np.arange(len(string_ids)), mismatch_offset]
        has_mismatch = mismatch_xor != 0
        self._leaf_of[string_ids[~has_mismatch]] = leaves[~has_mismatch]

        string_ids = string_ids[has_mismatch]
        branch_bits = (8 * mismatch_offset + _LEADING_ZEROS[mismatch_xor])[has_mismatch]
        edges = self._descend(string_ids, edges[has_mismatch], branch_bits)
        old_children = self._edges[edges]
        self._edges[edges] = string_ids
        is_inserted = self._edges[edges] == string_ids
        nodes = string_ids[is_inserted]
        branch_bits = branch_bits[is_inserted]
        side = self._bit(nodes, branch_bits)
        self._branch[nodes] = branch_bits
        self._edges[2 * nodes + side] = ~nodes
        self._edges[2 * nodes + 1 - side] = old_children[is_inserted]
        return string_ids[~is_inserted], edges[~is_inserted]

    def _descend(
        self, string_ids: np.ndarray, edges: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Walk each string down its trie, stopping at a leaf or a branch at or past its limit."""
        edges = edges.copy()
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._edges[edges[active]]
            can_descend = (nodes >= 0) & (self._branch[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._bit(
                string_ids[active], self._branch[nodes]
            )
        return edges

    def _bit(self, string_ids: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[string_ids] + (bit_offsets >> 3)]
            >> (7 - (bit_offsets & 7))
        ) & 1
