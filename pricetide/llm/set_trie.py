"""Jaccard similarity search over a bounded number of sets, using a prefix tree (trie).

Each set is encoded as a row of bits in one global element order. The trie branches on 64 bits at a
time and uses path compression. All probes traverse it together. The overlap with a prefix is
computed once for all sets that share it, and a probe is pruned from a subtree as soon as the
remaining elements cannot raise its similarity to the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from pricetide.llm.arrays import get_parent_indices, runs

# Initial step size in levels. Long edges are traversed in growing steps to prune probes early.
_FIRST_STEP = 8


def meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold in exact arithmetic, given two sets' overlap and summed sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def build_bit_matrix(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per element found in multiple sets."""
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    columns = (np.cumsum(is_shared) - 1)[inverse][is_shared[inverse]].astype(np.uint64)
    bits = np.zeros((len(bounds) - 1, np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.add.at(
        bits,
        (get_parent_indices(bounds)[is_shared[inverse]], columns >> 6),
        1 << (columns & 63),
    )
    return bits


class SetTrie:
    """A prefix tree over the ``indexed_rows`` of a bit matrix.

    ``sizes`` holds the full set sizes, including unshared elements omitted from the matrix.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, indexed_rows: np.ndarray):
        self._bits = bits
        self._sizes = sizes
        self._levels = bits.shape[1]
        # Sort the leaves so that every subtree is a contiguous range.
        self._leaves = indexed_rows[
            bits[indexed_rows].view(f"S{8 * self._levels}").ravel().argsort()
        ]
        self._remaining = np.zeros((len(bits), self._levels + 1), np.int32)
        self._remaining[:, -2::-1] = np.bitwise_count(bits[:, ::-1]).cumsum(
            axis=1, dtype=np.int32
        )

    def matches(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed rows with their matching probes. A pair of indexed rows is emitted once."""
        leaf_ranks = np.full(len(self._bits), len(self._leaves))
        leaf_ranks[self._leaves] = np.arange(len(self._leaves))
        stack = [(0, len(self._leaves), 0, probes, np.zeros(len(probes), np.int64))]
        while stack:
            start, count, level, probes, overlaps = stack.pop()
            is_after_start = leaf_ranks[probes] > start
            if not count or not is_after_start.any():
                continue
            leaves = self._leaves[start : start + count]
            level, probes, overlaps = self._descend(
                leaves,
                level,
                probes[is_after_start],
                overlaps[is_after_start],
                threshold,
            )
            if not len(probes):
                continue
            if level < self._levels:
                branches = zip(*runs(self._bits[leaves, level]))
                stack += [
                    (start + offset, size, level, probes, overlaps)
                    for offset, size in branches
                ]
                continue
            for leaf in leaves:
                is_similar = meets_threshold(
                    overlaps, self._sizes[probes] + self._sizes[leaf], threshold
                )
                yield leaf, probes[is_similar & (leaf_ranks[probes] > leaf_ranks[leaf])]

    def _descend(
        self,
        leaves: np.ndarray,
        level: int,
        probes: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Advance along the common prefix of ``leaves`` and prune probes that cannot match any."""
        step = slice(level, 2 * level + _FIRST_STEP)
        edge = self._bits[leaves[0], step]
        mismatches = np.flatnonzero(edge != self._bits[leaves[-1], step])
        edge = edge[: mismatches[0]] if len(mismatches) else edge
        end = level + len(edge)

        edge_overlaps = np.bitwise_count(self._bits[probes, level:end] & edge)
        overlaps = overlaps + edge_overlaps.sum(axis=1, dtype=np.int64)
        max_remaining = np.minimum(
            self._remaining[probes, end], self._remaining[leaves, end].max()
        )
        min_size_sums = self._sizes[probes] + self._sizes[leaves].min()
        can_match = meets_threshold(overlaps + max_remaining, min_size_sums, threshold)
        return end, probes[can_match], overlaps[can_match]
