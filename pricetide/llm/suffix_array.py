"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting" (2016). The Lyndon prefix of a suffix extends up to
the next smaller suffix. Suffixes are initially grouped by their first byte. Phase 1 processes the
groups in descending order: each member's prefix is appended to that of its previous smaller
suffix, which moves into a new group above the remainder of its old one. After this phase, suffixes
share a group only if they have the same Lyndon prefix. Phase 2 runs in ascending order and sorts
each group by the suffixes that follow the prefix, whose ranks are already known.

Consecutive independent groups are processed as one batch so that NumPy can vectorise the work.
"""

import numpy as np

from pricetide.llm.arrays import (
    lengths_to_offsets,
    mark_group_starts,
    concat_ranges,
    runs,
)

_SENTINELS = 2
_LEAST_REACH = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    groups = _LyndonGroups(data)
    batch_ranges = []
    end = len(data) + _SENTINELS
    window_size = _LEAST_REACH
    while end > _SENTINELS:
        start = groups.close_highest(end, window_size)
        batch_ranges.append((start, end))
        end, window_size = start, max(
            min(2 * (end - start), 2 * window_size), window_size // 2, _LEAST_REACH
        )
    for start, end in reversed(batch_ranges):
        groups.order_members(start, end)
    return groups.suffixes[_SENTINELS:] - 1


class _LyndonGroups:
    """Suffix groups, each stored in a contiguous slot range and identified by its first slot."""

    def __init__(self, data: np.ndarray):
        # Sentinels guarantee that every suffix has a previous and a next smaller suffix.
        symbols = np.empty(len(data) + _SENTINELS, np.uint16)
        symbols[0], symbols[1:-1], symbols[-1] = 1, data + np.uint16(_SENTINELS), 0
        positions = np.arange(len(symbols), dtype=np.int32)
        bucket_offsets = lengths_to_offsets(np.bincount(symbols)).astype(np.int32)

        self.suffixes = np.argsort(symbols, kind="stable").astype(np.int32)
        self.slot = np.empty_like(positions)
        self.slot[self.suffixes] = positions
        self.group = bucket_offsets[symbols]
        self.group_end = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        # Unprocessed suffixes form a doubly linked list. When a suffix is processed, its neighbours
        # are the nearest smaller suffixes, after skipping consecutive repeats of its own prefix.
        self.previous = positions - 1
        self.following = positions + 1
        self.repeats = np.zeros_like(positions)

    def close_highest(self, end: int, window_size: int) -> int:
        """Process groups in roughly ``window_size`` slots before ``end`` and return the new end."""
        start = int(self.group[self.suffixes[max(end - window_size, _SENTINELS)]])
        if end - start > 2 * window_size and self.group_end[start] < end:
            start = int(self.group_end[start])
        members = np.sort(self.suffixes[start:end]).astype(np.int64)
        groups = self.group[members]
        adjacent = self.previous[members[1:]] == members[:-1]
        # If two neighbours are in different groups, the higher group must be processed first.
        conflicts = adjacent & (groups[1:] != groups[:-1])
        if conflicts.any():
            start = int(
                self.group_end[np.minimum(groups[1:], groups[:-1])[conflicts].max()]
            )
            members = members[groups >= start]
            adjacent = self.previous[members[1:]] == members[:-1]

        run_offsets = np.concatenate([[True], ~adjacent, [True]]).nonzero()[0]
        run_heads = members[run_offsets[:-1]]
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        parents = self.previous[run_heads]
        successors = self.following[members[run_offsets[1:] - 1]]
        self.following[members] = successors.repeat(run_lengths)
        self.repeats[members] = run_offsets[1:].repeat(run_lengths) - np.arange(
            len(members)
        )
        self.following[parents], self.previous[successors] = successors, parents
        # A run is never longer than its group, so this sum sorts by group, then by run length.
        self._regroup(parents, self.group[run_heads] + run_lengths)
        return start

    def _regroup(self, parents: np.ndarray, extensions: np.ndarray) -> None:
        """Move suffixes to the end of their groups, creating one new group per prefix extension."""
        keys = self.group[parents].astype(np.int64) << 32 | extensions
        order = keys.argsort()
        parents = parents[order].astype(np.int64)
        keys = keys[order]
        run_starts, counts = runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        new_ends = self.group_end[old_groups] - counts
        slots = concat_ranges(new_ends, counts)

        vacated = self.slot[parents]
        vacated = vacated[vacated < new_ends.repeat(counts)]
        self.slot[parents] = -1
        displaced = self.suffixes[slots]
        displaced = displaced[self.slot[displaced] >= 0]
        self.suffixes[vacated], self.slot[displaced] = displaced, vacated
        self.suffixes[slots], self.slot[parents] = parents, slots

        run_starts, counts = runs(keys)
        self.group_end[old_groups] = new_ends
        self.group_end[slots[run_starts]] = slots[run_starts] + counts
        self.group[parents] = slots[run_starts].repeat(counts)

    def order_members(self, start: int, end: int) -> None:
        """Sort the suffixes within one batch of groups. All lower slots must already be final."""
        members = self.suffixes[start:end].astype(np.int64)
        groups = self.group[members]
        if mark_group_starts(groups).all():
            return
        prefix_ranks = (groups + self.repeats[members]).astype(np.int64)
        members = members[
            (prefix_ranks << 32 | self.slot[self.following[members]]).argsort()
        ]
        self.suffixes[start:end], self.slot[members] = members, np.arange(start, end)
