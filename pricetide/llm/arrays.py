"""NumPy and Arrow helpers for vectorized processing of text batches.

The items (bytes or words) of all texts are stored in one flat array. Text ``i`` occupies the
half-open range from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Fibonacci hashing constant: an odd number near 2^64 / golden ratio, whose multiples spread evenly.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(
    offsets: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of the text containing each position, defaulting to all positions."""
    if positions is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs in any column from the previous."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    boundaries = np.append(mark_group_starts(*columns), True).nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is at most ``limit``."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def mix_hashes(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply a salt-dependent, bijective mixing function to 64-bit values."""
    mixed = values >> np.uint64(32)
    mixed ^= values
    mixed *= np.uint64(_HASH_MULTIPLIER * (2 * salt + 1) % 2**64)
    return mixed


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash all sliding windows of ``width`` items, given the window hashes for ``current_width``.

    Each step combines two windows into one of up to twice the width.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = mix_hashes(hashes[:-step], current_width)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def get_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of each window of ``width`` items that fits within one text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array over ``data``, split at the given item offsets."""
    byte_offsets = (offsets * data.strides[0]).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list of values per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Spans(NamedTuple):
    """Sorted intervals, disjoint and non-adjacent within a text. ``bounds`` holds text offsets."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def covering(
        cls, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> Self:
        """Merge overlapping or adjacent intervals per text. Each must lie within a single text."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        running_max_end = np.maximum.accumulate(ends[order])
        is_span_start = mark_group_starts(get_parent_indices(offsets, starts))
        is_span_start[1:] |= starts[1:] > running_max_end[:-1]
        return cls(
            starts[is_span_start], running_max_end[np.roll(is_span_start, -1)], offsets
        )

    def sizes(self) -> np.ndarray:
        """Return the number of items covered by spans in each text."""
        return np.diff(lengths_to_offsets(self.ends - self.starts)[self._firsts()])

    def to_arrow(self) -> pa.ListArray:
        """Return each text's spans as :data:`SPANS_TYPE`, zero-based and end-exclusive."""
        text_starts = self.bounds[get_parent_indices(self.bounds, self.starts)]
        fields = [self.starts - text_starts, self.ends - text_starts]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end"]), self._firsts()
        )

    def cut_from(self, data: np.ndarray) -> pa.BinaryArray:
        """Return each text with the bytes covered by its spans removed."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return to_binary_array(
            data[keep_mask], lengths_to_offsets(np.diff(self.bounds) - self.sizes())
        )

    def _firsts(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.bounds)
