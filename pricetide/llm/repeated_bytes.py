"""Exact substring deduplication at the byte level, using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so windows are first partitioned by
content. The *anchor* of a window is its minimizer: the substring of a fixed, shorter length with
the lowest hash. Equal windows have equal anchors, and adjacent windows usually share one, so a text
splits into *segments* of windows with the same anchor. Segments whose anchor occurs only once are
skipped, and the rest are deduplicated and counted by a 128-bit digest. The distinct segments are
then shuffled by anchor into batches, and equal windows are adjacent in each batch's suffix array.

A skewed anchor has too many distinct segments for one batch, such as boilerplate that appears in
many contexts. Its segments are repartitioned by longer anchors, up to the full window length.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pricetide.llm.arrays import (
    SPANS_TYPE,
    Spans,
    mark_group_starts,
    flatten_text_bytes,
    get_parent_indices,
    concat_ranges,
    runs,
    mix_hashes,
    slice_by_size,
    hash_windows,
    get_window_starts,
)
from pricetide.llm.blocks import Block, Blocks
from pricetide.llm.columns import PassthroughColumns, Results
from pricetide.llm.suffix_array import build_suffix_array
from pricetide.llm.tallies import CountMinSketch
from pricetide.operators.joins import lookup_join
from pricetide.workspace import ScratchSpace, materialize

WINDOW_BYTES = 200
BATCH_BYTES = 1_000_000

_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
)
# Split periodic text into normal-sized segments, most of which are then duplicates of each other.
_MAX_WINDOWS_PER_SEGMENT = 144
_HASH_BATCH_SIZE = 1 << 16
_WORD_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a window that occurs more than once.

    Windows never cross documents. All occurrences are removed, including overlapping ones within a
    document, and duplicates are detected on the original input. ``batch_bytes`` controls the suffix
    array size and does not affect the result. Adds or overwrites these columns:

    - ``n_bytes``, ``n_removed``: the number of input bytes and removed bytes;
    - ``removed_spans``: the maximal removed ranges, as zero-based, end-exclusive byte offsets;
    - ``kept_bytes``: the remaining bytes, which may contain partial characters at span boundaries.

    Returns one row per input row. Null text is treated as empty, and text shorter than a window is
    unchanged. Rows with the same text are duplicates regardless of their ids. Text is never
    truncated, and an empty input returns an empty DataFrame.
    """
    if window_bytes < _WORD_BYTES:
        raise ValueError(f"A window needs at least {_WORD_BYTES} bytes.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = PassthroughColumns(docs, ["text"], result_schema.names)
    blocks = Blocks.write(passthrough.rows)
    lengths = (window_bytes // 3, window_bytes * 15 // 16, window_bytes)
    anchor_lengths = sorted({max(length, _WORD_BYTES) for length in lengths})
    with ScratchSpace(docs.sparkSession) as scratch:
        repeats_df = _find_repeats(
            blocks, window_bytes, anchor_lengths, batch_bytes, scratch
        )
        repeats_df = materialize(repeats_df, "repeated-bytes")
    return passthrough.restore(
        blocks.annotate(_remove_repeated_spans, result_schema, repeats_df)
    )


def _find_repeats(
    blocks: Blocks,
    window_bytes: int,
    anchor_lengths: Sequence[int],
    batch_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``block, start, end`` rows whose byte ranges cover exactly the repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths
    candidates_df = scratch.materialize(
        _find_candidate_segments(blocks, window_bytes, anchor_length), "segments"
    )
    # A window-length anchor has few distinct segments, so the last level needs no skew handling.
    segments_df = _deduplicate_segments(
        candidates_df, batch_bytes if remaining_lengths else math.inf
    )
    segments_df = scratch.materialize(segments_df, "distinct-segments")

    full_span = expr("array(struct(0L AS start, size AS end)) AS removed_spans")
    undecided_df = _with_segment_bytes(
        blocks, segments_df.filter("undecided AND NOT crowded")
    )
    repeats_df = _find_repeats_by_anchor(
        undecided_df, window_bytes, batch_bytes
    ).unionByName(segments_df.filter("NOT undecided").select("digest", full_span))
    skewed = segments_df.filter("undecided AND crowded")
    if not skewed.isEmpty():
        # Two copies of a segment are enough to detect it as a duplicate.
        copy_number = expr("explode(sequence(1, least(copies, 2))) AS copy")
        skewed = Blocks.write(
            _with_segment_bytes(blocks, skewed).select("digest", "text", copy_number),
            scratch,
        )
        skewed_repeats_df = _find_repeats(
            skewed, window_bytes, remaining_lengths, batch_bytes, scratch
        )
        spans_df = skewed.annotate(
            _remove_repeated_spans,
            StructType.fromDDL(_RESULT_SCHEMA),
            skewed_repeats_df,
        )
        repeats_df = repeats_df.unionByName(
            spans_df.filter("copy = 1").select("digest", "removed_spans")
        )
    return (
        lookup_join(
            candidates_df.select("digest", "block", "origin"), repeats_df, ["digest"]
        )
        .selectExpr("block", "origin", "inline(removed_spans)")
        .selectExpr("block", "origin + start AS start", "origin + end AS end")
    )


def _find_candidate_segments(
    blocks: Blocks, window_bytes: int, anchor_length: int
) -> DataFrame:
    """Return the locations of segments whose anchor may occur more than once."""
    sketch = CountMinSketch(
        blocks, ceiling=2, blocks_per_shard=(window_bytes - anchor_length) // 8 + 1
    )

    def hash_anchors(block: Block) -> np.ndarray:
        return _Anchors(block, window_bytes, anchor_length).hashes[:, None]

    def find_candidates(block: Block) -> Results:
        anchors = _Anchors(block, window_bytes, anchor_length)
        return anchors.segments(
            sketch.look_up(anchors.hashes[:, None], block.notes) > 1
        )

    schema = "anchor bigint, digest binary, size bigint, block bigint, origin bigint"
    return blocks.map(find_candidates, schema, sketch.count(blocks, hash_anchors))


def _deduplicate_segments(
    candidates_df: DataFrame, skew_threshold_bytes: float
) -> DataFrame:
    """Return one location per distinct segment, with its ``copies`` count and its anchor's flags.

    A duplicate segment is repeated in full, so an anchor is ``undecided`` only if one of its
    segments is unique.
    """
    segments_df = candidates_df.groupBy("anchor", "digest", "size").agg(
        expr("count(*) AS copies"), expr("min(struct(block, origin)) AS place")
    )
    anchor_flags_df = segments_df.groupBy("anchor").agg(
        expr("min(copies) = 1 AS undecided"),
        (F.sum("size") > skew_threshold_bytes).alias("crowded"),
    )
    return lookup_join(segments_df, anchor_flags_df, ["anchor"]).selectExpr(
        "* EXCEPT (place)", "place.*"
    )


def _with_segment_bytes(blocks: Blocks, segments_df: DataFrame) -> DataFrame:
    def extract_segments(block: Block) -> Results:
        data, _ = flatten_text_bytes(block.rows["text"])
        segments = block.notes
        locations = zip(segments["origin"].to_pylist(), segments["size"].to_pylist())
        texts = [data[offset : offset + size].tobytes() for offset, size in locations]
        return {name: segments[name] for name in ("anchor", "digest", "copies")} | {
            "text": texts
        }

    return blocks.map(
        extract_segments,
        "anchor bigint, digest binary, copies bigint, text binary",
        segments_df,
    )


def _remove_repeated_spans(block: Block) -> Results:
    data, bounds = flatten_text_bytes(block.rows["text"])
    removed_spans = Spans.covering(
        block.notes["start"].to_numpy(), block.notes["end"].to_numpy(), bounds
    )
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": removed_spans.sizes(),
        "removed_spans": removed_spans.to_arrow(),
        "kept_bytes": removed_spans.cut_from(data),
    }


class _Anchors:
    """All anchor occurrences in a block, each with the run of windows that share it."""

    def __init__(self, block: Block, window_bytes: int, anchor_length: int):
        self._block, self._window = block.id, window_bytes
        self._data, bounds = flatten_text_bytes(block.rows["text"])
        starts = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        last_anchor = -1
        for offset in range(0, len(self._data) - window_bytes + 1, _HASH_BATCH_SIZE):
            chunk = self._data[offset : offset + _HASH_BATCH_SIZE + window_bytes - 1]
            ngram_hashes = mix_hashes(mix_hashes(_sliding_uint64_view(chunk)))
            ngram_hashes = mix_hashes(
                hash_windows(ngram_hashes, anchor_length, _WORD_BYTES)
            )
            minimizers = _find_minimizers(
                ngram_hashes, window_bytes - anchor_length + 1
            )
            is_run_start = mark_group_starts(minimizers)
            is_run_start[0], last_anchor = (
                offset + minimizers[0] != last_anchor,
                offset + minimizers[-1],
            )
            starts.append(offset + np.flatnonzero(is_run_start))
            # Minimum hashes are biased towards small values, so rehash to distribute them evenly.
            hashes.append(mix_hashes(ngram_hashes[minimizers[is_run_start]], 1))
        self._keep_within_texts(np.concatenate(starts), np.concatenate(hashes), bounds)

    def _keep_within_texts(
        self, starts: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
    ):
        """Split runs around the windows that cross document boundaries, and drop those windows."""
        start_limits = np.maximum(bounds[1:] - self._window + 1, bounds[:-1])
        split_points = np.union1d(starts, np.concatenate([bounds, start_limits]))
        in_bounds = (
            split_points[:-1]
            < start_limits[get_parent_indices(bounds, split_points[:-1])]
        )
        self._starts, self._ends = (
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds],
        )
        self.hashes = hashes[get_parent_indices(starts, self._starts)]

    def segments(self, mask: np.ndarray) -> Results:
        """Return the segments of the runs selected by ``mask``.

        Adjacent runs with the same anchor, which occur in periodic text, are merged.
        """
        hashes = self.hashes[mask]
        starts = self._starts[mask]
        ends = self._ends[mask]
        is_group_start = mark_group_starts(hashes)
        is_group_start[1:] |= starts[1:] != ends[:-1]
        hashes = hashes[is_group_start]
        starts = starts[is_group_start]
        ends = ends[np.roll(is_group_start, -1)]

        max_windows = _MAX_WINDOWS_PER_SEGMENT
        n_segments = (ends - starts + max_windows - 1) // max_windows
        segment_starts = starts.repeat(n_segments) + max_windows * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        segment_ends = (
            np.minimum(segment_starts + max_windows, ends.repeat(n_segments))
            + self._window
            - 1
        )
        buffer = self._data.data
        byte_ranges = zip(segment_starts.tolist(), segment_ends.tolist())
        return {
            "anchor": hashes.repeat(n_segments).view(np.int64),
            "digest": [
                xxhash.xxh3_128_digest(buffer[start:end]) for start, end in byte_ranges
            ],
            "size": segment_ends - segment_starts,
            "block": np.full(len(segment_starts), self._block),
            "origin": segment_starts,
        }


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum per ``width`` consecutive hashes, by upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _find_repeats_by_anchor(
    segments_df: DataFrame, window_bytes: int, batch_bytes: int
) -> DataFrame:
    """Return ``digest, removed_spans`` for each segment that contains a repeated window."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor_batch in _batch_by_anchor(batches, batch_bytes):
            # Suffix sorting takes fewer steps when similar segments are not adjacent.
            batch = anchor_batch.sort_by("digest")
            repeats = _find_repeated_windows(batch, window_bytes)
            result = batch.select(["digest"]).append_column(
                "removed_spans", repeats.to_arrow()
            )
            yield result.filter(repeats.sizes() > 0)

    partitioned_df = segments_df.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        search_partition, f"digest binary, removed_spans {SPANS_TYPE}"
    )


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments to about ``target_bytes`` each, keeping every anchor in one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts, _ = runs(rows["anchor"].to_numpy())
        group_bytes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), group_starts
        )
        bounds = np.append(group_starts, len(rows))
        chunks = [
            rows[bounds[part.start] : bounds[part.stop]]
            for part in slice_by_size(group_bytes, target_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _find_repeated_windows(segments: pa.RecordBatch, window_bytes: int) -> Spans:
    """Return spans of windows that equal a suffix array neighbour or lie in a duplicate segment."""
    data, bounds = flatten_text_bytes(segments["text"])
    starts = get_window_starts(bounds, window_bytes)
    segment_indices = get_parent_indices(bounds, starts)
    # A zero sentinel ends each segment's Lyndon prefixes, so periodic ones resolve in one step.
    data = np.insert(data, bounds[1:], 0)
    positions = starts + segment_indices
    counts = np.zeros(len(data), np.uint8)
    counts[positions] = np.minimum(segments["copies"].to_numpy(), 2)[segment_indices]
    suffixes = build_suffix_array(data)
    suffixes = suffixes[counts[suffixes] > 0].astype(np.int64)

    words = _sliding_uint64_view(data)
    matches = np.arange(len(suffixes) - 1)
    for offset in (
        *range(0, window_bytes - _WORD_BYTES, _WORD_BYTES),
        window_bytes - _WORD_BYTES,
    ):
        matches = matches[
            words[suffixes[matches] + offset] == words[suffixes[matches + 1] + offset]
        ]
    counts[suffixes[matches]] = counts[suffixes[matches + 1]] = 2
    repeated_starts = starts[counts[positions] > 1]
    return Spans.covering(repeated_starts, repeated_starts + window_bytes, bounds)
