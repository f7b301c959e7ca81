"""Sharded counters that give each block the corpus-wide frequency of its keys.

The key space is range-partitioned into shards, whose number scales with the corpus. Each block
pre-aggregates its keys and emits one packed row per shard. Each shard sums the partial counts and
returns the totals for every row. This avoids any broadcast or collect, shuffles only a few bytes
per key, and handles skew: even a hot key is sent only once per block.

Keys are passed as a 2D array with one or two 64-bit hashes per row.
"""

# Counters are pickled by value for executors. Defer annotations so their types aren't pickled too.
from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricetide.llm.arrays import (
    to_binary_array,
    mark_group_starts,
    flatten_text_bytes,
    concat_ranges,
    runs,
    mix_hashes,
)
from pricetide.llm.blocks import Block, Blocks

_NO_BLOCK = -1


class ShardedCounter(ABC):
    """Base class for corpus-wide counters that saturate at ``ceiling`` (at most 255).

    Each shard holds roughly ``blocks_per_shard`` blocks' worth of keys. After receiving
    ``backlog_rows`` rows, it compacts the buffered rows whose keys are all saturated.
    """

    def __init__(
        self,
        blocks: Blocks,
        ceiling: int,
        blocks_per_shard: int,
        backlog_rows: int = 1_000_000,
    ):
        self._shards = max(math.ceil(blocks.count / blocks_per_shard), 1)
        self._ceiling = ceiling
        self._backlog_rows = backlog_rows

    def count(
        self,
        blocks: Blocks,
        extract_keys: Callable[[Block], np.ndarray],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Count keys across all blocks and return the per-block side input for :meth:`look_up`."""

        def pre_aggregate(block: Block) -> dict:
            unique_keys, inverse = _unique_keys_with_inverse(extract_keys(block))
            shard_ids = (unique_keys[:, 0] >> 32) * self._shards >> 32
            shard_starts, _ = runs(shard_ids)
            offsets = np.append(shard_starts, len(unique_keys))
            return {
                "shard": shard_ids[shard_starts].astype(np.int64),
                "block": np.full(len(shard_starts), block.id),
                "first": shard_starts,
                "keys": to_binary_array(self._encode(unique_keys), offsets),
                "counts": to_binary_array(
                    self._saturate(np.bincount(inverse)), offsets
                ),
            }

        partial_schema = (
            "shard bigint, block bigint, first bigint, keys binary, counts binary"
        )

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield self._answer(batches)

        # Sort so that the output is deterministic if a shard is recomputed after a failure.
        return (
            blocks.map(pre_aggregate, partial_schema, side_input)
            .repartition("shard")
            .sortWithinPartitions("shard", "block")
            .groupBy("shard")
            .applyInArrow(aggregate_shard, "block bigint, first bigint, counts binary")
            .withColumn("tally", lit(type(self).__name__))
        )

    def look_up(self, keys: np.ndarray, side_input: pa.Table) -> np.ndarray:
        """Return each key's corpus-wide count. ``keys`` must match those counted for the block."""
        unique_keys, inverse = _unique_keys_with_inverse(keys)
        counter_rows = side_input.filter(
            pc.equal(side_input["tally"], type(self).__name__)
        )
        counts, offsets = flatten_text_bytes(counter_rows["counts"])
        totals = np.full(len(unique_keys), self._ceiling, np.uint8)
        totals[concat_ranges(counter_rows["first"].to_numpy(), np.diff(offsets))] = (
            counts
        )
        return totals[inverse]

    @abstractmethod
    def _encode(self, keys: np.ndarray) -> np.ndarray:
        """Encode keys for the shuffle, keeping only the bits that a shard needs."""

    @abstractmethod
    def _add_up(self, encoded_keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum counts by key and return the total for each entry in the raw key buffer."""

    def _saturate(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts, self._ceiling).astype(np.uint8)

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        buffered, new_row_count = [], 0
        for batch in batches:
            buffered.append(batch)
            new_row_count += len(batch)
            if new_row_count > self._backlog_rows:
                buffered = [self._without_saturated(pa.concat_batches(buffered))]
                new_row_count = 0
        partials = pa.concat_batches(buffered)
        totals = to_binary_array(*self._totals(partials))
        result = partials.select(["block", "first"]).append_column("counts", totals)
        return result.filter(pc.not_equal(result["block"], _NO_BLOCK))

    def _totals(self, partials: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        counts, offsets = flatten_text_bytes(partials["counts"])
        return (
            self._saturate(
                self._add_up(flatten_text_bytes(partials["keys"])[0], counts)
            ),
            offsets,
        )

    def _without_saturated(self, partials: pa.RecordBatch) -> pa.RecordBatch:
        """Compact fully saturated rows, which need no output, into one row of distinct keys."""
        totals, offsets = self._totals(partials)
        saturated = np.minimum.reduceat(totals, offsets[:-1]) == self._ceiling
        if not saturated.any():
            return partials
        keys = flatten_text_bytes(partials["keys"])[0].reshape(len(totals), -1)
        keys = np.unique(keys[np.repeat(saturated, np.diff(offsets))], axis=0)
        counts = bytes([self._ceiling]) * len(keys)
        compacted = [{"block": _NO_BLOCK, "keys": keys.tobytes(), "counts": counts}]
        return pa.concat_batches(
            [
                partials.filter(~saturated),
                pa.RecordBatch.from_pylist(compacted, partials.schema),
            ]
        )


class CountMinSketch(ShardedCounter):
    """Approximate counter that never undercounts and rarely overcounts.

    See Cormode and Muthukrishnan (2005). All cells for a key are in one shard and are derived from
    32 bits of the key. Per-block sketches are sparse, so they are shuffled as those bits and their
    counts. Shards merge the sketches of all blocks by element-wise addition.
    """

    DEPTH = 3
    CELLS_PER_KEY = 4

    def _encode(self, keys: np.ndarray) -> np.ndarray:
        return keys[:, 0].astype(np.uint32)

    def _add_up(self, encoded_keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        keys = encoded_keys.view(np.uint32).astype(np.uint64)
        width = self.CELLS_PER_KEY * len(keys)
        estimates = np.full(len(keys), np.inf)
        for row in range(self.DEPTH):
            cells = ((mix_hashes(keys, row) >> 32) * width >> 32).astype(np.int64)
            np.minimum(estimates, np.bincount(cells, counts)[cells], out=estimates)
        return estimates


class ExactCounter(ShardedCounter):
    """Exact counter for 128-bit keys."""

    def _encode(self, keys: np.ndarray) -> np.ndarray:
        return keys

    def _add_up(self, encoded_keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, inverse = _unique_keys_with_inverse(
            encoded_keys.view(np.uint64).reshape(-1, 2)
        )
        return np.bincount(inverse, counts)[inverse]


def _unique_keys_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices that reconstruct the input."""
    order = np.argsort(keys[:, 0])
    sorted_keys = keys.take(order, axis=0)
    is_first = mark_group_starts(*sorted_keys.T)
    if not np.array_equal(is_first, mark_group_starts(sorted_keys[:, 0])):
        order = np.lexsort(keys.T[::-1])
        sorted_keys = keys.take(order, axis=0)
        is_first = mark_group_starts(*sorted_keys.T)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first, axis=0), inverse
