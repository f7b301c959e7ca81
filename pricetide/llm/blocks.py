"""Corpus storage in evenly sized, compressed blocks for multi-pass operators.

Rows are split into blocks by position rather than by key, so duplicates cannot cause skew. Blocks
are materialized once to shared storage, which gives every row a stable ID even when the input IDs
are null or duplicated. Results from one pass are joined back to their blocks as *notes*: narrow
rows with ``block`` as the join key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.llm.columns import (
    CHUNK_BYTES,
    Results,
    extend_schema,
    iter_text_chunks,
    with_results,
)
from pricetide.workspace import ScratchSpace, materialize, register_pickle_by_value

BLOCK_BYTES_SETTING = "spark.pricetide.llm.blockBytes"

_ROWS_PER_TASK_BITS = 33


class Block(NamedTuple):
    """The rows of one block and any notes joined to it."""

    id: int
    rows: pa.RecordBatch
    notes: pa.Table | None = None

    def row_ids(self) -> np.ndarray:
        """Return row IDs that are unique across all blocks."""
        return self.id + np.arange(len(self.rows))


@dataclass(frozen=True)
class Blocks:
    """Materialized blocks of rows with a ``text`` column."""

    packed: DataFrame
    schema: StructType
    count: int

    @classmethod
    def write(cls, df: DataFrame, scratch: ScratchSpace | None = None) -> Self:
        """Pack rows into compressed blocks and materialize them.

        The blocks persist for the lifetime of ``scratch``, or of the application if it is omitted.
        """
        register_pickle_by_value()
        block_bytes = int(
            df.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(CHUNK_BYTES))
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_row_id = TaskContext.get().partitionId() << _ROWS_PER_TASK_BITS
            for chunk in iter_text_chunks(batches, limit=block_bytes):
                yield pa.record_batch(
                    {"block": [first_row_id], "payload": [_compress(chunk)]}
                )
                first_row_id += len(chunk)

        materialize_fn = scratch.materialize if scratch else materialize
        packed_df = materialize_fn(
            df.mapInArrow(pack_batches, "block bigint, payload binary"), "text-blocks"
        )
        return cls(packed_df, df.schema, packed_df.count())

    def map(
        self,
        func: Callable[[Block], Results | pa.RecordBatch],
        schema: str | StructType,
        notes_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)

        def process_block(packed: pa.Table, block_notes: pa.Table | None) -> pa.Table:
            rows = pa.ipc.open_stream(
                packed["payload"][0].as_buffer()
            ).read_next_batch()
            result = func(Block(packed["block"][0].as_py(), rows, block_notes))
            return pa.table(result, schema=arrow_schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from process_block(batch.slice(index, 1), None).to_batches()

        if notes_df is None:
            return self.packed.mapInArrow(process_batches, schema)
        # Recreate the key column to avoid an ambiguous self-join when notes derive from the blocks.
        grouped_notes = notes_df.withColumn("block", col("block") + 0).groupBy("block")
        return (
            self.packed.groupBy("block")
            .cogroup(grouped_notes)
            .applyInArrow(process_block, schema)
        )

    def annotate(
        self,
        func: Callable[[Block], Results],
        result_schema: StructType,
        notes_df: DataFrame,
    ) -> DataFrame:
        """Add the ``result_schema`` columns to every row, computed per block by ``func``."""
        schema = extend_schema(self.schema, result_schema)
        arrow_schema = to_arrow_schema(schema)
        return self.map(
            lambda block: with_results(block.rows, func(block), arrow_schema),
            schema,
            notes_df,
        )


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
