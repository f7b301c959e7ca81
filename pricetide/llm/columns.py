"""Helpers for adding an operator's result columns to a DataFrame with arbitrary column names.

Every operator follows the same rule: a result column replaces the input column of the same name
(case-insensitive), and all other input columns pass through unchanged.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.llm.arrays import slice_by_size
from pricetide.workspace import register_pickle_by_value

# Bytes of text a task processes at a time. Bounds memory use unless a single text is larger.
CHUNK_BYTES = 2_000_000
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64

Results = Mapping[str, object]


class PassthroughColumns:
    """Wraps a DataFrame and temporarily aliases the columns an operator does not use.

    The aliases prevent name collisions with the operator's intermediate columns.
    """

    def __init__(
        self, df: DataFrame, input_cols: Sequence[str], output_cols: Sequence[str] = ()
    ):
        names = df.columns
        aliases = [
            n.lower() if n.lower() in input_cols else f"_other_{i}"
            for i, n in enumerate(names)
        ]
        self._outer_names = {
            alias: name
            for alias, name in zip(aliases, names)
            if alias in input_cols or name.lower() not in output_cols
        }
        self.rows = df.toDF(*aliases).select(*self._outer_names)
        self._outer_names.update({name: name for name in output_cols})

    def restore(self, result_df: DataFrame) -> DataFrame:
        """Select the input columns under their original names, followed by the output columns."""
        return result_df.select(*self._outer_names).toDF(*self._outer_names.values())


def extend_schema(schema: StructType, result_schema: StructType) -> StructType:
    """Append the result fields to ``schema``, dropping existing fields of the same name."""
    retained_fields = [
        field for field in schema if field.name not in result_schema.names
    ]
    return StructType([*retained_fields, *result_schema]).toNullable()


def with_results(
    batch: pa.RecordBatch, results: Results, schema: pa.Schema
) -> pa.RecordBatch:
    """Add computed columns to a record batch."""
    columns = dict(zip(batch.schema.names, batch.columns)) | dict(results)
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def annotate(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Results],
    result_ddl: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns declared in ``result_ddl``, computed per chunk without a shuffle.

    ``input_cols`` lists the columns that ``func`` reads. Put the largest first, since it is used
    to size the chunks.
    """
    register_pickle_by_value()
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = PassthroughColumns(df, input_cols, result_schema.names)
    schema = extend_schema(passthrough.rows.schema, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, input_cols[0]):
            yield with_results(chunk, func(chunk), arrow_schema)

    return passthrough.restore(passthrough.rows.mapInArrow(annotate_batches, schema))
