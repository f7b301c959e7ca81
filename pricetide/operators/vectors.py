"""Pairwise comparison of coins' daily series in tiles of bounded size.

Each series is one row with the array columns ``days`` and ``values``. A group of series is
hash-partitioned into blocks, and each pair of blocks forms a tile that one task compares using
matrix operations. Candidate pairs are never materialized as rows, and a skewed group only
produces more tiles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.workspace import register_pickle_by_value

# Unpacking or reordering series needs several times their size in memory, so work in slices.
_SLICE_ROWS = 512
_SLICE_DAYS = 16


@dataclass(frozen=True)
class Tile:
    """Two blocks of series, sorted by coin, as a matrix with one column per day.

    ``rows`` holds all input columns except ``days`` and ``values``.
    """

    rows: pa.Table
    values: np.ndarray
    present: np.ndarray
    in_first_block: np.ndarray
    in_second_block: np.ndarray

    def coin_ids(self, indices: np.ndarray) -> pa.ChunkedArray:
        """Return the coin IDs at the given matrix row indices."""
        return self.rows["coin_id"].take(indices)


def build_daily_vectors(df: DataFrame, value_expr: str) -> DataFrame:
    """Aggregate daily rows into one row per coin with ``days`` and ``values`` arrays."""
    return (
        df.groupBy("coin_id")
        .agg(
            expr(
                f"collect_list(struct(unix_date(price_date) AS day, {value_expr} AS value)) AS v"
            )
        )
        .withColumn("v", sort_array("v"))
        .selectExpr("coin_id", "v.day AS days", "v.value AS values")
    )


def compare_in_tiles(
    vectors: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[Tile], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to every tile, covering each pair of series in a group exactly once.

    ``vectors`` must include each group's ``block_count``. See :func:`compare_blocks` for the
    ``compare_fn`` contract.
    """
    blocks = vectors.selectExpr(
        "* EXCEPT (block_count)",
        "pmod(xxhash64(coin_id), block_count) AS block",
        "block_count AS partners",
    )
    return compare_blocks(blocks, group_cols, compare_fn, schema)


def compare_blocks(
    vectors: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[Tile], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Pair each ``block`` with its group's first ``partners`` blocks and compare each tile.

    ``compare_fn`` yields dicts mapping the column names in ``schema`` to arrays, and must only
    compare the first block against the second. In a diagonal tile, every series is in both blocks.
    """
    register_pickle_by_value()
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in compare_fn(_read_tile(batches)):
            yield from pa.table(result, schema=result_schema).to_batches()

    return (
        vectors.selectExpr(
            "* EXCEPT (partners)", "explode(sequence(0, partners - 1)) AS partner"
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
        )
        .groupBy(*group_cols, "first_block", "second_block")
        .applyInArrow(compare_tile, schema)
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices small enough for :func:`to_dense_matrix`."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def to_dense_matrix(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct days, a zero-filled value matrix and a presence mask."""
    row_indices = pc.list_parent_indices(rows["days"]).to_numpy()
    flat_days = pc.list_flatten(rows["days"])
    days = pc.unique(flat_days).sort()
    col_indices = pc.index_in(flat_days, days).to_numpy()
    values = np.zeros((rows.num_rows, len(days)))
    present = np.zeros(values.shape, dtype=bool)
    values[row_indices, col_indices] = pc.list_flatten(rows["values"]).to_numpy()
    present[row_indices, col_indices] = True
    return days.to_numpy(), values, present


def _unpack(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Build a tile's rows and matrices in input order, resizing in place and retaining no batch."""
    rows, days = [], np.zeros(0, dtype=int)
    values, present = np.zeros((0, 0)), np.zeros((0, 0), dtype=bool)
    for batch in slice_batches(batches):
        batch_days, *batch_matrices = to_dense_matrix(batch)
        if len(new_days := np.setdiff1d(batch_days, days, assume_unique=True)):
            insert_at = np.searchsorted(days, new_days)
            days = np.insert(days, insert_at, new_days)
            values, present = (
                np.insert(matrix, insert_at, 0, axis=1) for matrix in (values, present)
            )
        start = len(values)
        col_indices = np.searchsorted(days, batch_days)
        for matrix, batch_matrix in zip((values, present), batch_matrices):
            matrix.resize((start + len(batch), len(days)), refcheck=False)
            matrix[start:, col_indices] = batch_matrix
        # A batch's columns share one buffer. Copy the retained columns so that it can be freed.
        rows.append(batch.drop_columns(["days", "values"]).take(np.arange(len(batch))))
    return pa.Table.from_batches(rows), values, present


def _read_tile(batches: Iterable[pa.RecordBatch]) -> Tile:
    rows, values, present = _unpack(batches)
    order = pc.sort_indices(rows["coin_id"]).to_numpy()
    rows = rows.take(order)
    for matrix in (values, present):
        for start in range(0, matrix.shape[1], _SLICE_DAYS):
            matrix[:, start : start + _SLICE_DAYS] = matrix[
                order, start : start + _SLICE_DAYS
            ]
    block_ids = rows["block"].to_numpy()
    return Tile(
        rows,
        values,
        present,
        in_first_block=block_ids == rows["first_block"].to_numpy(),
        in_second_block=block_ids == rows["second_block"].to_numpy(),
    )
