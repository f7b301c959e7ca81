"""Skew-tolerant, row-based window functions over per-coin time series of any length.

A standard window sorts a whole series in one task. Here a hot coin, one with more than a task's
share of the rows, is split into consecutive blocks instead. Each block is padded with the overlap
rows that its frames need from neighbouring blocks, so the results match a standard window.

Callers pass a function that builds new columns from the ordered window, and specify how many
rows ``before`` and ``after`` the current row those columns may read.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from pricetide.functions.times import DAY_MS, time_bucket_index
from pricetide.operators.prices import deduplicate_ticks, filter_valid_points
from pricetide.session import get_shuffle_partitions
from pricetide.workspace import cached, materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

BLOCK = "_block"
# Below this row count, sorting a series in one task is faster than splitting it.
MIN_SPLIT_ROWS_SETTING = "spark.pricetide.minSplitRows"
_MIN_SPLIT_ROWS = 20_000
_COPIES_PER_CHUNK = 100_000
# Tasks that process coins end to end hold several copies of each row, so they get fewer rows.
_TASKS_PER_PARTITION = 4
_MOST_TASK_ROWS = 250_000


class PartitionedFeed(NamedTuple):
    """Valid feed rows, split into regular coins (partitioned by coin) and unshuffled hot coins."""

    whole_coins: DataFrame
    hot_coins: DataFrame | None
    last_ms: int | None


def apply_tick_window(
    points: DataFrame, build_columns: WindowColumns, before: int = 0, after: int = 0
) -> DataFrame:
    """Deduplicate ticks and add window columns ordered by time. Hot coins are split by day."""
    is_hot = hot_coins(points)
    regular_df = _deduplicate_and_sort_ticks(
        points.filter(~is_hot) if is_hot is not None else points
    )
    regular_df = regular_df.withColumns(
        build_columns(Window.partitionBy("coin_id").orderBy("epoch_ms"))
    )
    if is_hot is None:
        return regular_df
    blocks = deduplicate_ticks(points.filter(is_hot)).withColumn(
        BLOCK, time_bucket_index("epoch_ms", DAY_MS)
    )
    return regular_df.unionByName(
        _apply_block_window(blocks, ["epoch_ms"], build_columns, before, after)
    )


def apply_row_window(
    df: DataFrame,
    order_by: Sequence[str],
    build_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add per-coin window columns ordered by ``order_by``. Rows that tie on it must be identical.

    Any number of rows can share a date or be exact duplicates, so hot coins are range-partitioned
    into blocks of similar size. Duplicates are numbered so a block boundary can fall between them.
    """
    is_hot = hot_coins(df)
    regular_df = df.filter(~is_hot) if is_hot is not None else df
    regular_df = regular_df.withColumns(
        build_columns(Window.partitionBy("coin_id").orderBy(*order_by))
    )
    if is_hot is None:
        return regular_df
    order_by = [*order_by, "_copy"]
    blocks = assign_range_blocks(
        _number_duplicates(df.filter(is_hot)), ["coin_id", *order_by]
    )
    return regular_df.unionByName(
        _apply_block_window(blocks, order_by, build_columns, before, after).drop(
            "_copy"
        )
    )


def hot_coins(df: DataFrame) -> Column | None:
    """Return a predicate matching hot coins, or None if there are none.

    A hot coin has more rows than both the average shuffle partition and the minimum split size,
    so there are fewer hot coins than shuffle partitions, regardless of data size.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(_MIN_SPLIT_ROWS)))
    threshold = df.selectExpr(
        f"greatest(count(*) / {get_shuffle_partitions(spark)}, {min_rows})"
    )
    counts = df.groupBy("coin_id").count().dropna()
    hot_ids = [
        row.coin_id
        for row in counts.filter(col("count") > threshold.scalar()).collect()
    ]
    return (
        col("coin_id").isNotNull() & col("coin_id").isin(hot_ids) if hot_ids else None
    )


def partition_by_coin(points: DataFrame) -> PartitionedFeed:
    """Repartition regular coins by ``coin_id`` so that downstream per-coin steps need no shuffle.

    A coin is hot if it has more than half the average rows per task and exceeds the minimum split
    size. The shuffle partition count bounds the number of hot coins, regardless of data size.
    """
    spark = points.sparkSession
    valid_df = filter_valid_points(points)
    min_rows = int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(_MIN_SPLIT_ROWS)))
    agg_exprs = expr("count(*) AS rows"), expr("max(epoch_ms) AS last_ms")
    with cached(valid_df.groupBy("coin_id").agg(*agg_exprs)) as coin_stats:
        total_rows, last_ms = coin_stats.selectExpr(
            "nvl(sum(rows), 1)", "max(last_ms)"
        ).first()
        rows_per_task = math.ceil(
            total_rows / (_TASKS_PER_PARTITION * get_shuffle_partitions(spark))
        )
        hot_coin_stats = coin_stats.filter(
            col("rows") > max(rows_per_task // 2, min_rows)
        ).collect()
    num_partitions = math.ceil(
        total_rows / min(max(rows_per_task, min_rows), _MOST_TASK_ROWS)
    )
    if not hot_coin_stats:
        return PartitionedFeed(
            valid_df.repartition(num_partitions, "coin_id"), None, last_ms
        )
    hot_ids = [row.coin_id for row in hot_coin_stats if row.coin_id is not None]
    is_hot = col("coin_id").isNull() | col("coin_id").isin(hot_ids)
    regular_df = valid_df.filter(~is_hot).repartition(num_partitions, "coin_id")
    return PartitionedFeed(regular_df, valid_df.filter(is_hot), last_ms)


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by`` into blocks of similar size, numbered in that order.

    Block boundaries come from a sample, so the result is materialized to ensure that downstream
    reads and task retries see the same blocks.
    """
    blocks = df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    return materialize(blocks, "blocks")


def _deduplicate_and_sort_ticks(points: DataFrame) -> DataFrame:
    """Deduplicate ticks using the shuffle and sort that a per-coin window already requires."""
    dedup_window = Window.partitionBy("coin_id").orderBy(
        "epoch_ms", "fetched_at", "price"
    )
    return (
        filter_valid_points(points)
        .withColumn(
            "repeats", lag("epoch_ms").over(dedup_window).eqNullSafe(col("epoch_ms"))
        )
        .filter("NOT repeats")
        .select("coin_id", "epoch_ms", "price")
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows in ``_copy``, distributing heavily duplicated rows across tasks."""
    chunks = (
        df.groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
        .selectExpr(
            "*", f"explode(sequence(1, _copies, {_COPIES_PER_CHUNK})) AS _first"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    chunk_end_sql = f"least(_first + {_COPIES_PER_CHUNK - 1}, _copies)"
    return chunks.select(
        *df.columns, expr(f"explode(sequence(_first, {chunk_end_sql})) AS _copy")
    )


def _apply_block_window(
    blocks: DataFrame,
    order_by: Sequence[str],
    build_columns: WindowColumns,
    before: int,
    after: int,
) -> DataFrame:
    padded = blocks.withColumn("_own", lit(True))
    for num_rows, sort_direction in ((before, desc), (after, asc)):
        if num_rows:
            overlap_rows = _get_overlap_rows(blocks, order_by, num_rows, sort_direction)
            padded = padded.unionByName(overlap_rows.withColumn("_own", lit(False)))

    # With so few keys, assigning blocks round-robin balances tasks better than hash partitioning.
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    partition_id = expr(f"int(pmod(hash(coin_id) + bigint({BLOCK}), {num_partitions}))")
    block_window = Window.partitionBy(BLOCK, "coin_id", "_turn").orderBy(*order_by)
    return (
        padded.withColumn("_turn", partition_id)
        .repartitionById(num_partitions, "_turn")
        .withColumns(build_columns(block_window))
        .filter("_own")
        .drop(BLOCK, "_turn", "_own")
    )


def _get_overlap_rows(
    blocks: DataFrame,
    order_by: Sequence[str],
    num_rows: int,
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    """Return the ``num_rows`` rows before or after each block, labelled with that block's number.

    ``sort_direction`` is descending for preceding rows and ascending for following rows. A block
    may have only one row, so boundary rows are read from up to ``num_rows`` neighbouring blocks.
    """
    row_struct = struct("_place", *(name for name in blocks.columns if name != BLOCK))
    boundary_window = Window.partitionBy(BLOCK, "coin_id").orderBy(
        *map(sort_direction, order_by)
    )
    boundary_rows = (
        blocks.withColumn("_place", row_number().over(boundary_window))
        .filter(f"_place <= {num_rows}")
        .groupBy(BLOCK, "coin_id")
        .agg(sort_array(collect_list(row_struct)).alias("_edge"))
    )
    neighbour_window = (
        Window.partitionBy("coin_id")
        .orderBy(sort_direction(BLOCK))
        .rowsBetween(1, num_rows)
    )
    overlaps = boundary_rows.select(
        BLOCK, collect_list("_edge").over(neighbour_window).alias("_edges")
    )
    return overlaps.selectExpr(
        BLOCK, f"inline(slice(flatten(_edges), 1, {num_rows}))"
    ).drop("_place")
