"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from pricetide.operators.joins import lookup_join
from pricetide.operators.series import BLOCK, assign_range_blocks


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column for each key.

    The built-in ``median`` collects a whole group in one task. This range-partitions the distinct
    values into blocks, uses cumulative counts to find the blocks containing the median, and sorts
    only those. For an even row count, the two middle values are averaged.
    """
    value_counts = df.groupBy(*keys, value_column).agg(expr("count(*) AS weight"))
    blocks = assign_range_blocks(value_counts, [*keys, value_column])

    group_window = Window.partitionBy(*keys)
    block_sizes = blocks.groupBy(*keys, BLOCK).agg(expr("sum(weight) AS weight"))
    block_sizes = block_sizes.withColumns(
        {
            "total": F.sum("weight").over(group_window),
            "last_place": F.sum("weight").over(group_window.orderBy(BLOCK)),
        }
    )
    contains_median = (
        "last_place >= (total + 1) div 2 AND last_place - weight <= total div 2"
    )
    median_blocks = block_sizes.filter(contains_median).selectExpr(
        *keys, BLOCK, "total", "last_place - weight AS places_before"
    )

    block_window = Window.partitionBy(*keys, BLOCK).orderBy(value_column)
    return (
        lookup_join(blocks, median_blocks, [*keys, BLOCK])
        .withColumn(
            "last_place", col("places_before") + F.sum("weight").over(block_window)
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_column).alias("median"))
    )
