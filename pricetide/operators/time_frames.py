"""Time-based trailing averages for series of any density.

A range window re-aggregates its whole frame for every row and sorts each series in a single task.
This module instead splits an N-day frame into three partial aggregates: the current day up to the
tick, the preceding N - 1 full days, and the remainder of the day before those, after the same time
of day. Cost is linear in the tick count, and work is partitioned by coin and day. Nothing is
subtracted, so an outlier leaves no residual rounding error once it exits the frame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, struct

from pricetide.functions.times import DAY_MS, time_bucket_index


def with_time_window_averages(
    ticks: DataFrame, window_days: Sequence[int], max_epoch_ms: int | None = None
) -> DataFrame:
    """Add ``avg_N_days`` and ``ticks_in_N`` per N-day window, excluding ticks exactly N days old.

    Input already partitioned by coin is not reshuffled. Pass ``max_epoch_ms``, an upper bound on
    the tick timestamps, to skip the scan that would compute it.
    """
    max_day_df = ticks.agg(time_bucket_index("max(epoch_ms)", DAY_MS))
    last_day = max_day_df.scalar() if max_epoch_ms is None else max_epoch_ms // DAY_MS
    # The ticks and their daily totals can reuse one shuffle only if both have the same filters.
    ticks_by_day = ticks.withColumns(
        {
            "day": time_bucket_index("epoch_ms", DAY_MS),
            "clock_ms": expr(f"pmod(epoch_ms, {DAY_MS})"),
        }
    ).filter("day IS NOT NULL")
    # Emit each tick on its own day with length 0, and on each day that it exits a frame.
    exploded_ticks = (
        ticks_by_day.withColumn("length", explode(lit([0, *window_days])))
        .selectExpr(
            "coin_id",
            "day + length AS day",
            "clock_ms",
            "length",
            "price",
            "1L AS ticks",
        )
        .filter(col("day") <= last_day)
    )
    # Put the totals first so that a task frees their memory before sorting the exploded ticks.
    partials = _aggregate_full_days(ticks_by_day, window_days).unionByName(
        exploded_ticks
    )

    day_window = Window.partitionBy("day", "coin_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reverse_window = day_window.orderBy(desc("clock_ms"), "length")
    running_window = day_window.orderBy("clock_ms")
    prior_day_sums, output_exprs = {}, []
    for days in window_days:
        for column in ("price", "ticks"):
            total = expr(f"sum(if(length = {days}, {column}, 0))")
            prior_day_sums[f"{column}_{days}"] = total.over(reverse_window)
        output_exprs += [
            f"(price_today + price_{days}) / (ticks_today + ticks_{days}) AS avg_{days}_days",
            f"ticks_today + ticks_{days} AS ticks_in_{days}",
        ]
    return (
        partials.withColumns(prior_day_sums)
        .filter("length = 0")
        .withColumns(
            {
                "price_today": F.sum("price").over(running_window),
                "ticks_today": F.sum("ticks").over(running_window),
            }
        )
        .selectExpr(
            "coin_id", f"day * {DAY_MS} + clock_ms AS epoch_ms", "price", *output_exprs
        )
    )


def _aggregate_full_days(
    ticks_by_day: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Aggregate the preceding N - 1 full days into one row per coin, day and window length N."""
    daily_totals = ticks_by_day.groupBy("coin_id", "day").agg(
        expr("sum(price) AS price"), expr("count(*) AS ticks")
    )
    coin_window = Window.partitionBy("coin_id").orderBy("day")
    partials = []
    for days in window_days:
        frame = coin_window.rangeBetween(1 - days, -1)
        sums = (
            F.sum(column).over(frame).alias(column) for column in ("price", "ticks")
        )
        partials.append(struct(lit(days).alias("length"), *sums))
    return daily_totals.withColumn("parts", array(*partials)).selectExpr(
        "coin_id", "day", f"{DAY_MS}L AS clock_ms", "inline(parts)"
    )
