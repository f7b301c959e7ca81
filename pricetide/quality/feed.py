"""Data quality checks and approximate statistics for the intraday feed. Inputs are raw rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    expr,
    hll_sketch_agg,
    lag,
    lead,
    percentile_approx,
    row_number,
    trunc,
    xxhash64,
)

from pricetide.functions.aggregates import first_by, sorted_median
from pricetide.functions.times import (
    DAY_MS,
    HOUR_MS,
    explode_calendar_periods,
    time_bucket_index,
    utc_date,
)
from pricetide.operators.prices import (
    date_window,
    deduplicate_ticks,
    filter_valid_points,
)
from pricetide.operators.series import apply_tick_window
from pricetide.plans.runs import LOOKBACK_DAYS

MIN_STALE_TICKS = 24
SPIKE_NEIGHBOURS = 5
SPIKE_MIN_NEIGHBOURS = 4
SPIKE_FACTOR = 2

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error of percentile_approx is at most the number of values divided by the accuracy.
_PRICE_ACCURACY = 500
_DELAY_ACCURACY = 2_500


def get_latest_rows(points: DataFrame, count: int = 20) -> DataFrame:
    """Return the most recently fetched rows in a deterministic order."""
    sort_cols = [
        desc_nulls_last("fetched_at"),
        desc_nulls_last("epoch_ms"),
        asc_nulls_last("coin_id"),
        asc_nulls_last("price"),
    ]
    row_no = row_number().over(Window.orderBy(*sort_cols))
    return points.orderBy(*sort_cols).limit(count).select(row_no.alias("row_no"), "*")


def find_price_revisions(points: DataFrame) -> DataFrame:
    """Find (coin, timestamp) keys for which the API returned more than one distinct price."""
    versions = (
        points.dropna(subset=["epoch_ms", "price"])
        .groupBy("epoch_ms", "coin_id", "price")
        .agg(
            expr("min(fetched_at) AS first_seen"), expr("max(fetched_at) AS last_seen")
        )
    )
    return (
        versions.groupBy("epoch_ms", "coin_id")
        .agg(
            expr("int(count(*)) AS version_count"),
            first_by("first_seen", "price").alias("first"),
            first_by("-unix_micros(last_seen)", "price", "last_seen").alias("last"),
        )
        .filter("version_count > 1")
        .selectExpr(
            "coin_id",
            "epoch_ms",
            "version_count",
            "first.price AS first_price",
            "last.price AS last_price",
            "first.first_seen AS first_fetched_at",
            "last.last_seen AS last_fetched_at",
        )
    )


def compute_hourly_coverage(points: DataFrame) -> DataFrame:
    """Count the hours with at least one tick per coin and date, including dates with no ticks."""
    daily_coverage = (
        filter_valid_points(points)
        .select("epoch_ms", "coin_id")
        .distinct()
        .groupBy("coin_id", utc_date("epoch_ms").alias("price_date"))
        .agg(
            expr("count(*) AS ticks"),
            expr(
                f"bit_or(shiftleft(1, int(pmod(epoch_ms, {DAY_MS}) div {HOUR_MS}))) AS hours"
            ),
        )
    )
    date_range_expr = (
        "sequence(price_date, coalesce(date_sub(next_date, 1), price_date))"
    )
    return (
        daily_coverage.withColumn("next_date", lead("price_date").over(date_window()))
        .selectExpr("*", f"posexplode({date_range_expr}) AS (days_later, report_date)")
        .withColumn("hours", expr("if(days_later = 0, hours, 0)"))
        .selectExpr(
            "coin_id",
            "report_date AS price_date",
            "if(days_later = 0, ticks, 0) AS tick_count",
            "bit_count(hours) AS hours_covered",
            "length(array_max(split(lpad(bin(hours), 24, '0'), '1'))) AS longest_gap_hours",
        )
    )


def find_stale_quotes(points: DataFrame, min_ticks: int = MIN_STALE_TICKS) -> DataFrame:
    """Find streaks of at least ``min_ticks`` consecutive ticks with an identical price.

    Streaks are first computed per day. Only a day's first and last streaks can cross a day
    boundary, so only those are then merged per coin.
    """
    tick_streaks = (
        deduplicate_ticks(points)
        .withColumn("day", time_bucket_index("epoch_ms", DAY_MS))
        .selectExpr(
            "coin_id",
            "day",
            "price",
            "epoch_ms AS first_ms",
            "epoch_ms AS last_ms",
            "1L AS tick_count",
        )
    )
    daily_streaks = _merge_price_streaks(tick_streaks, "coin_id", "day").withColumn(
        "at_edge", expr("stretch_no = 0 OR is_last")
    )
    # Interior streaks are already complete, so each gets its own window partition and is not merged.
    candidates = daily_streaks.filter(
        f"at_edge OR tick_count >= {min_ticks}"
    ).selectExpr(
        "* EXCEPT (stretch_no, is_last)",
        "if(at_edge, NULL, first_ms) AS inner_ms",
        "stretch_no > 0 AS follows_change",
    )
    return (
        _merge_price_streaks(
            candidates, "coin_id", "inner_ms", starts_anew="follows_change"
        )
        .filter(col("tick_count") >= min_ticks)
        .selectExpr(
            "coin_id",
            "first_ms",
            "last_ms",
            "price",
            "tick_count",
            "is_last AND inner_ms IS NULL AS ongoing",
        )
    )


def _merge_price_streaks(
    streaks: DataFrame, *partition_cols: str, starts_anew: str = "false"
) -> DataFrame:
    """Merge adjacent streaks with the same price in each partition and number them from 0."""
    window = Window.partitionBy(*partition_cols).orderBy("first_ms")
    is_new_streak = (col("price") != lag("price").over(window)) | expr(starts_anew)
    return (
        streaks.withColumns(
            {"changed": is_new_streak, "next_ms": lead("first_ms").over(window)}
        )
        .withColumn("stretch_no", count_if("changed").over(window))
        .groupBy(*partition_cols, "stretch_no", "price")
        .agg(
            expr("min(first_ms) AS first_ms"),
            expr("max(last_ms) AS last_ms"),
            expr("sum(tick_count) AS tick_count"),
            expr("bool_or(next_ms IS NULL) AS is_last"),
        )
    )


def detect_spikes(points: DataFrame) -> DataFrame:
    """Find ticks whose price is an outlier relative to the median of the surrounding ticks."""

    def collect_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        offsets = [*range(-SPIKE_NEIGHBOURS, 0), *range(1, SPIKE_NEIGHBOURS + 1)]
        return {
            "neighbours": array(
                *(lead("price", offset).over(window) for offset in offsets)
            )
        }

    with_neighbours = apply_tick_window(
        points,
        collect_neighbour_prices,
        before=SPIKE_NEIGHBOURS,
        after=SPIKE_NEIGHBOURS,
    )
    # The min and max bound the median, so prefiltering on them drops most ticks without sorting.
    return (
        with_neighbours.filter(
            f"price > {SPIKE_FACTOR} * array_min(neighbours)"
            f" OR price < array_max(neighbours) / {SPIKE_FACTOR}"
        )
        .withColumn("neighbours", expr("sort_array(array_compact(neighbours))"))
        .filter(f"size(neighbours) >= {SPIKE_MIN_NEIGHBOURS}")
        .withColumn("neighbour_median", sorted_median("neighbours"))
        .selectExpr(
            "* EXCEPT (neighbours)",
            f"""CASE
                WHEN price > {SPIKE_FACTOR} * neighbour_median THEN 'high'
                WHEN price < neighbour_median / {SPIKE_FACTOR} THEN 'low' END AS direction""",
        )
        .filter("direction IS NOT NULL")
    )


def estimate_cardinality(points: DataFrame) -> DataFrame:
    """Estimate distinct coins and points per day, week and month from daily HLL sketches."""
    daily_sketches = (
        points.filter("epoch_ms IS NOT NULL")
        .groupBy(utc_date("epoch_ms").alias("price_date"))
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg(xxhash64("coin_id"), _SKETCH_BITS).alias("coins"),
            hll_sketch_agg(xxhash64("coin_id", "epoch_ms"), _SKETCH_BITS).alias(
                "points"
            ),
        )
    )
    return (
        daily_sketches.select("*", explode_calendar_periods("price_date"))
        .groupBy("period_kind", "period_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(coins)) AS coin_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(points)) AS point_estimate"),
        )
    )


def estimate_monthly_price_quantiles(points: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per coin and month."""
    return (
        filter_valid_points(points)
        .groupBy("coin_id", trunc(utc_date("epoch_ms"), "month").alias("month_start"))
        .agg(
            expr("count(*) AS row_count"),
            percentile_approx("price", [0.05, 0.5, 0.95], _PRICE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS price_p05",
            "q[1] AS price_p50",
            "q[2] AS price_p95",
        )
    )


def estimate_arrival_delays(points: DataFrame) -> DataFrame:
    """Estimate first-arrival delay percentiles per date and count points later than the lookback."""
    return (
        points.filter("epoch_ms IS NOT NULL")
        .groupBy("epoch_ms", "coin_id")
        .agg(expr("unix_millis(min(fetched_at)) - epoch_ms AS delay_ms"))
        .groupBy(utc_date("epoch_ms").alias("price_date"))
        .agg(
            expr("count(*) AS point_count"),
            expr(f"count_if(delay_ms > {LOOKBACK_DAYS * DAY_MS}) AS late_points"),
            percentile_approx("delay_ms", [0.5, 0.95, 0.99], _DELAY_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS delay_p50_ms",
            "q[1] AS delay_p95_ms",
            "q[2] AS delay_p99_ms",
        )
    )
