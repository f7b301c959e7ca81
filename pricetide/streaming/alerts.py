"""Streaming jobs that emit alerts from the price feed and retract those invalidated by late data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, last, lead, when

from pricetide import schemas
from pricetide.functions.times import HOUR_MS, time_bucket_index, utc_date
from pricetide.operators.averages import (
    LONG_PRECEDING,
    crossover_side,
    crossover_signal,
    with_daily_averages,
)
from pricetide.operators.prices import date_window, filter_valid_points
from pricetide.streaming.base import Progress, RollingJob
from pricetide.streaming.feed import (
    ALLOWED_LATENESS_MS,
    RollingTickJob,
    get_watermark_date,
    get_time_rejection_reason,
)

OUTAGE_THRESHOLD_MS = 3 * HOUR_MS


class CrossoverAlerts(RollingTickJob):
    """Emits BUY and SELL alerts on moving average crossovers of the daily opening price.

    The state for each coin holds the days that can still change, the preceding 20 days needed
    for their moving averages, and the coin's crossover side on those days.
    """

    result_schema = (
        "coin_id string, price_date date, price double, moving_avg_5 double, "
        "moving_avg_20 double, signal string"
    )
    carry_schema = (
        "coin_id string, price_date date, epoch_ms bigint, price double, settled boolean, "
        "held_side int"
    )

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        opening_aggs = expr("min(epoch_ms) AS epoch_ms"), expr(
            "min_by(price, epoch_ms) AS price"
        )
        daily_df = (
            batch_df.groupBy("coin_id", utc_date("epoch_ms").alias("price_date"))
            .agg(*opening_aggs)
            .unionByName(state_df, allowMissingColumns=True)
            .repartition("coin_id")
            .groupBy("coin_id", "price_date")
            .agg(
                *opening_aggs,
                expr("bool_or(settled IS TRUE) AS settled"),
                expr("max(held_side) AS held_side"),
            )
        )
        return (
            with_daily_averages(daily_df)
            .withColumn(
                "side",
                when(col("settled"), col("held_side")).otherwise(crossover_side()),
            )
            .withColumns(
                {
                    "signal": crossover_signal(),
                    "held_side": last("side", ignorenulls=True).over(date_window()),
                }
            )
        )

    def divide(self, current_df: DataFrame) -> Progress:
        is_provisional = col("price_date") >= get_watermark_date(
            current_df, "price_date"
        )
        alerts_df = current_df.filter("signal IS NOT NULL AND NOT settled")
        next_state_df = (
            current_df.withColumn("settled", ~is_provisional)
            .withColumn(
                "spent", lead("settled", LONG_PRECEDING, False).over(date_window())
            )
            .filter("NOT spent")
        )
        return Progress(
            alerts_df.filter(~is_provisional),
            next_state_df,
            provisional=alerts_df.filter(is_provisional),
        )


class FeedOutages(RollingJob):
    """Detects outages in each coin's price feed and records when the feed resumed.

    The state holds each coin's sessions of continuous price updates, starting from the earliest
    that a row within the allowed lateness could still extend. An outage is the gap after a session.
    """

    result_schema = (
        "coin_id string, last_seen_ms bigint, resumed_ms bigint, silent_ms bigint"
    )
    carry_schema = "coin_id string, first_seen_ms bigint, last_seen_ms bigint"

    def stream(self) -> DataFrame:
        points_df = filter_valid_points(self.arrivals(schemas.PRICE_POINTS))
        return points_df.filter(get_time_rejection_reason(newest_ms=None).isNull())

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        # A threshold-sized bucket cannot contain an outage, so only its min and max times are needed.
        buckets_df = (
            batch_df.groupBy(
                "coin_id",
                time_bucket_index("epoch_ms", OUTAGE_THRESHOLD_MS).alias("slot"),
            )
            .agg(
                expr("min(epoch_ms) AS first_seen_ms"),
                expr("max(epoch_ms) AS last_seen_ms"),
            )
            .drop("slot")
        )
        coin_window = Window.partitionBy("coin_id").orderBy(
            "first_seen_ms", "last_seen_ms"
        )
        prev_last_seen_ms = F.max("last_seen_ms").over(
            coin_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            buckets_df.unionByName(state_df)
            .withColumn(
                "resumes",
                col("first_seen_ms") - prev_last_seen_ms > OUTAGE_THRESHOLD_MS,
            )
            .withColumn("stretch_no", count_if("resumes").over(coin_window))
            .groupBy("coin_id", "stretch_no")
            .agg(
                expr("min(first_seen_ms) AS first_seen_ms"),
                expr("max(last_seen_ms) AS last_seen_ms"),
            )
            .withColumn("resumed_ms", lead("first_seen_ms").over(coin_window))
        )

    def divide(self, current_df: DataFrame) -> Progress:
        max_event_ms = current_df.agg(F.max("last_seen_ms")).first()[0] or 0
        is_final = expr(f"(resumed_ms <= {max_event_ms - ALLOWED_LATENESS_MS}) IS TRUE")
        outages_df = current_df.withColumn(
            "silent_ms", expr(f"coalesce(resumed_ms, {max_event_ms}) - last_seen_ms")
        ).filter(f"silent_ms > {OUTAGE_THRESHOLD_MS}")
        return Progress(
            final=outages_df.filter(is_final),
            carry=current_df.filter(~is_final),
            provisional=outages_df.filter(~is_final),
        )
