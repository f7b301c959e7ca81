"""Streaming jobs that incrementally aggregate deduplicated ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricetide.functions.times import utc_date
from pricetide.operators.candles import merge_candles, ticks_to_candles
from pricetide.streaming.base import Progress
from pricetide.streaming.feed import RollingTickJob, get_watermark_date

WINDOW_DAYS = 5


class DailyCandles(RollingTickJob):
    """Computes each coin's daily open, high, low and close (OHLC) prices."""

    result_schema = (
        "coin_id string, price_date date, open_price double, high_price double, "
        "low_price double, close_price double, tick_count bigint"
    )
    carry_schema = f"{result_schema}, open_ms bigint, close_ms bigint, price_sum double"

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return merge_candles(
            ticks_to_candles(batch_df).unionByName(state_df), "coin_id", "price_date"
        )

    def divide(self, merged_df: DataFrame) -> Progress:
        is_open = col("price_date") >= get_watermark_date(merged_df, "price_date")
        open_df = merged_df.filter(is_open)
        return Progress(
            final=merged_df.filter(~is_open), carry=open_df, provisional=open_df
        )


class SlidingAverage(RollingTickJob):
    """Computes each coin's mean price over five-day windows that slide by one day."""

    result_schema = "coin_id string, first_date date, last_date date, tick_count bigint, mean_price double"
    carry_schema = (
        "coin_id string, first_date date, tick_count bigint, price_sum double"
    )

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by day before exploding into windows, to avoid copying each tick five times.
        window_starts = f"sequence(date_sub(price_date, {WINDOW_DAYS - 1}), price_date)"
        return (
            batch_df.groupBy("coin_id", utc_date("epoch_ms").alias("price_date"))
            .agg(expr("count(*) AS tick_count"), expr("sum(price) AS price_sum"))
            .selectExpr(
                "* EXCEPT (price_date)", f"explode({window_starts}) AS first_date"
            )
            .unionByName(state_df)
            .groupBy("coin_id", "first_date")
            .agg(
                expr("sum(tick_count) AS tick_count"),
                expr("sum(price_sum) AS price_sum"),
            )
            .selectExpr(
                "*",
                f"date_add(first_date, {WINDOW_DAYS - 1}) AS last_date",
                "price_sum / tick_count AS mean_price",
            )
        )

    def divide(self, merged_df: DataFrame) -> Progress:
        is_open = col("last_date") >= get_watermark_date(merged_df, "first_date")
        open_df = merged_df.filter(is_open)
        return Progress(
            final=merged_df.filter(~is_open), carry=open_df, provisional=open_df
        )
