"""Cleaned price data at two grains: ticks and daily prices.

Both are aggregations, so duplicates are combined before the shuffle. Both also bound the row
count per coin: a day has one daily price and at most 86.4 million ticks. A window over one
coin's daily prices, or over its ticks for one day, therefore fits in a single task at any scale.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, date_sub, expr, lag, struct, unix_date, when

from pricetide.functions.aggregates import first_by, opening_tick
from pricetide.functions.times import utc_date


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep feed rows with a non-null timestamp and a positive price."""
    return points.filter("epoch_ms IS NOT NULL AND price > 0")


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep stored rows with a non-null date and a positive price."""
    return prices.filter("price_date IS NOT NULL AND price > 0")


def deduplicate_ticks(points: DataFrame) -> DataFrame:
    """Keep the earliest fetched valid price per coin and timestamp, using the lowest on ties."""
    # The timestamp comes first in the key because it resolves most sort comparisons on its own.
    return (
        filter_valid_points(points)
        .groupBy("epoch_ms", "coin_id")
        .agg(first_by("fetched_at", "price").alias("tick"))
        .select("coin_id", "epoch_ms", "tick.price")
    )


def first_tick_per_day(points: DataFrame) -> DataFrame:
    """Downsample the feed to the earliest tick per coin and UTC date."""
    return (
        filter_valid_points(points)
        .groupBy("coin_id", utc_date("epoch_ms").alias("price_date"))
        .agg(opening_tick().alias("tick"))
        .select("coin_id", "price_date", "tick.epoch_ms", "tick.price")
    )


def get_daily_prices(prices: DataFrame) -> DataFrame:
    """Aggregate stored rows to one price per coin and date.

    Stored rows have no time of day, so the lowest positive price is used for each date.
    """
    return (
        filter_valid_prices(prices)
        .groupBy("coin_id", "price_date")
        .agg(expr("min(price) AS price"))
    )


def date_window() -> WindowSpec:
    """Return a per-coin window ordered by date, for row-based frames."""
    return Window.partitionBy("coin_id").orderBy("price_date")


def calendar_day_window() -> WindowSpec:
    """Return a per-coin window ordered by epoch day, for range frames in calendar days."""
    return Window.partitionBy("coin_id").orderBy(unix_date("price_date"))


def previous_day_price() -> Column:
    """Return the coin's price on the previous calendar day, or null if that day is missing."""
    previous = lag(struct("price_date", "price")).over(date_window())
    return when(previous["price_date"] == date_sub("price_date", 1), previous["price"])


def with_growth(daily: DataFrame) -> DataFrame:
    """Add ``growth``, the ratio of each price to the previous calendar day's; null after a gap."""
    return daily.withColumn("growth", col("price") / previous_day_price())
