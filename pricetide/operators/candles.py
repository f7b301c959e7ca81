"""OHLC candles that can be rolled up into longer periods or merged incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.functions.times import utc_date

CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")


def ticks_to_candles(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a single-tick candle with its coin and UTC date."""
    return ticks.withColumn("price_date", utc_date("epoch_ms")).selectExpr(
        "coin_id",
        "price_date",
        "epoch_ms AS open_ms",
        "epoch_ms AS close_ms",
        "price AS open_price",
        "price AS high_price",
        "price AS low_price",
        "price AS close_price",
        "price AS price_sum",
        "1L AS tick_count",
    )


def merge_candles(candles: DataFrame, *keys: str) -> DataFrame:
    """Aggregate candles into one per key. The input candles must not share any ticks."""
    return candles.groupBy(*keys).agg(
        expr("min(open_ms) AS open_ms"),
        expr("max(close_ms) AS close_ms"),
        expr("min_by(open_price, open_ms) AS open_price"),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        expr("max_by(close_price, close_ms) AS close_price"),
        expr("sum(price_sum) AS price_sum"),
        expr("sum(tick_count) AS tick_count"),
    )
