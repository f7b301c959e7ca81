"""Shared forecasting helpers: the time-based holdout split, and return and volatility features."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, greatest, lag, lit, struct

from pricetide.operators.prices import date_window

HELD_OUT_DAYS = 30
_TYPICAL_MOVE_DAYS = 30
# Lower bound on the typical move, so it is non-zero even if the price has not changed yet.
_MIN_MOVE = 1e-4


def get_holdout_start_date(
    daily: DataFrame, days: int = HELD_OUT_DAYS
) -> datetime.date | None:
    """Return the start of the last ``days`` calendar days, which are excluded from training."""
    return daily.agg(date_sub(F.max("price_date"), days - 1)).first()[0]


def with_return_features(daily: DataFrame) -> DataFrame:
    """Add ``log_return``, scaled to one day, and ``typical_move``, its rolling mean magnitude."""
    previous = lag(struct("price_date", "price")).over(date_window())
    rolling_window = date_window().rowsBetween(1 - _TYPICAL_MOVE_DAYS, 0)
    log_return_sql = (
        "ln(price / previous.price) / sqrt(datediff(price_date, previous.price_date))"
    )
    return (
        daily.withColumn("previous", previous)
        .withColumn("log_return", expr(log_return_sql))
        .withColumn(
            "typical_move",
            greatest(expr("avg(abs(log_return))").over(rolling_window), lit(_MIN_MOVE)),
        )
    )


def linear_model_sql(
    features: list[str], weights: list[float], intercept: float = 0.0
) -> str:
    """Return SQL for a fitted linear model, so that scoring is plain column arithmetic."""
    terms = (
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(features, weights, strict=True)
    )
    return " + ".join([f"{float(intercept)!r}D", *terms])
