"""Trend indicators. Every function expects one price per coin and date."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    pandas_udf,
    row_number,
    stddev_pop,
    stddev_samp,
)

from pricetide.operators.averages import (
    SPREAD_TOLERANCE,
    LONG_PRECEDING,
    MOVING_AVERAGES,
    SIGNAL_COLUMNS,
    average_spread,
    with_daily_averages,
    with_signals,
)
from pricetide.operators.prices import (
    date_window,
    calendar_day_window,
    previous_day_price,
)
from pricetide.workspace import register_pickle_by_value

VOLATILITY_DAYS = 20
BAND_DEVIATIONS = 2
# Tolerance relative to the moving average, so floating-point error cannot cause a band breakout.
BAND_TOLERANCE = 1e-6


def find_crossovers(daily_prices: DataFrame) -> DataFrame:
    """Return the days when the short average crosses above (BUY) or below (SELL) the long one."""
    return (
        with_signals(daily_prices).where("signal IS NOT NULL").select(*SIGNAL_COLUMNS)
    )


def get_latest_trend(daily_prices: DataFrame) -> DataFrame:
    """Return each coin's latest moving average spread and its expected crossover signal."""
    latest = (
        with_daily_averages(daily_prices)
        .withColumn("spread", average_spread())
        .withColumns(
            {
                "previous_spread": lag("spread").over(date_window()),
                "next_date": lead("price_date").over(date_window()),
            }
        )
        .where("next_date IS NULL")
    )
    return latest.selectExpr(
        "* EXCEPT (price, next_date)",
        f"(abs(previous_spread) - abs(spread) > {SPREAD_TOLERANCE} * moving_avg_20) IS TRUE"
        " AS narrowing",
        """CASE
            WHEN narrowing AND spread > 0 THEN 'SELL'
            WHEN narrowing AND spread < 0 THEN 'BUY' END AS expected_signal""",
    )


def build_chart_series(
    daily_prices: DataFrame, from_date: datetime.date, to_date: datetime.date
) -> DataFrame:
    """Return prices and moving averages within a date range, ordered by coin and date.

    The start date filter is applied after averaging, because the first window frames need the
    earlier rows. Range partitioning by coin lets the window and the final sort share one shuffle.
    """
    by_coin = daily_prices.where(col("price_date") <= to_date).repartitionByRange(
        "coin_id"
    )
    return (
        with_daily_averages(by_coin)
        .where(col("price_date") >= from_date)
        .withColumn("point_no", row_number().over(date_window()))
        .select("coin_id", "price_date", "point_no", "price", *MOVING_AVERAGES)
        .orderBy("coin_id", "price_date")
    )


def compute_calendar_averages(
    daily_prices: DataFrame, window_sizes: tuple[int, ...] = (5, 20)
) -> DataFrame:
    """Compute moving averages over calendar-day windows. Missing days reduce the sample size."""
    columns = {}
    for days in window_sizes:
        window = calendar_day_window().rangeBetween(1 - days, 0)
        columns[f"avg_{days}_days"] = avg("price").over(window)
        columns[f"days_in_{days}"] = count("price").over(window).cast("int")
    return daily_prices.withColumns(columns)


def compute_exponential_averages(
    daily_prices: DataFrame, spans: tuple[int, ...] = (5, 20)
) -> DataFrame:
    """Compute exponential moving averages seeded with the first price, alpha = 2 / (span + 1).

    The calculation is recursive and cannot be expressed as a window frame, so each coin's daily
    series is passed to a pandas UDF as a single array.
    """
    register_pickle_by_value()

    @pandas_udf("array<double>")
    def compute_ema(price_arrays: pd.Series, span: pd.Series) -> pd.Series:
        lengths = price_arrays.map(len).to_numpy()
        prices = pd.Series(np.concatenate(price_arrays.to_list()))
        by_coin = prices.groupby(np.repeat(np.arange(len(price_arrays)), lengths))
        averages = by_coin.ewm(span=span.iloc[0], adjust=False).mean().to_numpy()
        return pd.Series(np.split(averages, lengths.cumsum()[:-1]))

    ema_columns = {f"ema_{span}": compute_ema("price", lit(span)) for span in spans}
    return (
        daily_prices.groupBy("coin_id")
        .agg(expr("sort_array(collect_list(struct(price_date, price))) AS days"))
        .select("coin_id", "days.price_date", "days.price")
        .withColumns(ema_columns)
        .select("coin_id", inline(arrays_zip("price_date", "price", *ema_columns)))
    )


def compute_volatility(daily_prices: DataFrame) -> DataFrame:
    """Compute daily returns and their sample standard deviation over trailing calendar days."""
    window = calendar_day_window().rangeBetween(1 - VOLATILITY_DAYS, 0)
    return daily_prices.withColumn(
        "daily_return", col("price") / previous_day_price() - 1
    ).withColumns(
        {
            "return_count": count("daily_return").over(window).cast("int"),
            "volatility": stddev_samp("daily_return").over(window),
        }
    )


def compute_bollinger_bands(daily_prices: DataFrame) -> DataFrame:
    """Compute Bollinger Bands and classify each price as above, below or inside them."""
    window = date_window().rowsBetween(-LONG_PRECEDING, 0)
    tolerance_sql = f"{BAND_TOLERANCE} * moving_avg_20"
    return daily_prices.withColumns(
        {
            "moving_avg_20": avg("price").over(window),
            "sigma": stddev_pop("price").over(window),
        }
    ).selectExpr(
        "* EXCEPT (sigma)",
        f"moving_avg_20 + {BAND_DEVIATIONS} * sigma AS upper_band",
        f"moving_avg_20 - {BAND_DEVIATIONS} * sigma AS lower_band",
        f"""CASE
            WHEN price - upper_band > {tolerance_sql} THEN 'above'
            WHEN lower_band - price > {tolerance_sql} THEN 'below'
            ELSE 'inside' END AS band_state""",
    )


def with_drawdown(daily_prices: DataFrame) -> DataFrame:
    """Add the running maximum price as ``peak`` and the relative decline as ``drawdown``."""
    peak = F.max("price").over(date_window())
    return daily_prices.withColumn("peak", peak).withColumn(
        "drawdown", expr("1 - price / peak")
    )


def compute_max_drawdowns(daily_prices: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates."""
    trough = expr("min(struct(-drawdown, price_date, peak, drawdown))")
    at_peak_sql = "fall.drawdown > 0 AND price >= fall.peak"
    return (
        with_drawdown(daily_prices)
        .withColumn("fall", trough.over(Window.partitionBy("coin_id")))
        .groupBy("coin_id")
        .agg(
            expr("max(drawdown) AS max_drawdown"),
            expr(f"min(price_date) FILTER (WHERE {at_peak_sql}) AS peak_date"),
            expr(
                "min(fall.price_date) FILTER (WHERE fall.drawdown > 0) AS trough_date"
            ),
            expr(
                f"min(price_date) FILTER (WHERE {at_peak_sql} AND price_date > fall.price_date)"
                " AS recovery_date"
            ),
        )
    )
