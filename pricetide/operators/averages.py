"""Short and long moving averages and their crossover signals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, expr, last, nullifzero, signum, when

from pricetide.operators.prices import date_window
from pricetide.operators.series import apply_row_window, apply_tick_window

# Preceding rows in each window frame. With the current row, the averages span 6 and 21 prices.
SHORT_PRECEDING = 5
LONG_PRECEDING = 20
MOVING_AVERAGES = {"moving_avg_5": SHORT_PRECEDING, "moving_avg_20": LONG_PRECEDING}

# A spread within this fraction of the long average is floating-point noise and treated as zero.
SPREAD_TOLERANCE = 1e-9

SIGNAL_COLUMNS = ("coin_id", "price_date", "price", *MOVING_AVERAGES, "signal")


def with_daily_averages(
    daily: DataFrame, averages: Mapping[str, int] = MOVING_AVERAGES
) -> DataFrame:
    """Add trailing averages to daily prices (one row per coin and date), ignoring date gaps."""
    return daily.withColumns(_trailing_means(date_window(), averages))


def with_row_averages(
    prices: DataFrame, averages: Mapping[str, int] = MOVING_AVERAGES
) -> DataFrame:
    """Add trailing averages to every stored row, including duplicates, ordered by date and price.

    A null price counts towards the window frame size but is excluded from the mean.
    """
    build_averages = partial(_trailing_means, averages=averages)
    return apply_row_window(
        prices, ["price_date", "price"], build_averages, before=max(averages.values())
    )


def ticks_with_averages(
    points: DataFrame, averages: Mapping[str, int] = MOVING_AVERAGES
) -> DataFrame:
    """Return deduplicated ticks with trailing averages that span day boundaries and gaps."""
    build_averages = partial(_trailing_means, averages=averages)
    return apply_tick_window(points, build_averages, before=max(averages.values()))


def _trailing_means(
    window: WindowSpec, averages: Mapping[str, int]
) -> dict[str, Column]:
    mean = avg("price")
    return {
        name: mean.over(window.rowsBetween(-preceding, 0))
        for name, preceding in averages.items()
    }


def average_spread(
    short_column: str = "moving_avg_5", long_column: str = "moving_avg_20"
) -> Column:
    """Return the short average minus the long average, or exactly 0 if within tolerance."""
    spread_sql = f"{short_column} - {long_column}"
    return expr(
        f"if(abs({spread_sql}) <= {SPREAD_TOLERANCE} * {long_column}, 0, {spread_sql})"
    )


def crossover_side(
    short_column: str = "moving_avg_5", long_column: str = "moving_avg_20"
) -> Column:
    """Return 1 if the short average is above the long, -1 if below, or null if within tolerance."""
    return nullifzero(signum(average_spread(short_column, long_column)).cast("int"))


def crossover_signal(side_column: str = "side") -> Column:
    """Return BUY or SELL when a day's side differs from the coin's previous non-null side."""
    preceding_window = date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_side = last(side_column, ignorenulls=True).over(preceding_window)
    return when(
        previous_side != col(side_column), expr(f"if({side_column} > 0, 'BUY', 'SELL')")
    )


def with_signals(daily: DataFrame) -> DataFrame:
    """Add both averages, ``side`` and ``signal`` to daily prices."""
    return (
        with_daily_averages(daily)
        .withColumn("side", crossover_side())
        .withColumn("signal", crossover_signal())
    )
