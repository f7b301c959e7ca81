"""Backtests of the moving average crossover strategy. Functions take daily prices."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    last,
    lead,
    product,
    row_number,
    struct,
    when,
)

from pricetide.operators.averages import (
    crossover_side,
    crossover_signal,
    with_daily_averages,
    with_signals,
)
from pricetide.operators.median import exact_median
from pricetide.operators.prices import date_window, calendar_day_window
from pricetide.workspace import materialize


def _unbounded_window() -> WindowSpec:
    return date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def build_trades(daily_prices: DataFrame) -> DataFrame:
    """Pair each BUY with the next SELL. Open trades are valued at the last price."""
    # Signals alternate, so the next signal after a BUY is always its matching SELL.
    return (
        with_signals(daily_prices)
        .withColumn("last_price", last("price").over(_unbounded_window()))
        .filter("signal IS NOT NULL")
        .withColumn("sale", lead(struct("price_date", "price")).over(date_window()))
        .filter("signal = 'BUY'")
        .selectExpr(
            "coin_id",
            "price_date AS buy_date",
            "price AS buy_price",
            "sale.price_date AS sell_date",
            "coalesce(sale.price, last_price) AS exit_price",
            "exit_price / buy_price AS growth",
        )
    )


def sweep_window_lengths(
    daily_prices: DataFrame,
    short_lengths: Sequence[int] = (3, 5, 10),
    long_lengths: Sequence[int] = (20, 30, 50),
) -> DataFrame:
    """Compare strategy growth with buy-and-hold for each coin and pair of window lengths.

    All strategies are evaluated in a single pass over the sorted series.
    """
    length_pairs = list(itertools.product(short_lengths, long_lengths))
    averages = with_daily_averages(
        daily_prices,
        {f"avg_{length}": length for length in (*short_lengths, *long_lengths)},
    )
    signals = averages.withColumns(
        {
            f"side_{short}_{long}": crossover_side(f"avg_{short}", f"avg_{long}")
            for short, long in length_pairs
        }
    ).withColumns(
        {
            **{
                f"signal_{short}_{long}": crossover_signal(f"side_{short}_{long}")
                for short, long in length_pairs
            },
            "day_no": row_number().over(date_window()),
            "last_price": last("price").over(_unbounded_window()),
        }
    )

    strategy_keys = ("coin_id", "short_preceding", "long_preceding")
    stack_args = ", ".join(
        f"{short}, {long}, signal_{short}_{long}" for short, long in length_pairs
    )
    next_price = lead("price").over(
        Window.partitionBy(*strategy_keys).orderBy("day_no")
    )
    # Keep the first day as the buy-and-hold baseline and so strategies without signals get a row.
    return (
        signals.selectExpr(
            "coin_id",
            "day_no",
            "price",
            "last_price",
            f"stack({len(length_pairs)}, {stack_args}) AS (short_preceding, long_preceding, signal)",
        )
        .filter("signal IS NOT NULL OR day_no = 1")
        .withColumn("exit_price", coalesce(next_price, "last_price"))
        .groupBy(*strategy_keys)
        .agg(
            expr("count_if(signal = 'BUY') AS trade_count"),
            product(expr("if(signal = 'BUY', exit_price / price, 1)")).alias(
                "strategy_growth"
            ),
            expr("min_by(last_price / price, day_no) AS hold_growth"),
        )
    )


def compute_forward_returns(
    daily_prices: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns across all coins by signal type and horizon in calendar days."""
    forward_prices = {
        f"price_{days}": F.max("price").over(
            calendar_day_window().rangeBetween(days, days)
        )
        for days in horizons
    }
    stack_args = ", ".join(f"{days}, price_{days} / price" for days in horizons)
    outcomes = (
        with_signals(daily_prices)
        .withColumns(forward_prices)
        .filter("signal IS NOT NULL")
        .selectExpr(
            "signal", f"stack({len(horizons)}, {stack_args}) AS (horizon_days, growth)"
        )
        .filter("growth IS NOT NULL")
    )
    outcomes = materialize(outcomes, "signal-outcomes")

    group_keys = ["signal", "horizon_days"]
    summary = outcomes.groupBy(*group_keys).agg(
        expr("count(*) AS signal_count"),
        expr("count_if(if(signal = 'BUY', growth > 1, growth < 1)) AS hit_count"),
        expr("avg(growth) AS mean_growth"),
    )
    medians = exact_median(outcomes, group_keys, "growth").withColumnRenamed(
        "median", "median_growth"
    )
    return summary.join(medians, group_keys)


def compute_equity_curves(daily_prices: DataFrame, fee: float = 0.001) -> DataFrame:
    """Compute each coin's daily strategy and buy-and-hold equity curves, starting at one dollar.

    Trades execute at the signal day's price, and ``fee`` is the fraction charged on each trade.
    """
    last_signal = last("signal", ignorenulls=True).over(date_window())
    was_invested = lag("invested", 1, False).over(date_window())
    fee_factor = when(was_invested != col("invested"), 1 - fee).otherwise(1)
    growth_factor = when(
        was_invested, col("price") / lag("price").over(date_window())
    ).otherwise(1)
    return (
        with_signals(daily_prices)
        .withColumn("invested", last_signal.eqNullSafe("BUY"))
        .withColumn("day_growth", growth_factor * fee_factor)
        .select(
            "coin_id",
            "price_date",
            "invested",
            product("day_growth").over(date_window()).alias("strategy_value"),
            (col("price") / first("price").over(date_window())).alias("hold_value"),
        )
    )
