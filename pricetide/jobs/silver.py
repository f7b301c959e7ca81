"""Maintain the silver table: prices with their short and long moving averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr, lag, lit, raise_error, when

from pricetide.jobs.sizing import scale_shuffle_partitions
from pricetide.operators.averages import (
    LONG_PRECEDING,
    with_daily_averages,
    with_row_averages,
)
from pricetide.operators.joins import lookup_join, semi_join_coins
from pricetide.operators.merge import DAY_KEY, filter_new_rows, upsert
from pricetide.operators.prices import date_window, get_daily_prices
from pricetide.sources.tables import Table
from pricetide.workspace import cached, materialize


def refresh_silver(source: Table, silver: Table) -> DataFrame:
    """Overwrite silver with every row of ``source`` and its averages; return silver."""
    prices = source.read().select("price_date", "price", "coin_id")
    with scale_shuffle_partitions(prices.sparkSession, prices.count()):
        silver.overwrite(with_row_averages(prices))
    return silver.read()


def refresh_daily_silver(prices: DataFrame, silver: Table) -> DataFrame:
    """Overwrite silver with one price per coin and date and its averages; return silver."""
    with scale_shuffle_partitions(prices.sparkSession, prices.count()):
        silver.overwrite(with_daily_averages(get_daily_prices(prices)))
    return silver.read()


def add_late_prices(prices: DataFrame, silver: Table) -> DataFrame:
    """Add prices for (coin, date) keys missing from daily silver; return the upserted rows.

    A new price changes the averages of every row whose window frame includes it. Only coins with
    new prices are recomputed, starting twenty rows before the earliest one. Only affected rows are
    upserted, and only their partitions are rewritten.
    """
    with cached(get_daily_prices(prices)) as daily_prices:
        new_prices = materialize(
            filter_new_rows(silver, daily_prices, DAY_KEY, one_per_key=True),
            "late-prices",
        )
    recompute_rows = _get_rows_for_recompute(
        silver.read().select(*DAY_KEY, "price"), new_prices
    )
    series = new_prices.withColumn("is_new", lit(True)).unionByName(
        recompute_rows.withColumn("is_new", lit(False))
    )
    frame_has_new = F.max("is_new").over(date_window().rowsBetween(-LONG_PRECEDING, 0))
    is_duplicate_date = col("price_date") == lag("price_date").over(date_window())
    duplicate_error = raise_error(
        "Silver has several rows for a coin and date; refresh it in full."
    )
    changes = (
        with_daily_averages(series)
        .withColumn(
            "affected",
            when(is_duplicate_date, duplicate_error).otherwise(frame_has_new),
        )
        .filter("affected")
        .selectExpr(
            "* EXCEPT (is_new, affected)",
            "if(is_new, 'inserted', 'updated') change_type",
        )
    )
    changes = materialize(changes, "silver-changes")
    upsert(silver, changes.drop("change_type"), DAY_KEY)
    return changes


def _get_rows_for_recompute(
    stored_prices: DataFrame, new_prices: DataFrame
) -> DataFrame:
    """Return each affected coin's stored rows, from one long window before its first new date."""
    first_new_dates = new_prices.groupBy("coin_id").agg(
        expr("min(price_date) AS first_new")
    )
    candidates = lookup_join(
        semi_join_coins(stored_prices, new_prices), first_new_dates, ["coin_id"]
    )
    # All later rows tie for the first rank, so one pass keeps them and the nearest earlier ones.
    days_before = expr("greatest(datediff(first_new, price_date), 0)")
    rank = dense_rank().over(Window.partitionBy("coin_id").orderBy(days_before))
    recompute_rows = candidates.withColumn("rank", rank).filter(
        f"rank <= {LONG_PRECEDING + 1}"
    )
    return recompute_rows.select(*stored_prices.columns)
