"""Store each coin's prices for one date range in a named table for ad hoc SQL."""

import calendar
import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from pricetide.jobs.intake import good_responses, deduplicate_responses, set_aside
from pricetide.operators.averages import SHORT_PRECEDING, with_row_averages
from pricetide.operators.joins import lookup_join, semi_join_coins
from pricetide.sources.catalog_pages import find_coin_ids
from pricetide.sources.lake import Lake
from pricetide.sources.responses import explode_price_pairs
from pricetide.workspace import cached

log = logging.getLogger(__name__)


def overwrite_history(
    lake: Lake,
    responses: DataFrame,
    from_date: datetime.date,
    to_date: datetime.date,
    table_name: str,
    coins: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a named table from each coin's latest valid response for this exact date range.

    If ``coins`` is given, load only those coins and report any that have no such response.
    """
    from_s, to_s = (calendar.timegm(day.timetuple()) for day in (from_date, to_date))
    history = lake.with_named("history", table_name)["history"]
    range_responses = responses.filter(f"from_s = {from_s} AND to_s = {to_s}")
    with good_responses(
        lake,
        range_responses if coins is None else semi_join_coins(range_responses, coins),
    ) as valid_responses:
        if coins is not None:
            missing_coins = coins.join(valid_responses, "coin_id", "left_anti").select(
                "coin_id",
                lit(from_date).alias("from_date"),
                lit(to_date).alias("to_date"),
            )
            set_aside(lake, "unanswered_coins", missing_coins, *missing_coins.columns)
        latest = deduplicate_responses(
            valid_responses, ["coin_id"], desc("fetched_at"), desc("response_id")
        )
        history.overwrite(
            explode_price_pairs(latest).select("price_date", "price", "coin_id")
        )
    return history.read()


def compute_averages_by_name(
    lake: Lake,
    pages: DataFrame,
    responses: DataFrame,
    coin_name: str,
    from_date: datetime.date,
    to_date: datetime.date,
    table_name: str,
) -> DataFrame:
    """Store the history of coins named ``coin_name`` and return it with short moving averages.

    Coins that share the display name are averaged separately. If no coin matches, a warning is
    logged and the table is left empty.
    """
    with cached(find_coin_ids(pages, coin_name).distinct()) as coins:
        if coins.isEmpty():
            log.warning("The newest coin list has no coin named %r", coin_name)
        overwrite_history(lake, responses, from_date, to_date, table_name, coins)
    return _read_with_moving_average(lake.spark, table_name).select(
        "coin_id",
        lit(coin_name).alias("coin_name"),
        "price_date",
        "price",
        "moving_avg",
    )


def read_labelled_history(
    spark: SparkSession, table_name: str, catalog: DataFrame
) -> DataFrame:
    """Read a named price table and add each coin's display name and short moving average.

    The label is only for display. Series stay keyed by id, since coins can share a name.
    """
    averaged = _read_with_moving_average(spark, table_name)
    coin_names = catalog.select("coin_id", "coin_name")
    return lookup_join(averaged, coin_names, ["coin_id"], "left").selectExpr(
        "price_date",
        "price",
        "coin_id",
        "coalesce(coin_name, coin_id) AS coin_label",
        "moving_avg",
    )


def _read_with_moving_average(spark: SparkSession, table_name: str) -> DataFrame:
    history = spark.sql(
        "SELECT price_date, price, coin_id FROM IDENTIFIER(:name)",
        args={"name": table_name},
    )
    return with_row_averages(history, {"moving_avg": SHORT_PRECEDING})
