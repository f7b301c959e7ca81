"""Validate, merge and generate backfill requests for historical prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from pricetide.functions.text import parse_strict_date
from pricetide.functions.times import midnight_ms, midnight_s, utc_date
from pricetide.operators.joins import lookup_join
from pricetide.operators.prices import date_window, filter_valid_prices
from pricetide.plans.runs import LOOKBACK_DAYS

# The price service's retention period.
SERVED_HISTORY_DAYS = 360


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add parsed dates, epoch bounds and a ``problem`` column that is null for valid requests."""
    problem = expr("""CASE
        WHEN from_day IS NULL OR to_day IS NULL THEN 'bad_date'
        WHEN from_day > to_day THEN 'reversed' END""")
    return requests.withColumns(
        {
            "from_day": parse_strict_date("from_date"),
            "to_day": parse_strict_date("to_date"),
        }
    ).withColumns(
        {
            "from_s": midnight_s("from_day"),
            "to_s": midnight_s("to_day"),
            "problem": problem,
        }
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a valid, ordered date range, with bounds as dates and epoch seconds."""
    return (
        validate_requests(requests)
        .filter("from_day <= to_day")
        .selectExpr(
            "request_id",
            "coin_id",
            "from_day AS from_date",
            "to_day AS to_date",
            "from_s",
            "to_s",
        )
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests that fail validation, with the reason in ``problem``."""
    validated = validate_requests(requests)
    return validated.filter("problem IS NOT NULL").select(*requests.columns, "problem")


def screen_requests(
    requests: DataFrame, catalog: DataFrame | None, retention_days: int | None
) -> DataFrame:
    """Extend :func:`validate_requests` with the ``too_old`` and ``unknown_coin`` checks.

    These checks are skipped when ``retention_days`` or ``catalog``, respectively, is ``None``.
    """
    validated = validate_requests(requests)
    if catalog is None:
        validated = validated.withColumn("listed", lit(True))
    else:
        listed_coins = catalog.selectExpr("coin_id", "true AS listed")
        validated = lookup_join(validated, listed_coins, ["coin_id"], "left")
    age_days = datediff(utc_date("unix_millis(requested_at)"), "from_day")
    reject_reason = when(age_days > retention_days, "too_old").when(
        isnull("listed"), "unknown_coin"
    )
    return validated.withColumn("problem", coalesce("problem", reject_reason)).drop(
        "listed"
    )


def review_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each request a ``status`` indicating whether its API call could succeed."""
    return screen_requests(requests, catalog, SERVED_HISTORY_DAYS).selectExpr(
        "request_id", "coin_id", "from_s", "to_s", "nvl(problem, 'ok') AS status"
    )


def coalesce_requests(requests: DataFrame) -> DataFrame:
    """Merge each coin's overlapping valid requests into disjoint date ranges."""
    # Pre-aggregate by start date to keep window partitions small for heavily requested coins.
    requests_by_start = (
        get_valid_requests(requests)
        .groupBy("coin_id", "from_date")
        .agg(
            expr("max(to_date) AS to_date"),
            expr("count(*) AS request_count"),
            expr("min(request_id) AS first_request_id"),
        )
    )
    coin_window = Window.partitionBy("coin_id").orderBy("from_date")
    prev_max_end = F.max("to_date").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        requests_by_start.withColumn("opens_range", col("from_date") > prev_max_end)
        .withColumn("range_no", count_if("opens_range").over(coin_window))
        .groupBy("coin_id", "range_no")
        .agg(
            expr("min(from_date) AS from_date"),
            expr("max(to_date) AS to_date"),
            expr("sum(request_count) AS request_count"),
            expr("min(first_request_id) AS first_request_id"),
        )
        .drop("range_no")
    )


def filter_requested_points(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return feed rows covered by any valid request, from midnight to midnight inclusive."""
    bounds = struct(
        midnight_ms("from_date").alias("first"), midnight_ms("to_date").alias("last")
    )
    ranges = (
        coalesce_requests(requests)
        .groupBy("coin_id")
        .agg(collect_list(bounds).alias("ranges"))
    )
    global_bounds = (
        get_valid_requests(requests)
        .agg(F.min(bounds["first"]), F.max(bounds["last"]))
        .first()
    )
    return (
        lookup_join(
            points.filter(col("epoch_ms").between(*global_bounds)), ranges, ["coin_id"]
        )
        .filter(
            "exists(ranges, span -> epoch_ms >= span.first AND epoch_ms <= span.last)"
        )
        .drop("ranges")
    )


def find_missing_ranges(warehouse: DataFrame) -> DataFrame:
    """Find each coin's missing date ranges between its first date and the latest of any coin.

    ``needs_backfill`` flags gaps that start before the hourly load's lookback window.
    """
    coin_dates = (
        filter_valid_prices(warehouse).select("coin_id", "price_date").distinct()
    )
    return (
        coin_dates.withColumn("next_date", lead("price_date").over(date_window()))
        .withColumn("newest", coin_dates.agg(F.max("price_date")).scalar())
        .selectExpr(
            "coin_id",
            "date_add(price_date, 1) AS from_date",
            "coalesce(next_date, date_add(newest, 1)) AS to_date",
            "datediff(to_date, from_date) AS missing_days",
            "next_date IS NULL AS still_open",
            f"datediff(newest, from_date) > {LOOKBACK_DAYS} AS needs_backfill",
        )
        .filter("missing_days > 0")
    )
