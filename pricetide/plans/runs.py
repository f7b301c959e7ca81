"""Parse the string parameters of hourly runs into price requests and watchlists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, expr, lead, sequence

from pricetide.functions.text import parse_coin_list, parse_strict_date
from pricetide.functions.times import HOUR_MS, midnight_s, time_bucket_index, utc_date

# Each run requests its full run date and refetches the previous two days for late-arriving prices.
LOOKBACK_DAYS = 2
LOOKAHEAD_DAYS = 1


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add parsed ``run_day`` and ``coins``, and a ``problem`` column that is null if valid."""
    parsed_cols = {
        "run_day": parse_strict_date("run_date"),
        "coins": parse_coin_list("coin_list"),
    }
    return runs.withColumns(parsed_cols).selectExpr(
        "*",
        "CASE WHEN run_day IS NULL THEN 'bad_date' WHEN coins IS NULL THEN 'bad_coin_list' END"
        " AS problem",
    )


def invalid_runs(runs: DataFrame) -> DataFrame:
    """Return runs that fail validation, with the reason in ``problem``."""
    return validate_runs(runs).filter("problem IS NOT NULL").drop("run_day", "coins")


def build_run_requests(runs: DataFrame) -> DataFrame:
    """Build one request per valid run and listed coin, covering the run's lookback window."""
    return (
        validate_runs(runs)
        .filter("run_day IS NOT NULL")
        .selectExpr(
            "run_id",
            "started_at",
            "explode(coins) AS coin_id",
            f"date_sub(run_day, {LOOKBACK_DAYS}) AS from_date",
            f"date_add(run_day, {LOOKAHEAD_DAYS}) AS to_date",
        )
        .withColumns({"from_s": midnight_s("from_date"), "to_s": midnight_s("to_date")})
    )


def get_watchlist_members(runs: DataFrame) -> DataFrame:
    """Return each watchlist's coins from its latest run with a well-formed coin list."""
    return (
        runs.withColumn("coins", parse_coin_list("coin_list"))
        .filter("coins IS NOT NULL")
        .groupBy("watchlist_id")
        .agg(expr("max_by(coins, struct(started_at, run_id)) AS coins"))
        .selectExpr("watchlist_id", "explode(coins) AS coin_id")
    )


def find_schedule_gaps(runs: DataFrame) -> DataFrame:
    """Find gaps in each watchlist's hourly schedule and count their unrecovered dates.

    Invalid runs load nothing, so they count as skipped. An ongoing gap has a null ``resumed_at``
    and extends through the latest hour in which any run started. A date in a gap is recovered if
    any later run of the watchlist requests it.
    """
    runs = validate_runs(runs).withColumn(
        "hour", time_bucket_index("unix_millis(started_at)", HOUR_MS)
    )
    valid_runs = runs.filter("problem IS NULL")
    next_hour = lead("hour").over(Window.partitionBy("watchlist_id").orderBy("hour"))
    gap_dates = sequence(
        utc_date(f"start * {HOUR_MS}"), utc_date(f"end * {HOUR_MS} - 1")
    )
    gaps = (
        valid_runs.select("watchlist_id", "hour")
        .distinct()
        .withColumns({"start": col("hour") + 1, "resumed": next_hour})
        .withColumn("end", coalesce("resumed", runs.agg(F.max("hour") + 1).scalar()))
        .filter("end > start")
        .withColumn("date", explode(gap_dates))
    )
    requested_dates = sequence(date_sub("run_day", LOOKBACK_DAYS), "run_day")
    latest_requests = (
        valid_runs.withColumn("date", explode(requested_dates))
        .groupBy("watchlist_id", "date")
        .agg(expr("max(hour) AS last_asked"))
    )
    return (
        gaps.join(latest_requests, ["watchlist_id", "date"], "left")
        .groupBy(
            "watchlist_id",
            expr(f"timestamp_millis(start * {HOUR_MS}) AS paused_at"),
            expr(f"timestamp_millis(resumed * {HOUR_MS}) AS resumed_at"),
            expr("int(end - start) AS skipped_hours"),
        )
        .agg(
            expr(
                "int(count_if(last_asked IS NULL OR last_asked < end)) AS unrecovered_days"
            )
        )
    )
