"""Maintain the bronze table, which holds the backfilled price history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.functions.aggregates import first_by
from pricetide.jobs.intake import (
    extract_all_response_prices,
    extract_first_response_prices,
    good_responses,
    report_invalid_requests,
    filter_responses_by_caller,
)
from pricetide.jobs.silver import refresh_silver
from pricetide.operators.merge import DAY_KEY, insert_missing
from pricetide.plans.backfills import get_valid_requests
from pricetide.sources.lake import Lake
from pricetide.sources.tables import Table
from pricetide.workspace import materialize

_REQUEST_KEY = ("request_id", "coin_id")


def append_backfill(lake: Lake, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Append all prices from each request's first valid response and return the bronze table.

    This is not idempotent: rerunning it appends duplicate rows.
    """
    report_invalid_requests(lake, requests)
    with good_responses(
        lake, filter_responses_by_caller(requests, "request_id", responses)
    ) as valid_responses:
        prices = extract_first_response_prices(
            get_valid_requests(requests), valid_responses, _REQUEST_KEY
        )
        lake["bronze"].append(prices.select("price_date", "price", "coin_id"))
    return lake["bronze"].read()


def backfill_missing_days(
    lake: Lake, requests: DataFrame, responses: DataFrame
) -> None:
    """Insert the earliest non-null price for each requested coin and date missing from bronze."""
    report_invalid_requests(lake, requests)
    with good_responses(
        lake, filter_responses_by_caller(requests, "request_id", responses)
    ) as valid_responses:
        daily_prices = (
            extract_all_response_prices(
                get_valid_requests(requests), valid_responses, _REQUEST_KEY
            )
            .filter("price IS NOT NULL")
            .groupBy(*DAY_KEY)
            .agg(first_by("epoch_ms", "price").alias("earliest"))
            .select("price_date", "earliest.price", "coin_id")
        )
        insert_missing(lake["bronze"], daily_prices, DAY_KEY, one_per_key=True)


def backfill_and_refresh(
    lake: Lake, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Backfill missing days in bronze, then rebuild and return the silver table.

    Both stages are idempotent, so an interrupted job can safely be rerun.
    """
    backfill_missing_days(lake, requests, responses)
    return refresh_silver(lake["bronze"], lake["silver"])


def compact(table: Table) -> DataFrame:
    """Deduplicate a table and return its distinct rows with their original counts as ``copies``."""
    existing = table.read()
    row_counts = existing.groupBy(*existing.columns).agg(expr("count(*) AS copies"))
    row_counts = materialize(row_counts, "compaction")
    table.rewrite(row_counts.drop("copies"))
    return row_counts
