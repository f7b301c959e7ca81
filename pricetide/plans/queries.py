"""Fetch plan queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import backfills, retries, runs
from pricetide.sources.datasets import Datasets


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backfill request's epoch bounds and validation status.

    API calls are rate-limited, so malformed dates, reversed or expired ranges and unknown coins
    are flagged before fetching.
    """
    datasets = Datasets(spark, data_dir)
    return backfills.review_requests(datasets.requests, datasets.catalog)


def request_coalescing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each coin's overlapping request ranges to avoid duplicate fetches.

    Ranges that share a date are merged transitively. Adjacent ranges that do not overlap remain
    separate.
    """
    return backfills.coalesce_requests(Datasets(spark, data_dir).requests)


def requested_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing feed rows that fall within a backfill request's range.

    Ranges run from midnight to midnight. Each row is returned once, even if multiple requests
    cover it.
    """
    datasets = Datasets(spark, data_dir)
    return backfills.filter_requested_points(datasets.requests, datasets.points)


def gap_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the warehouse and flag those that need a backfill.

    The hourly load has a two-day lookback, so it never fills older gaps. ``to_date`` is the day
    after the gap, matching the request format.
    """
    return backfills.find_missing_ranges(Datasets(spark, data_dir).warehouse)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested coin ranges with no valid response yet, and the next action for each.

    Any valid response for a range counts, regardless of which run or request triggered it.
    """
    datasets = Datasets(spark, data_dir)
    return retries.find_unanswered_ranges(
        datasets.runs, datasets.requests, datasets.responses
    )


def run_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each watchlist's hourly loads and whether the lookback recovered them.

    ``unrecovered_days`` counts the dates in a gap that no later run requested. A watchlist that
    has stopped running has a gap with a null ``resumed_at``.
    """
    return runs.find_schedule_gaps(Datasets(spark, data_dir).runs)
