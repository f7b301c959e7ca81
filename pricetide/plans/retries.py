"""Identify API calls that are still outstanding after the loads have run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from pricetide.plans.backfills import get_valid_requests
from pricetide.plans.runs import build_run_requests
from pricetide.sources.price_service import TRANSIENT_CLIENT_ERRORS
from pricetide.sources.responses import parse_responses

_RANGE_KEY = ("coin_id", "from_s", "to_s")


def is_permanent_failure(status_col: str) -> Column:
    """Return whether the HTTP status is a non-retryable client error."""
    return col(status_col).between(400, 499) & ~col(status_col).isin(
        *TRANSIENT_CLIENT_ERRORS
    )


def find_unanswered_ranges(
    runs: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return requested coin ranges that have no valid response.

    ``action`` is ``fetch`` if the range was never attempted, ``give_up`` if the latest response
    was a permanent failure, and ``retry`` after any other failure.
    """
    requested = build_run_requests(runs).unionByName(
        get_valid_requests(requests), allowMissingColumns=True
    )
    attempts = parse_responses(responses).selectExpr(
        *_RANGE_KEY,
        "pairs IS NOT NULL AS good",
        "struct(fetched_at, response_id, http_status) attempt"
    )
    non_retryable = is_permanent_failure("last_status")
    action = (
        when(col("attempts") == 0, "fetch")
        .when(non_retryable, "give_up")
        .otherwise("retry")
    )
    return (
        requested.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*_RANGE_KEY)
        .agg(
            expr("count_if(good IS NULL) AS wanted_by"),
            expr("count(good) AS attempts"),
            expr("max(attempt).http_status AS last_status"),
            expr("bool_or(good) AS answered"),
        )
        .filter("wanted_by > 0 AND answered IS NOT TRUE")
        .drop("answered")
        .withColumn("action", action)
    )
