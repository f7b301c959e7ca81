"""Shared ingestion steps: report invalid parameters, quarantine bad bodies, select responses."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.jobs.sizing import scale_shuffle_partitions
from pricetide.operators.joins import lookup_join
from pricetide.operators.merge import insert_missing
from pricetide.plans.backfills import invalid_requests
from pricetide.plans.runs import invalid_runs
from pricetide.sources.lake import Lake
from pricetide.sources.responses import (
    parse_responses,
    parsed_once,
    explode_price_pairs,
    get_rejected_responses,
)

log = logging.getLogger(__name__)


def set_aside(
    lake: Lake, table_name: str, rejected_rows: DataFrame, *keys: str
) -> None:
    """Quarantine rejected rows for review, skipping keys that are already recorded."""
    insert_missing(lake[table_name], rejected_rows, keys)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d rows are set aside in %s",
            lake[table_name].read().count(),
            lake[table_name],
        )


def report_invalid_runs(lake: Lake, runs: DataFrame) -> None:
    """Record the runs whose date or coin list cannot be parsed."""
    set_aside(lake, "invalid_runs", invalid_runs(runs), "run_id")


def report_invalid_requests(lake: Lake, requests: DataFrame) -> None:
    """Record the backfill requests without a valid date range."""
    set_aside(lake, "invalid_requests", invalid_requests(requests), "request_id")


def quarantine_invalid_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Quarantine responses with invalid bodies without loading prices; return the quarantine."""
    set_aside(
        lake,
        "rejected_responses",
        get_rejected_responses(parse_responses(responses)),
        "response_id",
    )
    return lake["rejected_responses"].read()


def filter_responses_by_caller(
    callers: DataFrame, join_key: str, responses: DataFrame
) -> DataFrame:
    """Filter responses to the given runs or requests, to avoid parsing and persisting others."""
    return lookup_join(responses, callers.select(join_key), [join_key], "left_semi")


@contextmanager
def good_responses(lake: Lake, responses: DataFrame) -> Iterator[DataFrame]:
    """Parse responses once, quarantine those with invalid bodies and yield the valid ones.

    Shuffles in the block are sized by price pair count, which cannot be inferred from file sizes.
    """
    with parsed_once(responses) as parsed:
        set_aside(
            lake, "rejected_responses", get_rejected_responses(parsed), "response_id"
        )
        valid_responses = parsed.filter("pairs IS NOT NULL").drop("body")
        num_pairs = valid_responses.selectExpr("sum(size(pairs.epoch_ms))").first()[0]
        with scale_shuffle_partitions(valid_responses.sparkSession, num_pairs or 0):
            yield valid_responses


def deduplicate_responses(
    responses: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first response for each key, sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return responses.withColumn("place", row_number).filter("place = 1").drop("place")


def extract_first_response_prices(
    requests: DataFrame, valid_responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extract the prices within each request's time range from its first valid response."""
    first_responses = deduplicate_responses(
        valid_responses, keys, "response_id"
    ).select(*keys, "pairs")
    # Requests can have far more rows than their file sizes suggest, so they must not be broadcast.
    # A sort-merge join also reuses the shuffle and sort from deduplication.
    return _extract_prices_in_range(
        first_responses.join(requests.hint("merge"), list(keys))
    )


def extract_all_response_prices(
    requests: DataFrame, valid_responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Extract the prices within each request's time range from all of its valid responses."""
    return _extract_prices_in_range(
        lookup_join(valid_responses.select(*keys, "pairs"), requests, keys)
    )


def _extract_prices_in_range(responses: DataFrame) -> DataFrame:
    return explode_price_pairs(responses).filter(
        "epoch_ms BETWEEN from_s * 1000 AND to_s * 1000"
    )
