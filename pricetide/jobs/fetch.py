"""Fetch prices and the coin list from the price service and store the raw responses."""

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.jobs.intake import report_invalid_runs, set_aside
from pricetide.operators.joins import lookup_join, salted_join
from pricetide.operators.merge import anti_join_stored
from pricetide.plans.backfills import screen_requests
from pricetide.plans.retries import is_permanent_failure
from pricetide.plans.runs import build_run_requests
from pricetide.sources.lake import Lake
from pricetide.sources.live import fetch_coin_list_page
from pricetide.sources.price_service import (
    PRICE_RANGE_PATH,
    QUOTE_CURRENCY,
    PriceService,
    call_service,
    price_range_resource,
)
from pricetide.sources.responses import parse_responses
from pricetide.sources.tables import Table, create_empty_df
from pricetide.workspace import ScratchSpace, materialize

# Approximate fetch time per batch, in seconds. Responses are written after each batch.
WAVE_S = 600

# One of the two ids is always null. Wrapping them in a struct gives a null-safe join key.
_CALLER_EXPR = "struct(run_id, request_id)"
_CALL_KEY = ("caller", "coin_id")


def plan_run_calls(lake: Lake, runs: DataFrame) -> DataFrame:
    """Plan one API call per valid run and coin without fetching, and report invalid runs."""
    report_invalid_runs(lake, runs)
    return build_run_requests(runs).select(
        "run_id",
        "coin_id",
        lit(QUOTE_CURRENCY).alias("vs_currency"),
        "from_date",
        "to_date",
        "from_s",
        "to_s",
        format_string(PRICE_RANGE_PATH, "coin_id").alias("request_path"),
    )


def fetch_prices(
    lake: Lake,
    service: PriceService,
    runs: DataFrame | None = None,
    requests: DataFrame | None = None,
    retry_refused: bool = False,
) -> DataFrame:
    """Fetch prices for each coin in the valid runs and requests; return all their stored responses.

    Calls that already have a valid stored response are skipped, so a rerun retries only failures.
    Permanent failures are also skipped unless ``retry_refused`` is set. Requests that exceed the
    service's history limit, or whose coin is not in the catalog, are reported instead of sent.
    """
    responses = lake["responses"]
    calls = materialize(_plan_required_calls(lake, service, runs, requests), "calls")

    # Ids increase over time, so a range filter lets the scan skip nearly all earlier responses.
    run_id_range, request_id_range = calls.selectExpr(
        "array(min(run_id), max(run_id))", "array(min(request_id), max(request_id))"
    ).first()
    in_range = col("run_id").between(*run_id_range) | col("request_id").between(
        *request_id_range
    )

    def read_stored_responses() -> DataFrame:
        keyed = (
            responses.read().filter(in_range).withColumn("caller", expr(_CALLER_EXPR))
        )
        return lookup_join(keyed, calls.select(*_CALL_KEY), _CALL_KEY, "left_semi")

    pending = calls.withColumn("resource", price_range_resource())
    if responses.exists():
        should_skip = isnotnull("pairs") | is_permanent_failure("http_status") & lit(
            not retry_refused
        )
        pending = anti_join_stored(
            pending,
            parse_responses(read_stored_responses()).filter(should_skip),
            _CALL_KEY,
        )
    _fetch_and_land_responses(responses, pending, service)
    return read_stored_responses().drop("caller")


def fetch_coin_list(
    lake: Lake, service: PriceService, snapshot_date: datetime.date
) -> DataFrame:
    """Fetch the coin list, append it as a new catalog page and return all stored pages."""
    pages = lake["catalog_pages"]
    pages.append(
        fetch_coin_list_page(
            lake.spark, service, snapshot_date, _next_id(pages, "page_id")
        )
    )
    return pages.read()


def _plan_required_calls(
    lake: Lake,
    service: PriceService,
    runs: DataFrame | None,
    requests: DataFrame | None,
) -> DataFrame:
    calls = create_empty_df(lake.spark, schemas.PRICE_RESPONSES)
    if runs is not None:
        report_invalid_runs(lake, runs)
        calls = calls.unionByName(build_run_requests(runs), allowMissingColumns=True)
    if requests is not None:
        catalog = lake["catalog"].read() if lake["catalog"].exists() else None
        screened = screen_requests(requests, catalog, service.history_days)
        invalid_requests = screened.filter("problem IS NOT NULL").select(
            *requests.columns, "problem"
        )
        set_aside(lake, "invalid_requests", invalid_requests, "request_id")
        valid_requests = screened.filter("problem IS NULL").select(
            "request_id", "coin_id", "from_s", "to_s"
        )
        calls = calls.unionByName(valid_requests, allowMissingColumns=True)
    columns = ("run_id", "request_id", "coin_id", "from_s", "to_s")
    return calls.selectExpr(*columns, f"{_CALLER_EXPR} AS caller")


def _fetch_and_land_responses(
    responses: Table, calls: DataFrame, service: PriceService
) -> None:
    """Fetch in batches, writing each before the next to limit the work lost on interruption.

    Calls are assigned ids and materialized by batch once, so each batch reads only its own rows.
    """
    spark = calls.sparkSession
    columns = StructType.fromDDL(schemas.PRICE_RESPONSES).names
    response_id = monotonically_increasing_id() + _next_id(responses, "response_id")
    with ScratchSpace(spark) as plan_scratch:
        calls = plan_scratch.materialize(
            calls.withColumn("response_id", response_id), "pending-calls"
        )
        # Watchlists overlap, so many calls share a resource. Request each resource only once.
        num_resources = calls.select("resource").distinct().count()
        num_batches = max(
            math.ceil(num_resources / (service.calls_per_second * WAVE_S)), 1
        )
        batch_id = expr(f"pmod(xxhash64(resource), {num_batches})")
        for batch in plan_scratch.materialize_parts(
            calls, batch_id, num_batches, "waves"
        ):
            with ScratchSpace(spark) as batch_scratch:
                resources = batch.select("resource").distinct()
                batch_responses = batch_scratch.materialize(
                    call_service(resources, service), "answers"
                )
                responses.append(
                    salted_join(batch, batch_responses, "resource").select(*columns)
                )


def _next_id(table: Table, column: str) -> int:
    max_id = table.read().agg(F.max(column)).first()[0] if table.exists() else None
    return (max_id or 0) + 1
