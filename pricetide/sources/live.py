"""Read the price service directly into DataFrames, for ad hoc analysis without a lake.

Each function materializes its responses, so reusing the result does not repeat the requests.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from pricetide.functions.times import midnight_s
from pricetide.sources.catalog_pages import (
    parse_catalog_entries,
    deduplicate_entries,
    unreadable_pages,
)
from pricetide.sources.price_service import (
    COIN_LIST_PATH,
    PriceService,
    call_service,
    price_range_resource,
)
from pricetide.sources.responses import (
    parse_responses,
    explode_price_pairs,
    get_rejected_responses,
)
from pricetide.workspace import materialize


class InvalidResponseError(RuntimeError):
    """Raised when the service's final response to a request cannot be parsed."""


def fetch_coin_list_page(
    spark: SparkSession,
    service: PriceService,
    snapshot_date: datetime.date,
    page_id: int = 1,
) -> DataFrame:
    """Fetch the coin list as a single raw catalog page."""
    request_df = spark.range(page_id, page_id + 1).select(
        col("id").alias("page_id"),
        lit(snapshot_date).alias("snapshot_date"),
        lit(COIN_LIST_PATH).alias("resource"),
    )
    page_df = call_service(request_df, service).select(
        "page_id", "snapshot_date", "body"
    )
    return materialize(page_df, "coin-list")


def coin_list(spark: SparkSession, service: PriceService) -> DataFrame:
    """Fetch every coin listed by the service, with its symbol and name."""
    page_df = fetch_coin_list_page(
        spark, service, datetime.datetime.now(datetime.UTC).date()
    )
    if not unreadable_pages(page_df).isEmpty():
        raise InvalidResponseError("The coin list is not a JSON array.")
    return deduplicate_entries(parse_catalog_entries(page_df)).drop("snapshot_date")


def fetch_price_history(
    spark: SparkSession,
    service: PriceService,
    coin_ids: Sequence[str],
    from_date: datetime.date,
    to_date: datetime.date,
) -> DataFrame:
    """Fetch the coins' prices between midnight UTC on ``from_date`` and on ``to_date``.

    There is no quarantine table, so an invalid body raises :class:`InvalidResponseError`.
    """
    requests_df = (
        spark.range(1)
        .select(
            explode(lit(sorted(set(coin_ids))).cast("array<string>")).alias("coin_id"),
            midnight_s(f"DATE '{from_date}'").alias("from_s"),
            midnight_s(f"DATE '{to_date}'").alias("to_s"),
        )
        .withColumn("resource", price_range_resource())
    )
    parsed_df = materialize(
        parse_responses(call_service(requests_df, service)), "price-history"
    )
    if rejected := get_rejected_responses(parsed_df).first():
        raise InvalidResponseError(
            f"{rejected.coin_id}: {rejected.reason}, HTTP status {rejected.http_status}"
        )
    return explode_price_pairs(parsed_df).select(
        "coin_id", "epoch_ms", "price_date", "price"
    )
