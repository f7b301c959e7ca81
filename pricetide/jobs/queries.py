"""Trial runs of the jobs on a directory of datasets.

Each query copies the tables that its job modifies into a scratch lake and runs the job there,
so the source datasets are never modified.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide.defaults import FROM_DATE, LEAD_COIN_NAME, TO_DATE
from pricetide.jobs import (
    bronze,
    catalog,
    connector,
    corrections,
    fetch,
    history,
    hourly,
    intake,
    silver,
)
from pricetide.sources.datasets import Datasets
from pricetide.sources.lake import Lake, unique_table_name


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the coins in the latest coin list.

    Duplicate coins keep the last entry received. Pages that cannot be parsed are reported and
    skipped.
    """
    return catalog.load_catalog(
        Lake.scratch(spark), Datasets(spark, data_dir).catalog_pages
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest coin list into the catalog and return the catalog.

    Coins that are no longer listed are kept and marked ``delisted``, because stored prices still
    reference them.
    """
    data = Datasets(spark, data_dir)
    lake = Lake.scratch(spark).with_named("catalog").fill(catalog=data.catalog)
    return catalog.update_catalog(lake, data.catalog_pages)


def run_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned API call for each hourly run and coin.

    This shows what a run will cost before anything is fetched. Runs whose date or coin list cannot
    be parsed are reported instead.
    """
    return fetch.plan_run_calls(Lake.scratch(spark), Datasets(spark, data_dir).runs)


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined responses with their rejection reasons.

    Only the body is validated, since the service also sends errors with status 200. The reasons are
    ``no_body``, ``malformed``, ``no_prices`` and ``bad_pair``.
    """
    quarantine = intake.quarantine_invalid_responses(
        Lake.scratch(spark), Datasets(spark, data_dir).responses
    )
    return quarantine.select("response_id", "coin_id", "http_status", "reason")


def history_table_overwrite(
    spark: SparkSession,
    data_dir: str,
    from_date: datetime.date = FROM_DATE,
    to_date: datetime.date = TO_DATE,
) -> DataFrame:
    """Overwrite a named history table with one date range and return it.

    Each coin's prices come from its latest valid response for that exact range, so the job is
    idempotent.
    """
    responses = Datasets(spark, data_dir).responses
    table_name = unique_table_name("history")
    return history.overwrite_history(
        Lake.scratch(spark), responses, from_date, to_date, table_name
    )


def labelled_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze through a temporary view, adding display names and the short moving average.

    A coin without a name is labelled with its id. Coins that share a label are averaged separately.
    """
    data = Datasets(spark, data_dir)
    view_name = unique_table_name("history")
    data.bronze.createTempView(view_name)
    try:
        return history.read_labelled_history(spark, view_name, data.catalog)
    finally:
        spark.catalog.dropTempView(view_name)


def coin_name_to_moving_avg(
    spark: SparkSession,
    data_dir: str,
    name: str = LEAD_COIN_NAME,
    from_date: datetime.date = FROM_DATE,
    to_date: datetime.date = TO_DATE,
) -> DataFrame:
    """Return the prices and short moving average of each coin with the given display name.

    Look up the coin ids, store their history for the range in a named table, and compute the
    averages from that table.
    """
    data = Datasets(spark, data_dir)
    table_name = unique_table_name("history")
    return history.compute_averages_by_name(
        Lake.scratch(spark),
        data.catalog_pages,
        data.responses,
        name,
        from_date,
        to_date,
        table_name,
    )


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the prices for all backfill requests to bronze and return bronze.

    Every price in a request's first valid response is appended, including those already in bronze.
    """
    data = Datasets(spark, data_dir)
    lake = Lake.scratch(spark).fill(bronze=data.bronze)
    return bronze.append_backfill(lake, data.requests, data.responses)


def backfill_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requested dates missing from bronze and return the refreshed silver table.

    Only a date's earliest price is inserted, and only if the date has no rows, so the job is
    idempotent.
    """
    data = Datasets(spark, data_dir)
    lake = Lake.scratch(spark).fill(bronze=data.bronze)
    return bronze.backfill_and_refresh(lake, data.requests, data.responses)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze and return each distinct row with its original count.

    Repeated backfills accumulate duplicates, which displace other dates from the moving average
    windows. Only exact duplicates are removed.
    """
    lake = Lake.scratch(spark).fill(bronze=Datasets(spark, data_dir).bronze)
    return bronze.compact(lake["bronze"])


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of silver from bronze and return silver.

    Both moving averages are computed for every bronze row, ordered by date and then price, with
    nulls first.
    """
    source = Datasets(spark, data_dir).table("bronze_prices")
    return silver.refresh_silver(source, Lake.scratch(spark)["silver"])


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the warehouse's new dates to daily silver and return the inserted and updated rows.

    A late-arriving date affects only its own row and the next twenty, so this writes far less than
    a full refresh.
    """
    data = Datasets(spark, data_dir)
    silver_table = Lake.scratch(spark)["silver"]
    silver.refresh_daily_silver(data.bronze, silver_table)
    return silver.add_late_prices(data.warehouse, silver_table)


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all hourly runs and return the landing table before any merge.

    Each run lands the first valid response for each of its coins, filtered to its lookback range.
    Runs overlap, so the result contains duplicate prices.
    """
    data = Datasets(spark, data_dir)
    landed = hourly.land_runs(Lake.scratch(spark), data.runs, data.responses)
    return landed.select("run_id", "price_date", "price", "coin_id")


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landing into the warehouse and return the warehouse.

    Rows for an existing coin and date are skipped. All landed rows for a new coin and date are
    inserted.
    """
    lake = _create_seeded_lake(spark, data_dir)
    return hourly.merge_landing(lake["landing"], lake["warehouse"])


def warehouse_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landing into the warehouse, then rebuild and return silver.

    Warehouse rows are first reduced to daily prices, so every date has equal weight regardless of
    its row count.
    """
    refreshed = hourly.merge_and_refresh(_create_seeded_lake(spark, data_dir))
    return refreshed.select(
        "coin_id", "price_date", "price", "moving_avg_5", "moving_avg_20"
    )


def hourly_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly runs, merging on coin and date, and return the warehouse.

    All rows for a coin and date come from the earliest run that has any; later runs add none.
    """
    data = Datasets(spark, data_dir)
    lake = Lake.scratch(spark).fill(warehouse=data.warehouse)
    return hourly.load_by_date(lake, data.runs, data.responses)


def hourly_load_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full hourly job (land, merge on coin and date, compute averages) and return silver.

    Warehouse rows are reduced to daily prices before averaging. The job is idempotent.
    """
    data = Datasets(spark, data_dir)
    lake = Lake.scratch(spark).fill(warehouse=data.warehouse)
    refreshed = hourly.load_to_silver(lake, data.runs, data.responses)
    return refreshed.select(
        "coin_id", "price_date", "price", "moving_avg_5", "moving_avg_20"
    )


def connector_warehouse_load(
    spark: SparkSession, data_dir: str, url: str = ""
) -> DataFrame:
    """Merge the warehouse, bronze and landing, in order, into a new database table and return it.

    Each load inserts only new (coin, date) keys. ``url`` is a JDBC URL. If omitted, the table is
    created in a SQLite database in the shared directory, which all executors must have mounted.
    """
    data = Datasets(spark, data_dir)
    connector_type, options = (
        ("jdbc", {"url": url}) if url else connector.create_temp_target(spark)
    )
    lake = Lake.scratch(spark).fill(landing=data.landing)
    table_name = unique_table_name("warehouse")
    return connector.load_warehouse(
        lake, connector_type, options, table_name, [data.warehouse, data.bronze]
    )


def hourly_tick_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly runs into a new tick table, merging on coin and timestamp, and return it.

    Unlike the merge on dates, this keeps every hour. Each price is stored once, with the id of the
    earliest run that contains it.
    """
    data = Datasets(spark, data_dir)
    return hourly.load_by_time(Lake.scratch(spark), data.runs, data.responses)


def hourly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a recovery interrupted right after its merge, rerun it and return the warehouse.

    Interrupted runs leave duplicate rows in landing. These are deduplicated, and rows with a null
    date are quarantined.
    """
    lake = _create_seeded_lake(spark, data_dir)
    hourly.merge_leftovers(lake)
    hourly.recover(lake)
    return lake["warehouse"].read()


def price_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the feed's prices, upsert prices from the responses and return the result.

    The service revises prices, and an insert-only load misses those revisions. Here the latest
    fetch takes precedence.
    """
    data = Datasets(spark, data_dir)
    lake = Lake.scratch(spark)
    stored_rows = corrections.initialize_store(lake, data.points)
    return corrections.apply_corrections(lake, data.responses, stored_rows)


def _create_seeded_lake(spark: SparkSession, data_dir: str) -> Lake:
    data = Datasets(spark, data_dir)
    return Lake.scratch(spark).fill(landing=data.landing, warehouse=data.warehouse)
