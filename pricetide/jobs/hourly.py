"""Hourly load: land each run's lookback range, merge it into a target table, truncate landing.

All runs are loaded in one pass. Keeping the earliest run for each key is equivalent to loading the
runs sequentially. Landed rows record their ``target`` table, so rows from an interrupted load can
still be merged into it. Older rows without a target default to the warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from pricetide.functions.aggregates import first_by
from pricetide.functions.times import utc_date
from pricetide.jobs.intake import (
    extract_first_response_prices,
    good_responses,
    report_invalid_runs,
    filter_responses_by_caller,
)
from pricetide.jobs.silver import refresh_daily_silver
from pricetide.jobs.sizing import scale_shuffle_partitions
from pricetide.operators.joins import lookup_join
from pricetide.operators.merge import (
    DAY_KEY,
    TICK_KEY,
    append_atomic_per_key,
    insert_missing,
    filter_new_rows,
)
from pricetide.plans.runs import build_run_requests
from pricetide.sources.lake import Lake
from pricetide.sources.tables import Table
from pricetide.workspace import materialize

# coin_id comes first so that a coin's overlapping responses are written together and compress well.
_CALL_KEY = ("coin_id", "run_id")
_LANDED_COLUMNS = ("run_id", "started_at", "epoch_ms", "price_date", "price", "coin_id")


def land_runs(
    lake: Lake, runs: DataFrame, responses: DataFrame, target: str = "warehouse"
) -> DataFrame:
    """Append prices from the first valid response per run and coin to landing; return landing.

    ``runs`` holds ``run_date`` and ``coin_list`` as strings. Responses already landed by an
    interrupted attempt are skipped.
    """
    report_invalid_runs(lake, runs)
    with good_responses(
        lake, filter_responses_by_caller(runs, "run_id", responses)
    ) as valid_responses:
        prices = extract_first_response_prices(
            build_run_requests(runs), valid_responses, _CALL_KEY
        )
        landed = prices.select(*_LANDED_COLUMNS, lit(target).alias("target"))
        insert_missing(lake["landing"], landed, [*_CALL_KEY, "target"])
    return lake["landing"].read()


def merge_landing(landing: Table, warehouse: Table) -> DataFrame:
    """Insert landed rows whose coin and date are not in the warehouse; return the warehouse.

    Landing is truncated only after the insert succeeds.
    """
    insert_missing(
        warehouse, landing.read().select("price_date", "price", "coin_id"), DAY_KEY
    )
    landing.truncate()
    return warehouse.read()


def load_by_date(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Run the hourly load keyed on coin and date; return the warehouse.

    Each key keeps only the prices from the first run that has any, so the date's later hours are
    dropped. Use :func:`load_by_time` to keep them.
    """
    landed = _recover_and_land_runs("warehouse", lake, runs, responses)
    earliest_runs = (
        landed.groupBy(*DAY_KEY)
        .agg(first_by("started_at", "run_id").alias("run"))
        .select(*DAY_KEY, "run.run_id")
    )
    with scale_shuffle_partitions(lake.spark, landed.count()):
        new_keys = filter_new_rows(
            lake["warehouse"], earliest_runs, DAY_KEY, one_per_key=True
        )
        new_keys = materialize(new_keys, "new-keys")
        new_rows = lookup_join(landed, new_keys, [*DAY_KEY, "run_id"], "left_semi")
        append_atomic_per_key(
            lake["warehouse"],
            new_rows.select("price_date", "price", "coin_id"),
            DAY_KEY,
        )
    lake["landing"].truncate()
    return lake["warehouse"].read()


def load_to_silver(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Run the load keyed on coin and date, then rebuild silver from the warehouse; return silver.

    Every stage is idempotent, so an interrupted job can be rerun.
    """
    return refresh_daily_silver(load_by_date(lake, runs, responses), lake["silver"])


def load_by_time(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Run the hourly load, deduplicating on coin and timestamp; return the tick table."""
    _merge_ticks(lake, _recover_and_land_runs("hourly_ticks", lake, runs, responses))
    lake["landing"].truncate()
    return lake["hourly_ticks"].read()


def merge_leftovers(lake: Lake) -> None:
    """Deduplicate and merge the rows landed by interrupted runs, without truncating landing.

    Rows with a null date match no stored key and would be inserted on every attempt, so they are
    quarantined instead.
    """
    lake["landing"].prepare()
    landed = lake["landing"].read()
    is_tick = expr("target <=> 'hourly_ticks'")
    if not landed.filter(is_tick).isEmpty():
        _merge_ticks(lake, landed.filter(is_tick))
    pending_prices = (
        landed.filter(~is_tick).select("price_date", "price", "coin_id").distinct()
    )
    has_date = col("price_date").isNotNull()
    quarantine = lake["undated_prices"]
    undated = pending_prices.filter(~has_date)
    quarantine.append(
        undated.subtract(quarantine.read()) if quarantine.exists() else undated
    )
    insert_missing(lake["warehouse"], pending_prices.filter(has_date), DAY_KEY)


def recover(lake: Lake) -> None:
    """Merge interrupted runs into their target tables. Safe to rerun if itself interrupted."""
    if lake["landing"].exists():
        merge_leftovers(lake)
        lake["landing"].truncate()


def merge_and_refresh(lake: Lake) -> DataFrame:
    """Merge landing, then rebuild silver from the warehouse's daily prices; return silver."""
    return refresh_daily_silver(
        merge_landing(lake["landing"], lake["warehouse"]), lake["silver"]
    )


def _recover_and_land_runs(
    target: str, lake: Lake, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Land the runs, running recovery first if landing has rows with a different or null target."""
    landing = lake["landing"]
    landing.prepare()
    if (
        landing.exists()
        and not landing.read().filter(~col("target").eqNullSafe(target)).isEmpty()
    ):
        recover(lake)
    return land_runs(lake, runs, responses, target)


def _merge_ticks(lake: Lake, landed: DataFrame) -> None:
    ticks = (
        landed.groupBy(*TICK_KEY)
        .agg(first_by("started_at", "run_id", "price IS NULL", "price").alias("first"))
        .withColumn("price_date", utc_date("epoch_ms"))
        .select("coin_id", "epoch_ms", "price_date", "first.price", "first.run_id")
    )
    with scale_shuffle_partitions(lake.spark, landed.count()):
        insert_missing(lake["hourly_ticks"], ticks, TICK_KEY, one_per_key=True)
