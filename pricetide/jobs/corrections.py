"""Maintain a tick table in which the most recently fetched price replaces the existing one."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from pricetide.functions.aggregates import first_by
from pricetide.jobs.intake import good_responses
from pricetide.jobs.sizing import scale_shuffle_partitions
from pricetide.operators.merge import TICK_KEY, upsert
from pricetide.operators.prices import filter_valid_points
from pricetide.sources.lake import Lake
from pricetide.sources.responses import explode_price_pairs
from pricetide.workspace import ScratchSpace


def get_latest_versions(points: DataFrame) -> DataFrame:
    """Return the last fetched row per coin and timestamp, breaking ties by lowest price."""
    return (
        filter_valid_points(points)
        .groupBy(*TICK_KEY)
        .agg(
            first_by("-unix_micros(fetched_at)", "price", "fetched_at").alias("latest")
        )
        .select("coin_id", "epoch_ms", "latest.price", "latest.fetched_at")
    )


def initialize_store(lake: Lake, points: DataFrame) -> int:
    """Overwrite the tick table with the latest version of every price in the feed.

    Returns the feed's row count, which is an upper bound on the table's row count.
    """
    initial_ticks = get_latest_versions(points).withColumn("change_type", lit("same"))
    feed_row_count = points.count()
    with scale_shuffle_partitions(lake.spark, feed_row_count):
        lake["corrected_ticks"].overwrite(initial_ticks)
    return feed_row_count


def apply_corrections(
    lake: Lake, responses: DataFrame, target_row_count: int | None = None
) -> DataFrame:
    """Upsert the responses' prices into the tick table and return it.

    An existing row is replaced only by one fetched strictly later, so the operation is
    idempotent. ``change_type`` records the last change to a row's price. Only the days with
    updated rows are rewritten, and new rows are appended.

    ``target_row_count`` is an upper bound on the table's row count, used only to size shuffles.
    If omitted, the existing rows for the days covered by the responses are counted.
    """
    target = lake["corrected_ticks"]
    observation = Observation()
    with ScratchSpace(lake.spark) as scratch:
        with good_responses(lake, responses) as valid_responses:
            incoming = get_latest_versions(
                explode_price_pairs(valid_responses)
            ).observe(observation, expr("count(*) AS rows"))
            incoming = scratch.materialize(incoming, "offers")
        inserts = incoming.withColumn("change_type", lit("inserted"))
        if target.exists():
            if target_row_count is None:
                target_row_count = target.read_around(incoming, None).count()
            with scale_shuffle_partitions(
                lake.spark, target_row_count + observation.get["rows"]
            ):
                changes = _filter_accepted_changes(
                    incoming, target.read_around(incoming, "epoch_ms")
                )
                inserts, updates = scratch.materialize_split(
                    changes, "is_new", "tick-changes"
                )
                upsert(target, updates, TICK_KEY)
        target.append(inserts)
    return target.read()


def _filter_accepted_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    existing = existing.withColumnsRenamed(
        {"price": "stored_price", "fetched_at": "stored_at"}
    )
    return (
        incoming.join(existing, list(TICK_KEY), "left")
        .filter("stored_at IS NULL OR fetched_at > stored_at")
        .selectExpr(
            *incoming.columns,
            """CASE
                WHEN stored_at IS NULL THEN 'inserted'
                WHEN price <> stored_price THEN 'corrected'
                ELSE change_type END AS change_type""",
            "stored_at IS NULL AS is_new",
        )
    )
