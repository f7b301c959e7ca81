"""Watermarking and deduplication of the streaming price feed.

Feed files must arrive in ``fetched_at`` order, and rows with the same fetch time must arrive
together. A row is on time if it was fetched within four days after its event time. No later
on-time row can therefore be older than the watermark (the maximum event time seen minus four
days), so older state can be evicted. Rows that still arrive behind the watermark are quarantined
as ``out_of_order``.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, greatest, lit, when

from pricetide import schemas
from pricetide.functions.aggregates import first_by
from pricetide.functions.times import DAY_MS
from pricetide.operators.merge import TICK_KEY
from pricetide.operators.prices import filter_valid_points
from pricetide.session import run_concurrently
from pricetide.streaming.base import RollingJob, StreamJob
from pricetide.workspace import cached

ALLOWED_LATENESS_DAYS = 4
ALLOWED_LATENESS_MS = ALLOWED_LATENESS_DAYS * DAY_MS
SEEN_KEYS_SCHEMA = "epoch_ms bigint, coin_id string"


def get_time_rejection_reason(newest_ms: int | None) -> Column:
    """Return a row's rejection reason, given the maximum event time seen so far.

    The reason is ``no_time``, ``early``, ``late`` or ``out_of_order``, or null for accepted rows.
    """
    fetched_ms_rounded_up = "unix_millis(fetched_at + INTERVAL 999 MICROSECONDS)"
    row_level_reason = expr(
        f"""CASE
        WHEN epoch_ms IS NULL THEN 'no_time'
        WHEN epoch_ms > unix_millis(fetched_at) THEN 'early'
        WHEN epoch_ms < {fetched_ms_rounded_up} - {ALLOWED_LATENESS_MS} THEN 'late' END"""
    )
    return coalesce(
        row_level_reason, when(~_is_within_watermark(newest_ms), "out_of_order")
    )


def _is_within_watermark(newest_ms: int | None) -> Column:
    return col("epoch_ms") >= lit(newest_ms).cast("bigint") - ALLOWED_LATENESS_MS


def get_watermark_date(df: DataFrame, date_column: str) -> datetime.date | None:
    """Return the earliest date that can still receive on-time rows, given the latest date seen."""
    return df.agg(date_sub(F.max(date_column), ALLOWED_LATENESS_DAYS)).first()[0]


class TickJob(StreamJob):
    """A streaming job that deduplicates on-time ticks by coin and event time across batches.

    Each key is processed in the first batch that contains it. The only state is a table of the
    keys from the last four days, rewritten by each batch. Older keys are never stored, so the
    state is no larger after a long backlog than after one hour.
    """

    def stream(self) -> DataFrame:
        return self.arrivals(schemas.PRICE_POINTS)

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined by the event-time checks, each with its ``reason``."""
        return self.read_output("set-aside", f"{schemas.PRICE_POINTS}, reason string")

    def take_new_ticks(
        self,
        batch_df: DataFrame,
        batch_id: int,
        write_ticks: Callable[[DataFrame], None],
    ) -> None:
        """Deduplicate the batch and pass its previously unseen ticks to ``write_ticks``.

        The earliest fetch is kept for each key, with ties broken by lowest price (nulls last).
        """
        spark = batch_df.sparkSession
        seen_keys_df = self.carried(spark, "seen", SEEN_KEYS_SCHEMA, batch_id)
        max_seen_ms = _get_max_epoch_ms(seen_keys_df) if batch_id else None
        flagged_df = batch_df.withColumn(
            "reason", get_time_rejection_reason(max_seen_ms)
        )
        new_ticks_df = (
            flagged_df.filter("reason IS NULL")
            .groupBy(*TICK_KEY)
            .agg(first_by("fetched_at", "price IS NULL", "price").alias("first"))
            .join(seen_keys_df, list(TICK_KEY), "left_anti")
            .select("coin_id", "epoch_ms", "first.price", "first.fetched_at")
        )
        with cached(new_ticks_df):
            keys_df = seen_keys_df.unionByName(new_ticks_df.select(*TICK_KEY))
            active_keys_df = keys_df.filter(
                _is_within_watermark(_get_max_epoch_ms(new_ticks_df, max_seen_ms))
            ).hint("rebalance")
            run_concurrently(
                spark,
                lambda: write_ticks(new_ticks_df),
                lambda: self.write_part("seen", batch_id % 2, active_keys_df),
                lambda: self.write_part(
                    "set-aside", batch_id, flagged_df.filter("reason IS NOT NULL")
                ),
            )


class RollingTickJob(TickJob, RollingJob):
    """A :class:`RollingJob` that processes only deduplicated ticks with a positive price."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_rolling_batch = super().write_batch
        self.take_new_ticks(
            filter_valid_points(batch_df),
            batch_id,
            lambda ticks_df: write_rolling_batch(ticks_df, batch_id),
        )


def _get_max_epoch_ms(df: DataFrame, lower_bound_ms: int | None = None) -> int | None:
    return df.agg(greatest(F.max("epoch_ms"), lit(lower_bound_ms))).first()[0]
