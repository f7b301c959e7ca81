"""Queries that replay stored datasets through the streaming jobs, with a mid-stream restart."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources.datasets import Datasets
from pricetide.sources.lake import Lake
from pricetide.streaming.alerts import CrossoverAlerts, FeedOutages
from pricetide.streaming.base import StreamJob
from pricetide.streaming.loading import (
    LatestPrice,
    ResponseIngest,
    TickDeduplication,
    WarehouseMerge,
)
from pricetide.streaming.replay import ReplaySource, replay
from pricetide.streaming.summaries import DailyCandles, SlidingAverage
from pricetide.streaming.unanswered import RESPONSE_TIMEOUT, UnansweredRequests
from pricetide.workspace import make_temp_path, working_folder


def _folders(spark: SparkSession) -> tuple[str, str]:
    return working_folder(spark, "inbox"), make_temp_path(spark, "stream")


def _run_replay(
    job: StreamJob, data_dir: str, dataset: str = "price_points"
) -> DataFrame:
    replay(
        job,
        ReplaySource(
            Datasets(job.spark, data_dir).read(dataset), "fetched_at", job.inbox
        ),
    )
    return job.result()


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices parsed from the response stream.

    Each file is parsed once, regardless of arrival order, and malformed bodies are quarantined.
    """
    return _run_replay(
        ResponseIngest(spark, *_folders(spark)), data_dir, "price_responses"
    )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with duplicates from overlapping fetches removed.

    The first price seen for a coin and event time is kept. Rows that fail the event-time checks
    are quarantined, which allows old keys to be evicted from state.
    """
    return _run_replay(TickDeduplication(spark, *_folders(spark)), data_dir)


def stream_warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the warehouse with missing daily prices inserted from the feed.

    Each new coin and date gets the first price that arrives for it, however late. Existing rows
    are never updated.
    """
    lake = Lake.scratch(spark).fill(warehouse=Datasets(spark, data_dir).warehouse)
    return _run_replay(
        WarehouseMerge(spark, *_folders(spark), lake["warehouse"]), data_dir
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each coin.

    A correction to the latest price overwrites it; a late row with an earlier event time does not.
    """
    table = Lake.scratch(spark)["current_prices"]
    return _run_replay(LatestPrice(spark, *_folders(spark), table), data_dir)


def stream_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily candles aggregated incrementally from the feed.

    Repeated fetches are deduplicated, and a day is finalized only once the watermark passes it.
    """
    return _run_replay(DailyCandles(spark, *_folders(spark)), data_dir)


def stream_sliding_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-day sliding averages aggregated incrementally from the feed.

    Windows slide by one day, so each tick belongs to five of them.
    """
    return _run_replay(SlidingAverage(spark, *_folders(spark)), data_dir)


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BUY and SELL alerts that are still valid at the end of the feed.

    An alert is emitted as soon as a day's first price causes a moving-average crossover, and
    retracted if a late row invalidates it.
    """
    return _run_replay(CrossoverAlerts(spark, *_folders(spark)), data_dir)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps longer than three hours in each coin's price feed.

    An ongoing gap is measured up to the maximum event time across all coins. Late rows can
    shorten or remove a gap.
    """
    return _run_replay(FeedOutages(spark, *_folders(spark)), data_dir)


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested coins with no valid response within an hour of their run's start.

    ``attempt_count`` distinguishes failed calls from calls that were never made.
    """
    datasets = Datasets(spark, data_dir)
    job = UnansweredRequests(spark, *_folders(spark), working_folder(spark, "inbox"))

    def advance_watermark(last_arrival: datetime.datetime) -> None:
        job.declare_complete(last_arrival + 2 * RESPONSE_TIMEOUT)

    replay(
        job,
        ReplaySource(datasets.runs, "started_at", job.inbox),
        ReplaySource(datasets.responses, "fetched_at", job.responses_inbox),
        at_end=advance_watermark,
    )
    return job.result()
