"""Tests for streaming jobs with varying micro-batch boundaries, crashes and late data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricetide import schemas
from pricetide.sources import sql as source_sql
from pricetide.sources.datasets import Datasets
from pricetide.sources.lake import Lake
from pricetide.streaming import sql
from pricetide.streaming.alerts import CrossoverAlerts, FeedOutages
from pricetide.streaming.feed import SEEN_KEYS_SCHEMA
from pricetide.streaming.loading import (
    LatestPrice,
    ResponseIngest,
    TickDeduplication,
    WarehouseMerge,
)
from pricetide.streaming.replay import ReplaySource, replay
from pricetide.streaming.summaries import DailyCandles, SlidingAverage
from pricetide.streaming.unanswered import UnansweredRequests
from tests.awkward_data import write_awkward_datasets
from tests.support import (
    HOUR_MS,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    day,
    create_df,
    epoch_ms_at,
)

REFERENCE_SQL_BY_JOB = {
    CrossoverAlerts: sql.CROSSOVER_ALERTS,
    DailyCandles: sql.DAILY_CANDLES,
    SlidingAverage: sql.SLIDING_AVERAGES,
    FeedOutages: sql.FEED_OUTAGES,
    TickDeduplication: sql.FIRST_SEEN_TICKS,
    WarehouseMerge: sql.MERGED_WAREHOUSE,
    LatestPrice: sql.LATEST_PRICES,
    ResponseIngest: source_sql.DECODED_PRICES,
    UnansweredRequests: sql.UNANSWERED_REQUESTS,
}


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def crash_once_after_writing(job, batch_to_repeat: int) -> list[int]:
    """Patch the job to crash once between writing and committing a batch, then restart."""
    written_batch_ids = []
    original_write_batch = job.write_batch
    original_catch_up = job.catch_up

    def write_then_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        if batch_id == batch_to_repeat and written_batch_ids.count(batch_id) == 1:
            raise RuntimeError("made-up crash")

    def catch_up_with_restart():
        try:
            original_catch_up()
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
            original_catch_up()

    job.write_batch, job.catch_up = write_then_crash, catch_up_with_restart
    return written_batch_ids


@pytest.fixture(scope="module")
def crashed_runs(spark, tmp_path_factory):
    datasets = Datasets(
        spark, write_awkward_datasets(tmp_path_factory.mktemp("awkward"), seed=11)
    )

    def run_unanswered_requests(root):
        job = UnansweredRequests(
            spark, f"{root}/runs", f"{root}/home", f"{root}/responses"
        )
        written_batch_ids = crash_once_after_writing(job, batch_to_repeat=1)
        replay(
            job,
            ReplaySource(datasets.runs, "started_at", job.inbox),
            ReplaySource(datasets.responses, "fetched_at", job.responses_inbox),
            deliveries=5,
            at_end=lambda last_arrival: job.declare_complete(
                last_arrival + timedelta(hours=2)
            ),
        )
        assert written_batch_ids[:3] == [0, 1, 1]
        return job.result()

    def run_job(job_type):
        lake, tables = Lake.scratch(spark), []
        if job_type is UnansweredRequests:
            return run_unanswered_requests(lake.root)
        if job_type is WarehouseMerge:
            tables = [lake.fill(warehouse=datasets.warehouse)["warehouse"]]
        elif job_type is LatestPrice:
            tables = [lake["current_prices"]]
        job = job_type(spark, f"{lake.root}/inbox", f"{lake.root}/home", *tables)
        written_batch_ids = crash_once_after_writing(job, batch_to_repeat=1)
        source_df = (
            datasets.responses if job_type is ResponseIngest else datasets.points
        )
        replay(job, ReplaySource(source_df, "fetched_at", job.inbox), deliveries=5)
        # Responses arrive in bursts, so two of their five replay deliveries are empty.
        assert written_batch_ids == (
            [0, 1, 1, 2] if job_type is ResponseIngest else [0, 1, 1, 2, 3, 4]
        )
        return job.result()

    with ThreadPoolExecutor(4) as pool:
        yield datasets.folder, {
            job_type: pool.submit(run_job, job_type)
            for job_type in REFERENCE_SQL_BY_JOB
        }


@pytest.mark.parametrize("job_type", REFERENCE_SQL_BY_JOB)
def test_result_is_unaffected_by_batch_count_and_retry(crashed_runs, job_type):
    data_dir, futures = crashed_runs
    assert_matches_sql(
        futures[job_type].result(), REFERENCE_SQL_BY_JOB[job_type], data_dir
    )


def process_rows(job, rows, schema: str = schemas.PRICE_POINTS):
    create_df(job.spark, schema, rows).write.mode("append").parquet(job.inbox)
    job.catch_up()


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "inbox"), str(tmp_path / "home")


def test_deduplication_quarantines_invalid_times_and_evicts_expired_keys(
    spark, folders
):
    invalid_rows = [
        ("a", None, 1.0, timestamp_at(1)),
        ("a", epoch_ms_at(9999), 1.0, timestamp_at(1)),
        ("a", epoch_ms_at(-96), 1.0, timestamp_at(1)),
    ]
    process_rows(
        TickDeduplication(spark, *folders),
        [("a", epoch_ms_at(0), 5.0, timestamp_at(1)), *invalid_rows],
    )
    job = TickDeduplication(spark, *folders)
    process_rows(
        job,
        [
            ("a", epoch_ms_at(0), 4.0, timestamp_at(96)),
            ("a", epoch_ms_at(200), 6.0, timestamp_at(200)),
        ],
    )
    process_rows(job, [("a", epoch_ms_at(200), 3.0, timestamp_at(201))])

    assert_rows_equal(job.result().select("price"), [(5.0,), (6.0,)])
    assert_rows_equal(
        job.set_aside().select("reason"), [("no_time",), ("early",), ("late",)]
    )
    assert_rows_equal(
        job.carried(spark, "seen", SEEN_KEYS_SCHEMA, batch_id=3),
        [(epoch_ms_at(200), "a")],
    )


@pytest.mark.parametrize("backlog_hours", [500, 1000])
def test_state_size_does_not_grow_with_backlog(spark, folders, backlog_hours):
    job = DailyCandles(spark, *folders)
    process_rows(
        job,
        [
            ("a", epoch_ms_at(hour), 1.0, timestamp_at(hour))
            for hour in range(backlog_hours)
        ],
    )
    assert job.result().groupBy().sum("tick_count").first()[0] == backlog_hours
    assert job.read_output("seen", SEEN_KEYS_SCHEMA).count() == 97
    assert not Path(job.home, "checkpoint", "state").exists()


@pytest.mark.parametrize(
    ("job_type", "every"),
    [
        (TickDeduplication, None),
        (SlidingAverage, "1 second"),
        (CrossoverAlerts, "1 second"),
    ],
)
def test_quarantines_rows_from_files_too_far_out_of_order(
    spark, folders, job_type, every
):
    job = job_type(spark, *folders)
    out_of_order_row = ("a", epoch_ms_at(404) - 1, 1.0, timestamp_at(404))
    process_rows(job, [("a", epoch_ms_at(500), 1.0, timestamp_at(500))])
    boundary_row = ("a", epoch_ms_at(404), 1.0, timestamp_at(404))
    create_df(
        spark, schemas.PRICE_POINTS, [out_of_order_row, boundary_row]
    ).write.parquet(f"{job.inbox}/old")
    query = job.start(every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.set_aside(), [(*out_of_order_row, "out_of_order")])


def test_running_stream_processes_new_files(spark, folders):
    job = DailyCandles(spark, *folders)
    process_rows(job, [("a", epoch_ms_at(0), 2.0, timestamp_at(0))])
    query = job.start(every="100 milliseconds")
    try:
        new_points_df = create_df(
            spark, schemas.PRICE_POINTS, [("a", epoch_ms_at(1), 3.0, timestamp_at(1))]
        )
        new_points_df.coalesce(1).write.parquet(job.inbox, "append")
        query.processAllAvailable()
        assert_rows_equal(job.result(), [("a", day(1), 2.0, 3.0, 2.0, 3.0, 2)])
    finally:
        query.stop()


def test_quarantines_invalid_response_bodies(spark, folders):
    job = ResponseIngest(spark, *folders)
    assert job.result().isEmpty()
    process_rows(
        job,
        [(1, 1, None, "a", 0, 0, timestamp_at(0), 200, "{}")],
        schemas.PRICE_RESPONSES,
    )
    assert_rows_equal(job.quarantine().select("body", "reason"), [("{}", "no_prices")])


def test_finalized_candles_are_evicted_from_state(spark, folders):
    job = DailyCandles(spark, *folders)
    process_rows(
        job, [("a", epoch_ms_at(24 * n), 1.0, timestamp_at(24 * n)) for n in range(10)]
    )
    assert job.result().count() == 10
    state_df = job.read_output("carry", job.carry_schema)
    assert_rows_equal(state_df.select("price_date"), [(day(n),) for n in range(6, 11)])


def test_late_row_retracts_alert(spark, folders):
    job = CrossoverAlerts(spark, *folders)
    prices = [100.0] * 30 + [90.0] * 25 + [300.0]
    process_rows(
        job,
        [
            ("a", epoch_ms_at(24 * n + 5), price, timestamp_at(24 * n + 5))
            for n, price in enumerate(prices)
        ],
    )
    assert_rows_equal(job.result().select("price_date", "signal"), [(day(56), "BUY")])
    process_rows(job, [("a", epoch_ms_at(24 * 55), 90.0, timestamp_at(24 * 57))])
    assert job.result().isEmpty()


def test_trend_direction_persists_when_tied_averages_outlast_state_retention(
    spark, folders
):
    job = CrossoverAlerts(spark, *folders)
    prices = [100.0] * 10 + [90.0] * 70
    process_rows(
        job,
        [
            ("a", epoch_ms_at(24 * n), price, timestamp_at(24 * n))
            for n, price in enumerate(prices)
        ],
    )
    assert job.read_output("carry", job.carry_schema).count() == 25
    process_rows(job, [("a", epoch_ms_at(24 * 200), 95.0, timestamp_at(24 * 200))])
    assert_rows_equal(job.result().select("price_date", "signal"), [(day(201), "BUY")])


def test_late_rows_shorten_and_remove_outages(spark, folders):
    job = FeedOutages(spark, *folders)
    process_rows(
        job,
        [
            ("a", epoch_ms_at(0), 1.0, timestamp_at(0)),
            ("b", epoch_ms_at(0), 1.0, timestamp_at(0)),
            ("a", epoch_ms_at(6), 1.0, timestamp_at(6)),
        ],
    )
    assert_rows_equal(
        job.result(),
        [
            ("a", epoch_ms_at(0), epoch_ms_at(6), 6 * HOUR_MS),
            ("b", epoch_ms_at(0), None, 6 * HOUR_MS),
        ],
    )
    process_rows(
        job,
        [
            ("a", epoch_ms_at(3), 1.0, timestamp_at(7)),
            ("b", epoch_ms_at(2), 1.0, timestamp_at(7)),
        ],
    )
    assert_rows_equal(job.result(), [("b", epoch_ms_at(2), None, 4 * HOUR_MS)])


def test_unanswered_request_is_reported_once_after_one_hour_timeout(
    spark, folders, tmp_path
):
    job = UnansweredRequests(spark, *folders, str(tmp_path / "responses"))

    def write_response(coin: str, hour: float, body: str) -> None:
        row = (0, 1, None, coin, 0, 0, timestamp_at(hour), 200, body)
        create_df(spark, schemas.PRICE_RESPONSES, [row]).write.parquet(
            job.responses_inbox, "append"
        )

    write_response("b", 0.1, "{}")
    process_rows(
        job,
        [(1, 1, timestamp_at(0), "2024-06-01", "['a', 'b', 'c']")],
        schemas.LOAD_RUNS,
    )
    assert job.result().isEmpty()

    write_response("a", 1, '{"prices":[]}')
    write_response("c", 1.001, '{"prices":[]}')
    for hour in (1.01, 5):
        job.declare_complete(timestamp_at(hour))
        job.catch_up()
        assert_rows_equal(
            job.result(), [(1, "b", timestamp_at(0), 1), (1, "c", timestamp_at(0), 0)]
        )


def test_responses_are_buffered_until_their_run_arrives(spark, folders, tmp_path):
    job = UnansweredRequests(spark, *folders, str(tmp_path / "responses"))
    responses = [
        (n, n, None, "a", 0, 0, timestamp_at(10 * n), 200, '{"prices":[]}')
        for n in (1, 2, 3)
    ]
    create_df(spark, schemas.PRICE_RESPONSES, responses).write.parquet(
        job.responses_inbox
    )
    for run_id in (1, 2):
        process_rows(
            job,
            [(run_id, 1, timestamp_at(10 * run_id), "2024-06-01", "['a', 'b']")],
            schemas.LOAD_RUNS,
        )
    assert_rows_equal(
        job.result(), [(1, "b", timestamp_at(10), 0), (2, "b", timestamp_at(20), 0)]
    )
