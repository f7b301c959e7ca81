"""Check how many rows jobs read from files and that read optimizations preserve results."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from pricetide.jobs.queries import price_correction_upsert
from pricetide.jobs.sizing import PARTITION_ROWS_SETTING
from pricetide.session import SHUFFLE_PARTITIONS
from pricetide.streaming.alerts import CrossoverAlerts
from pricetide.streaming.feed import SEEN_KEYS_SCHEMA
from pricetide.streaming.loading import TickDeduplication
from pricetide.workspace import ScratchSpace
from tests.support import assert_rows_equal, timestamp_at, epoch_ms_at, write_datasets
from tests.test_sizing import get_shuffle_partition_counts, written_plans
from tests.test_streaming import process_rows


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Sum the metrics of the Spark stages that run inside the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            sort_memory=stage.peakExecutionMemory(),
        )


def make_response(
    response_id: int, coin: str | None, pairs: list, hour: float
) -> tuple:
    """Build a synthetic price service response row."""
    return (
        response_id,
        1,
        None,
        coin,
        0,
        0,
        timestamp_at(hour),
        200,
        json.dumps({"prices": pairs}),
    )


def test_correction_upsert_sizes_partitions_without_rereading_output(
    spread_out, tmp_path
):
    stored, incoming = range(500), range(499, 999)
    data_dir = write_datasets(
        tmp_path,
        price_points=[("a", epoch_ms_at(0) + n, 1.0, timestamp_at(1)) for n in stored],
        price_responses=[
            make_response(1, "a", [[epoch_ms_at(0) + n, 2.0] for n in incoming], hour=2)
        ],
    )
    spread_out.conf.set(SHUFFLE_PARTITIONS, "1")
    spread_out.conf.set(PARTITION_ROWS_SETTING, "250")
    with work_done(spread_out) as metrics, written_plans() as plans:
        result_df = price_correction_upsert(spread_out, data_dir)

    change_counts_df = result_df.groupBy("change_type").count()
    assert_rows_equal(
        change_counts_df, [("same", 499), ("corrected", 1), ("inserted", 499)]
    )
    # Stored prices are read five times: to count, write, compare, stage and swap in. Incoming prices
    # are read three times: to find the affected dates, compare and append.
    assert metrics["rows_read"] < 5 * len(stored) + 3 * len(incoming) + 20
    assert get_shuffle_partition_counts(
        [plan for plan in plans if "Join" in plan], "epoch_ms", "coin_id"
    ) == {4}


def test_correction_upsert_handles_duplicates_and_nulls(spark, tmp_path):
    points = [(coin, epoch_ms_at(0), 1.0, timestamp_at(1)) for coin in ("a", "a", None)]
    points += [
        ("a", None, 1.0, timestamp_at(1)),
        ("a", epoch_ms_at(1), None, timestamp_at(9)),
    ]
    pairs = [
        [epoch_ms_at(0), 3.0],
        [epoch_ms_at(0), 2.0],
        [epoch_ms_at(1), 4.0],
        [epoch_ms_at(2), None],
    ]
    responses = [make_response(1, "a", pairs, hour=2)] * 2 + [
        make_response(2, None, pairs[:1], hour=2)
    ]
    data_dir = write_datasets(tmp_path, price_points=points, price_responses=responses)
    assert_rows_equal(
        price_correction_upsert(spark, data_dir),
        [
            ("a", epoch_ms_at(0), 2.0, timestamp_at(2), "corrected"),
            ("a", epoch_ms_at(1), 4.0, timestamp_at(2), "inserted"),
            (None, epoch_ms_at(0), 1.0, timestamp_at(1), "same"),
            (None, epoch_ms_at(0), 3.0, timestamp_at(2), "inserted"),
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_materialize_split_avoids_sort_and_reads_each_split_separately(spark, count):
    df = spark.range(count, numPartitions=1).selectExpr("id % 3 = 0 AS is_third", "id")
    with ScratchSpace(spark) as scratch:
        with work_done(spark) as write_metrics:
            matched_df, unmatched_df = scratch.materialize_split(df, "is_third", "test")
        with work_done(spark) as read_metrics:
            assert_rows_equal(matched_df, [(n,) for n in range(0, count, 3)])
            assert_rows_equal(unmatched_df, [(n,) for n in range(count) if n % 3])
    assert (
        write_metrics["rows_shuffled"],
        write_metrics["sort_memory"],
        read_metrics["rows_read"],
    ) == (0, 0, count)


def test_seen_keys_are_scanned_once_for_max_event_time(spark, tmp_path):
    job = CrossoverAlerts(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    seen_rows = [("a", epoch_ms_at(0) + n, 1.0, timestamp_at(1)) for n in range(2_000)]
    process_rows(job, seen_rows)
    with work_done(spark) as metrics:
        process_rows(job, [("a", epoch_ms_at(2), 1.0, timestamp_at(2))])
    # The seen keys are read twice more: to deduplicate the batch and to rewrite the state.
    assert metrics["rows_read"] < 3.1 * len(seen_rows)


def test_rejected_rows_are_quarantined_unchanged_including_duplicates(spark, tmp_path):
    job = TickDeduplication(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    coins = ["a", None, ""]
    on_time = [(coin, epoch_ms_at(0), 1.0, timestamp_at(1)) for coin in coins] + [
        ("b", epoch_ms_at(0), None, None)
    ]
    rejected = [(coin, epoch_ms_at(0), 0.5, timestamp_at(97), "late") for coin in coins]
    rejected += [
        (coin, epoch_ms_at(0), 0.5, timestamp_at(-1), "early") for coin in coins
    ]
    rejected += [(coin, None, None, timestamp_at(1), "no_time") for coin in coins]
    rejected += [("a", 2**63 - 1, float("nan"), timestamp_at(1), "early")]
    for _ in range(2):
        process_rows(job, [row[:4] for row in on_time + rejected] * 2)

    # Keys that contain a null are never deduplicated across batches.
    assert_rows_equal(
        job.result().drop("price_date"),
        [*on_time, (None, epoch_ms_at(0), 1.0, timestamp_at(1))],
    )
    assert_rows_equal(job.set_aside(), rejected * 4)


def test_batches_without_new_ticks_preserve_seen_keys(spark, tmp_path):
    job = CrossoverAlerts(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    for batch in (
        [("a", epoch_ms_at(0), 1.0, timestamp_at(0))],
        [],
        [("a", None, 1.0, timestamp_at(1))],
    ):
        process_rows(job, batch)
    assert_rows_equal(
        job.carried(spark, "seen", SEEN_KEYS_SCHEMA, batch_id=3),
        [(epoch_ms_at(0), "a")],
    )
