"""Tests for loading a single-partition response backlog, such as one highly compressed file."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from pricetide import schemas
from pricetide.jobs import bronze, corrections, hourly, intake
from pricetide.sources.lake import Lake
from pricetide.streaming.loading import ResponseIngest
from tests.support import assert_rows_equal, timestamp_at, day, create_df, epoch_ms_at
from tests.test_plans import get_query_plan

RESPONSE_COUNT = 400
HOURS = range(48)
DATED_PRICES = [(day(1 + hour // 24), 1.0 + hour, "a") for hour in HOURS]


def make_response_backlog(spark) -> DataFrame:
    """Build a synthetic backlog: one truncated body, then many responses to the same request."""
    body = json.dumps({"prices": [[epoch_ms_at(hour), 1.0 + hour] for hour in HOURS]})
    bodies = [body[:30], *[body] * RESPONSE_COUNT]
    rows = [
        (response_id, 1, 1, "a", 0, 0, timestamp_at(48), 200, text)
        for response_id, text in enumerate(bodies)
    ]
    return create_df(spark, schemas.PRICE_RESPONSES, rows).coalesce(1)


@pytest.fixture
def runs(spark) -> DataFrame:
    return create_df(
        spark, schemas.LOAD_RUNS, [(1, 1, timestamp_at(48), "2024-06-03", "['a']")]
    )


@contextmanager
def no_cached_pairs() -> Iterator[None]:
    """Fail if a write in the block reads cached parsed bodies; cached partitions cannot be split."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield
    assert any("pairs#" in plan for plan in plans)
    assert not any(
        re.search(r"InMemoryRelation \[[^\]]*pairs#", plan) for plan in plans
    )


def test_staged_responses_are_split_across_partitions_and_cleaned_up(spark):
    session = spark.newSession()
    session.conf.set("parquet.block.size", "1024")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    with intake.good_responses(
        Lake.scratch(session), make_response_backlog(session)
    ) as valid_df:
        partition_sizes = [
            count
            for _, count in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
        staged_files = valid_df.inputFiles()
        assert (
            sum(partition_sizes) == RESPONSE_COUNT
            and max(partition_sizes) < RESPONSE_COUNT / 2
        )
        assert "from_json" not in get_query_plan(valid_df)
    assert staged_files and not any(
        Path(urlsplit(file).path).exists() for file in staged_files
    )


def test_large_responses_are_split_across_partitions_with_default_settings(spark, lake):
    pairs_expr = "transform(sequence(1, 1000), n -> array(xxhash64(id, n) div 4096, xxhash64(n, id)))"
    # Use synthetic, pseudorandom timestamps and prices so the data does not compress.
    responses = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS response_id", f"to_json(named_struct('prices', {pairs_expr})) AS body"
    )
    with intake.good_responses(lake, responses) as valid_df:
        partition_sizes = [
            count
            for _, count in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) < 1_000


def test_load_by_date_does_not_cache_backlog(spark, lake, runs):
    with no_cached_pairs():
        assert_rows_equal(
            hourly.load_by_date(lake, runs, make_response_backlog(spark)), DATED_PRICES
        )
    quarantine = lake["rejected_responses"].read()
    assert_rows_equal(quarantine.select("response_id", "reason"), [(0, "malformed")])


def test_load_to_silver_does_not_cache_backlog(spark, lake, runs):
    with no_cached_pairs():
        silver = hourly.load_to_silver(lake, runs, make_response_backlog(spark))
    assert_rows_equal(
        silver, [(day(1), 1.0, "a", 1.0, 1.0), (day(2), 25.0, "a", 13.0, 13.0)]
    )


def test_load_by_time_does_not_cache_backlog(spark, lake, runs):
    with no_cached_pairs():
        ticks = hourly.load_by_time(lake, runs, make_response_backlog(spark))
    assert_rows_equal(
        ticks,
        [
            ("a", epoch_ms_at(hour), day(1 + hour // 24), 1.0 + hour, 1)
            for hour in HOURS
        ],
    )


def test_land_runs_is_idempotent_and_does_not_cache_backlog(spark, lake, runs):
    for _ in range(2):
        with no_cached_pairs():
            landed = hourly.land_runs(lake, runs, make_response_backlog(spark))
        assert_rows_equal(landed.select("price_date", "price", "coin_id"), DATED_PRICES)


def test_apply_corrections_does_not_cache_backlog(spark, lake):
    corrections.initialize_store(
        lake,
        create_df(
            spark, schemas.PRICE_POINTS, [("a", epoch_ms_at(0), 9.0, timestamp_at(1))]
        ),
    )
    with no_cached_pairs():
        store = corrections.apply_corrections(lake, make_response_backlog(spark))
    inserted = [
        ("a", epoch_ms_at(hour), 1.0 + hour, timestamp_at(48), "inserted")
        for hour in HOURS[1:]
    ]
    assert_rows_equal(
        store, [("a", epoch_ms_at(0), 1.0, timestamp_at(48), "corrected"), *inserted]
    )


@pytest.fixture
def requests(spark) -> DataFrame:
    return create_df(
        spark,
        schemas.BACKFILL_REQUESTS,
        [(1, "a", "2024-06-01", "2024-06-03", timestamp_at(48))],
    )


def test_backfill_to_silver_does_not_cache_backlog(spark, lake, requests):
    lake.fill(bronze=create_df(spark, schemas.DATED_PRICES, [(day(1), 5.0, "a")]))
    with no_cached_pairs():
        silver = bronze.backfill_and_refresh(
            lake, requests, make_response_backlog(spark)
        )
    assert_rows_equal(
        silver, [(day(1), 5.0, "a", 5.0, 5.0), (day(2), 25.0, "a", 15.0, 15.0)]
    )


def test_append_backfill_does_not_cache_backlog(spark, lake, requests):
    with no_cached_pairs():
        assert_rows_equal(
            bronze.append_backfill(lake, requests, make_response_backlog(spark)),
            DATED_PRICES,
        )


def test_response_stream_does_not_cache_backlog(spark, tmp_path):
    job = ResponseIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    make_response_backlog(spark).write.parquet(job.inbox)
    with no_cached_pairs():
        job.catch_up()
    assert_rows_equal(
        job.result().select("price_date", "price", "coin_id"),
        DATED_PRICES * RESPONSE_COUNT,
    )
    assert_rows_equal(
        job.quarantine().select("response_id", "reason"), [(0, "malformed")]
    )
