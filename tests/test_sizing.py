"""Tests for scaling shuffle partitions when a job's row count needs more than the session default."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pricetide import schemas
from pricetide.jobs import bronze, corrections, hourly
from pricetide.jobs.sizing import PARTITION_ROWS_SETTING, scale_shuffle_partitions
from pricetide.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from pricetide.sources.lake import Lake
from tests.support import assert_rows_equal, timestamp_at, day, create_df, epoch_ms_at
from tests.test_plans import get_query_plan

COINS = "abcde"
HOURS = range(24)


@pytest.fixture
def narrow(spread_out) -> SparkSession:
    """Return a session with one shuffle partition, sized for one day of prices for a single coin."""
    spread_out.conf.set(SHUFFLE_PARTITIONS, "1")
    spread_out.conf.set(PARTITION_ROWS_SETTING, str(len(HOURS)))
    return spread_out


def runs(spark, coins=COINS) -> DataFrame:
    return create_df(
        spark,
        schemas.LOAD_RUNS,
        [(1, 1, timestamp_at(24), "2024-06-02", str(list(coins)))],
    )


def make_responses(spark, coins=COINS) -> DataFrame:
    """Build synthetic responses with one day of hourly prices for each coin."""
    body = json.dumps({"prices": [[epoch_ms_at(hour), 1.0 + hour] for hour in HOURS]})
    rows = [
        (ord(coin), 1, 1, coin, 0, 0, timestamp_at(24), 200, body) for coin in coins
    ]
    return create_df(spark, schemas.PRICE_RESPONSES, rows)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of each DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def get_shuffle_partition_counts(plans: list[str], *keys: str) -> set[int]:
    """Return the partition counts of shuffles on exactly these keys, in any order."""
    keys_pattern = rf"(?:{'|'.join(keys)})#\w+, " * len(keys)
    return set(
        map(
            int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", "".join(plans))
        )
    )


def test_shuffle_partitions_are_never_reduced_and_are_restored_on_failure(narrow):
    narrow.conf.set(SHUFFLE_PARTITIONS, "3")
    with scale_shuffle_partitions(narrow, 0):
        assert get_shuffle_partitions(narrow) == 3
    with pytest.raises(OSError), scale_shuffle_partitions(narrow, 3 * len(HOURS) + 1):
        assert get_shuffle_partitions(narrow) == 4
        raise OSError
    assert get_shuffle_partitions(narrow) == 3


def test_silver_load_scales_partitions_by_price_count_at_every_stage(narrow):
    with written_plans() as plans:
        silver_df = hourly.load_to_silver(
            Lake.scratch(narrow), runs(narrow), make_responses(narrow)
        )
    assert_rows_equal(silver_df, [(day(1), 1.0, coin, 1.0, 1.0) for coin in COINS])
    for keys in (["run_id", "coin_id"], ["coin_id", "price_date"], ["coin_id"]):
        assert get_shuffle_partition_counts(plans, *keys) == {len(COINS)}


def test_tick_merge_scales_partitions_by_landing_size_on_first_load_and_rerun(narrow):
    lake = Lake.scratch(narrow)
    expected = [
        (coin, epoch_ms_at(hour), day(1), 1.0 + hour, 1)
        for coin in COINS
        for hour in HOURS
    ]
    for _ in range(2):
        with written_plans() as plans:
            assert_rows_equal(
                hourly.load_by_time(lake, runs(narrow), make_responses(narrow)),
                expected,
            )
        assert get_shuffle_partition_counts(plans, "epoch_ms", "coin_id") == {
            len(COINS)
        }


def test_landing_scales_partitions_by_price_count_not_response_count(narrow):
    narrow.conf.set(PARTITION_ROWS_SETTING, "8")
    with written_plans() as plans:
        landing_df = hourly.land_runs(
            Lake.scratch(narrow), runs(narrow, "a"), make_responses(narrow, "a")
        )
    assert_rows_equal(
        landing_df.select("epoch_ms"), [(epoch_ms_at(hour),) for hour in HOURS]
    )
    assert get_shuffle_partition_counts(plans, "run_id", "coin_id") == {3}


def test_landing_clusters_overlapping_responses_by_coin_within_partition(narrow):
    def add_duplicate_run(df: DataFrame) -> DataFrame:
        return df.union(df.withColumn("run_id", df.run_id + 1))

    narrow.conf.unset(PARTITION_ROWS_SETTING)
    landing_df = hourly.land_runs(
        Lake.scratch(narrow),
        add_duplicate_run(runs(narrow)),
        add_duplicate_run(make_responses(narrow)),
    )
    contiguous_groups = groupby(row.coin_id for row in landing_df.collect())
    assert [(coin, len(list(rows))) for coin, rows in contiguous_groups] == [
        (coin, 48) for coin in COINS
    ]


def test_single_coin_corrections_scale_partitions_by_rows_on_affected_dates(narrow):
    lake = Lake.scratch(narrow)
    points = [(c, epoch_ms_at(h), 99.0, timestamp_at(0)) for c in COINS for h in HOURS]
    with written_plans() as plans:
        corrections.initialize_store(
            lake, create_df(narrow, schemas.PRICE_POINTS, points)
        )
    assert get_shuffle_partition_counts(plans, "epoch_ms", "coin_id") == {len(COINS)}

    with written_plans() as plans:
        result_df = corrections.apply_corrections(lake, make_responses(narrow, "a"))
    corrected = [
        ("a", epoch_ms_at(hour), 1.0 + hour, timestamp_at(24), "corrected")
        for hour in HOURS
    ]
    assert_rows_equal(
        result_df, corrected + [(*point, "same") for point in points if point[0] != "a"]
    )
    join_plans = [plan for plan in plans if "Join" in plan]
    assert get_shuffle_partition_counts(join_plans, "epoch_ms", "coin_id") == {
        len(COINS) + 1
    }


def test_silver_refresh_after_small_backfill_scales_partitions_by_bronze_size(narrow):
    bronze_rows = [(day(n), 1.0, coin) for coin in COINS for n in range(2, 25)]
    lake = Lake.scratch(narrow).fill(
        bronze=create_df(narrow, schemas.DATED_PRICES, bronze_rows)
    )
    request_df = create_df(
        narrow,
        schemas.BACKFILL_REQUESTS,
        [(1, "a", "2024-6-1", "2024-6-2", timestamp_at(24))],
    )
    with written_plans() as plans:
        silver_df = bronze.backfill_and_refresh(
            lake, request_df, make_responses(narrow, "a")
        )
    assert_rows_equal(
        silver_df, [(*row, 1.0, 1.0) for row in [(day(1), 1.0, "a"), *bronze_rows]]
    )
    assert get_shuffle_partition_counts(plans, "coin_id") == {len(COINS)}
