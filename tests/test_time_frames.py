"""Tests for time-window averages: shuffle volume and correctness with and without key skew."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pricetide.analytics.intraday import compute_time_window_averages
from pricetide.analytics.queries import tick_time_moving_avg
from pricetide.operators.series import MIN_SPLIT_ROWS_SETTING, partition_by_coin
from pricetide.schemas import PRICE_POINTS
from pricetide.session import SHUFFLE_PARTITIONS
from tests.support import (
    DAY_MS,
    assert_rows_equal,
    timestamp_at,
    create_df,
    epoch_ms_at,
    write_datasets,
)
from tests.test_reads import work_done


def brute_force_window_stats(ticks: list[tuple]) -> list[tuple]:
    def compute_stats(coin: str | None, end_ms: int, days: int) -> tuple[float, int]:
        prices = [
            p
            for c, tick_ms, p in ticks
            if c == coin and end_ms - days * DAY_MS < tick_ms <= end_ms
        ]
        return statistics.fmean(prices), len(prices)

    return [
        (*tick, *compute_stats(*tick[:2], 5), *compute_stats(*tick[:2], 20))
        for tick in ticks
    ]


def test_unskewed_data_is_shuffled_once(spark, tmp_path):
    ticks = [
        (coin, epoch_ms_at(hour), 1.0 + hour)
        for coin in "abc"
        for hour in range(0, 1200, 6)
    ]
    data_dir = write_datasets(
        tmp_path, price_points=[(*tick, timestamp_at(1200)) for tick in ticks]
    )
    with work_done(spark) as metrics:
        assert_rows_equal(
            tick_time_moving_avg(spark, data_dir), brute_force_window_stats(ticks)
        )
    assert metrics["rows_shuffled"] < 1.1 * len(ticks)


@pytest.mark.parametrize("min_split_rows", [0, 1_000])
@pytest.mark.parametrize("busiest", ["a", None])
def test_handles_null_coins_duplicates_gaps_and_invalid_rows(
    spread_out, busiest, min_split_rows
):
    spread_out.conf.set(SHUFFLE_PARTITIONS, "1")
    spread_out.conf.set(MIN_SPLIT_ROWS_SETTING, str(min_split_rows))
    rng = random.Random(3)
    # Timestamps straddle the Unix epoch and fall on and next to each other's window boundaries.
    times = [day * DAY_MS + offset for day in range(-30, 30) for offset in (-1, 0, 1)]
    ticks = [
        (coin, time, rng.uniform(1, 9))
        for coin in ("a", "b", "", None)
        for time in rng.sample(times, 150 if coin == busiest else 15)
    ]
    points = [(*tick, timestamp_at(1)) for tick in ticks * 2]
    points += [(coin, time, price + 1, timestamp_at(1)) for coin, time, price in ticks]
    points += [(coin, time, 0.5, timestamp_at(2)) for coin, time, _ in ticks]
    points += [
        ("a", None, 1.0, timestamp_at(0)),
        ("a", 0, None, timestamp_at(0)),
        ("b", 0, -1.0, timestamp_at(0)),
    ]
    assert_rows_equal(
        compute_time_window_averages(create_df(spread_out, PRICE_POINTS, points)),
        brute_force_window_stats(ticks),
    )


def test_returns_no_averages_without_valid_rows(spark):
    assert_rows_equal(
        compute_time_window_averages(
            create_df(spark, PRICE_POINTS, [("a", None, 1.0, timestamp_at(0))])
        ),
        [],
    )


def test_hot_key_is_split_across_partitions(spread_out):
    points = [
        ("hot", epoch_ms_at(hour), 1.0, timestamp_at(hour)) for hour in range(1200)
    ] + [("a", 0, 1.0, timestamp_at(0))]
    averages_df = compute_time_window_averages(
        create_df(spread_out, PRICE_POINTS, points)
    )
    counts_by_partition = (
        averages_df.groupBy(spark_partition_id()).agg(F.count("avg_20_days")).collect()
    )
    counts = [count for _, count in counts_by_partition]
    assert sum(counts) == len(points) and max(counts) < len(points) / 3


def test_partition_count_scales_with_input_size(spread_out, monkeypatch):
    monkeypatch.setattr("pricetide.operators.series._MOST_TASK_ROWS", 10)
    spread_out.conf.set(SHUFFLE_PARTITIONS, "1")
    for num_coins in (60, 120):
        points_df = create_df(
            spread_out,
            PRICE_POINTS,
            [(str(n), 0, 1.0, timestamp_at(0)) for n in range(num_coins)],
        )
        feed = partition_by_coin(points_df)
        assert (
            feed.hot_coins is None
            and feed.whole_coins.rdd.getNumPartitions() == num_coins // 10
        )
