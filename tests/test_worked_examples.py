"""Boundary-case tests for queries, using small synthetic inputs and hand-computed results."""

import json

import pytest

from pricetide.analytics import queries as analytics
from pricetide.jobs import queries as jobs
from pricetide.plans import queries as plans
from pricetide.quality import queries as quality
from tests.support import (
    DAY_MS,
    HOUR_MS,
    assert_rows_equal,
    timestamp_at,
    day,
    epoch_ms_at,
    write_datasets,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **datasets: query(spark, write_datasets(tmp_path, **datasets))


def make_price_points(
    coin: str, prices: dict[int | None, float | None], fetched_hour: float = 999
) -> list:
    return [
        (coin, time, price, timestamp_at(fetched_hour))
        for time, price in prices.items()
    ]


def series(coin: str, *prices: float | None) -> list[tuple]:
    return [
        (day(day_number), price, coin) for day_number, price in enumerate(prices, 1)
    ]


def requests(*ranges: tuple[str, str, str]) -> list[tuple]:
    return [
        (request_id, *coin_range, timestamp_at(0))
        for request_id, coin_range in enumerate(ranges, 1)
    ]


def test_known_price_check(run):
    bronze_rows = [
        *series("a", 1005.0, 1005.5, 0.0),
        *series("a", 2000.0),
        (None, 7.0, "a"),
    ]
    expected = [
        (1, "a", day(1), 1000.0, 1005.0, "ok"),
        (2, "a", day(2), 1000.0, 1005.5, "mismatch"),
        (3, "a", day(1), 2000.0, 1005.0, "mismatch"),
        (4, "a", day(3), 1.0, None, "missing"),
        (5, "A", day(1), 1005.0, None, "missing"),
        (6, "a", None, 7.0, None, "invalid"),
        (7, "a", day(1), 0.0, 1005.0, "invalid"),
        (8, "a", day(1), float("inf"), 1005.0, "invalid"),
        (9, None, day(1), 1.0, None, "invalid"),
    ]
    checks = [row[:4] for row in expected]
    assert_rows_equal(
        run(quality.known_price_check, bronze_prices=bronze_rows, known_prices=checks),
        expected,
    )


def test_daily_sample(run):
    points = make_price_points(
        "a",
        {
            epoch_ms_at(0): 0.0,
            epoch_ms_at(24) - 1: 3.0,
            epoch_ms_at(24): 1.0,
            epoch_ms_at(48): None,
            None: 9.0,
        },
    )
    points += make_price_points("a", {epoch_ms_at(24): 6.0}, 25) + make_price_points(
        "a", {epoch_ms_at(24): 5.0, epoch_ms_at(25): 2.0}, 25
    )
    expected = [
        ("a", day(1), epoch_ms_at(24) - 1, 3.0),
        ("a", day(2), epoch_ms_at(24), 5.0),
    ]
    assert_rows_equal(run(analytics.daily_sample, price_points=points), expected)


def test_labelled_moving_avg(run):
    bronze_rows = [(None, 12.0, "a"), *series("a", None, 0.0, 3.0, 1.0, 4.0, 2.0)]
    bronze_rows += series("b", 50.0) + series("c", None)
    catalog = [("a", "x", "Twin"), ("b", "y", "Twin"), ("c", "z", None)]
    averages = [12.0, 12.0, 6.0, 5.0, 4.0, 4.0, 2.0, 50.0, None]
    expected = [
        (*row, *derived_values)
        for row, *derived_values in zip(bronze_rows, ["Twin"] * 8 + ["c"], averages)
    ]
    assert_rows_equal(
        run(jobs.labelled_moving_avg, bronze_prices=bronze_rows, coin_catalog=catalog),
        expected,
    )


def test_newest_points_preview(run):
    latest_ticks = [
        ("z", 2, 9.0),
        ("B", 1, 9.0),
        ("a", 1, 1.0),
        ("a", 1, None),
        ("a", None, 0.0),
    ]
    points = [
        *((*row, timestamp_at(2)) for row in latest_ticks),
        *[("a", 5, 1.0, timestamp_at(1))] * 30,
    ]
    expected = [(row_number, *row) for row_number, row in enumerate(points[:20], 1)]
    assert_rows_equal(
        run(quality.newest_points_preview, price_points=points[::-1]), expected
    )


def test_requested_range_extract(run):
    request_rows = requests(
        *[("a", "2024-6-1", "2024-06-02")] * 2, ("b", "2024-6-2", "2024-6-1")
    )
    in_range = make_price_points("a", {epoch_ms_at(0): None, epoch_ms_at(24): 2.0}) * 2
    out_of_range = make_price_points(
        "a", {epoch_ms_at(0) - 1: 1.0, epoch_ms_at(24) + 1: 1.0, None: 1.0}
    ) + make_price_points("b", {epoch_ms_at(1): 1.0})
    points = in_range + out_of_range
    result = run(
        plans.requested_range_extract,
        backfill_requests=request_rows,
        price_points=points,
    )
    assert_rows_equal(result, in_range)


def test_request_coalescing(run):
    day_ranges = [(3, 5), (1, 3), (2, 2), (6, 7), (6, 7), (9, 1)]
    request_rows = requests(
        *(("a", f"2024-6-{start}", f"2024-6-{end}") for start, end in day_ranges)
    )
    expected = [("a", day(1), day(5), 3, 1), ("a", day(6), day(7), 2, 4)]
    assert_rows_equal(
        run(plans.request_coalescing, backfill_requests=request_rows), expected
    )


def test_flat_price_runs(run):
    prices = [1.0] * 24 + [2.0] * 23 + [1.0] * 12 + [0.0] + [1.0] * 12
    points = make_price_points(
        "a", {epoch_ms_at(5 * index): price for index, price in enumerate(prices)}
    )
    expected = [
        ("a", epoch_ms_at(0), epoch_ms_at(115), 1.0, 24, False),
        ("a", epoch_ms_at(235), epoch_ms_at(355), 1.0, 24, True),
    ]
    assert_rows_equal(run(quality.flat_price_runs, price_points=points * 2), expected)


def test_time_weighted_daily_price(run):
    points = make_price_points(
        "a",
        {
            epoch_ms_at(12): 2.0,
            epoch_ms_at(18): 4.0,
            epoch_ms_at(102): 8.0,
            epoch_ms_at(120): 100.0,
        },
    )
    expected = [
        ("a", day(1), 12 * HOUR_MS, 3.0),
        ("a", day(2), DAY_MS, 4.0),
        ("a", day(3), 18 * HOUR_MS, 4.0),
        ("a", day(5), 18 * HOUR_MS, 8.0),
    ]
    assert_rows_equal(
        run(analytics.time_weighted_daily_price, price_points=points), expected
    )


def test_hourly_forward_fill(run):
    points = make_price_points(
        "a",
        {
            epoch_ms_at(0) + 1: 1.0,
            epoch_ms_at(2): 2.0,
            epoch_ms_at(60): 3.0,
            epoch_ms_at(60.5): 4.0,
        },
    )
    filled_rows = [
        ("a", epoch_ms_at(hour), epoch_ms_at(2), 2.0) for hour in range(2, 51)
    ]
    expected = [
        ("a", epoch_ms_at(1), epoch_ms_at(0) + 1, 1.0),
        *filled_rows,
        ("a", epoch_ms_at(60), epoch_ms_at(60), 3.0),
    ]
    assert_rows_equal(run(analytics.hourly_forward_fill, price_points=points), expected)


def test_price_as_of(run):
    points = make_price_points(
        "a", {epoch_ms_at(0): 2.0, epoch_ms_at(96): 4.0}
    ) + make_price_points("b", {epoch_ms_at(0) - 1: 1.0, epoch_ms_at(48) + 1: 1.0})
    checks = [(1, "a", day(3), 3.0), (2, "a", day(5), 2.0), (3, "b", day(3), 1.0)]
    expected = [
        (1, "a", day(3), epoch_ms_at(0), 2.0, 1.5),
        (2, "a", day(5), epoch_ms_at(96), 4.0, 0.5),
        (3, "b", day(3), None, None, None),
    ]
    assert_rows_equal(
        run(analytics.price_as_of, price_points=points, known_prices=checks), expected
    )


def test_price_in_lead_coin(run):
    points = make_price_points("quorlin", {epoch_ms_at(23): 4.0})
    points += make_price_points(
        "a",
        {
            epoch_ms_at(23) - 1: 1.0,
            epoch_ms_at(23): 2.0,
            epoch_ms_at(25): 8.0,
            epoch_ms_at(25) + 1: 1.0,
        },
    )
    expected = [
        ("a", epoch_ms_at(23) - 1, 1.0, None, None, None),
        ("a", epoch_ms_at(23), 2.0, epoch_ms_at(23), 4.0, 0.5),
        ("a", epoch_ms_at(25), 8.0, epoch_ms_at(23), 4.0, 2.0),
        ("a", epoch_ms_at(25) + 1, 1.0, None, None, None),
    ]
    assert_rows_equal(run(analytics.price_in_lead_coin, price_points=points), expected)


def test_chart_downsample(run):
    prices = {0: 5.0, 1: 9.0, 2: 1.0, 3: 9.0, 4: 1.0, 9: 6.0, 10: 7.0, 999: 8.0}
    bucket_by_time = {0: 0, 1: 0, 2: 0, 9: 0, 10: 1, 999: 99}
    expected = [
        ("a", time, bucket, prices[time]) for time, bucket in bucket_by_time.items()
    ]
    assert_rows_equal(
        run(analytics.chart_downsample, price_points=make_price_points("a", prices)),
        expected,
    )


def test_max_drawdown(run):
    bronze_rows = series("a", 8.0, 8.0, 4.0, 7.0, 8.0, 16.0, 8.0) + series(
        "b", 4.0, 1.0
    )
    expected = [
        ("a", 0.5, day(1), day(3), day(5)),
        ("b", 0.75, day(1), day(2), None),
        ("c", 0.0, None, None, None),
    ]
    assert_rows_equal(
        run(analytics.max_drawdown, bronze_prices=bronze_rows + series("c", 1.0, 2.0)),
        expected,
    )


def test_exponential_moving_avg(run):
    result = run(
        analytics.exponential_moving_avg,
        bronze_prices=series("a", 21.0, 0.0, 42.0, 2.0),
    )
    expected = [
        ("a", day(1), 21.0, 21.0, 21.0),
        ("a", day(3), 42.0, 28.0, 23.0),
        ("a", day(4), 2.0, 58 / 3, 21.0),
    ]
    assert_rows_equal(result, expected)


def test_watchlist_dashboard(run):
    coin_lists = ["['old']", "['a', 'b', 'c', 'a']", "['cut"]
    runs = [
        (run_id, 7, timestamp_at(run_id), "2024-06-01", coins)
        for run_id, coins in enumerate(coin_lists)
    ]
    points = make_price_points(
        "a", {epoch_ms_at(3): 2.0, epoch_ms_at(3) + 1: 9.0, epoch_ms_at(27): 3.0}
    ) + make_price_points("z", {epoch_ms_at(30): 1.0})
    points += make_price_points("b", {epoch_ms_at(3): 1.0, epoch_ms_at(27) - 1: 5.0})
    catalog = [("a", "x", "Coin A")]
    result = run(
        analytics.watchlist_dashboard,
        load_runs=runs,
        price_points=points,
        coin_catalog=catalog,
    )
    expected = [
        (7, "a", "Coin A", epoch_ms_at(27), 3.0, 1.5, False),
        (7, "b", None, epoch_ms_at(27) - 1, 5.0, None, True),
        (7, "c", None, None, None, None, True),
    ]
    assert_rows_equal(result, expected)


def test_bronze_warehouse_reconcile(run):
    bronze_rows = series("a", 1000.0, 1000.0, 1.0, 0.0) + series("a", 5.0)
    warehouse_rows = series("a", 1005.0, 1005.5, None, 1.0) + series("b", 1.0)
    result = run(
        quality.bronze_warehouse_reconcile,
        bronze_prices=bronze_rows,
        warehouse_prices=warehouse_rows,
    )
    assert_rows_equal(result, [("a", 1, 1, 1, 1, day(2)), ("b", 0, 1, 0, 0, None)])


def test_refetch_plan(run):
    coins = ["good", "never", "never", "refused", "busy", "silent"]
    bounds = epoch_ms_at(0) // 1000, epoch_ms_at(24) // 1000
    api_calls = [
        ("good", 200, '{"prices":[]}'),
        ("good", 500, ""),
        ("refused", 500, ""),
    ]
    api_calls += [
        ("refused", 404, ""),
        ("busy", 404, ""),
        ("busy", 429, ""),
        ("silent", None, None),
    ]
    request_rows = requests(*((coin, "2024-6-1", "2024-6-2") for coin in coins))
    responses = [
        (n, None, 1, coin, *bounds, timestamp_at(n), *rest)
        for n, (coin, *rest) in enumerate(api_calls)
    ]
    result = run(
        plans.refetch_plan, backfill_requests=request_rows, price_responses=responses
    )
    expected = [
        ("never", *bounds, 2, 0, None, "fetch"),
        ("refused", *bounds, 1, 2, 404, "give_up"),
        ("busy", *bounds, 1, 2, 429, "retry"),
        ("silent", *bounds, 1, 1, None, "retry"),
    ]
    assert_rows_equal(result, expected)


def test_run_schedule_gaps(run):
    # Watchlist 1 resumes with a rerun of June 1, 2 resumes normally, and 3 never succeeds again.
    run_starts = [
        (1, 0, "2024-6-1"),
        (1, 240, "2024-6-1"),
        (2, 0, "2024-6-1"),
        (2, 238, "2024-6-10"),
    ]
    run_starts += [(2, 240, "2024-6-11"), (3, 215, "2024-6-9"), (3, 216, "today")]
    runs = [
        (run_id, watchlist_id, timestamp_at(hour + 1 / 60), date, "['a']")
        for run_id, (watchlist_id, hour, date) in enumerate(run_starts)
    ]
    expected = [
        (1, timestamp_at(1), timestamp_at(240), 239, 9),
        (2, timestamp_at(1), timestamp_at(238), 237, 7),
        (2, timestamp_at(239), timestamp_at(240), 1, 0),
        (3, timestamp_at(216), None, 25, 2),
    ]
    assert_rows_equal(run(plans.run_schedule_gaps, load_runs=runs), expected)


def test_request_bounds_audit(run):
    body = json.dumps(
        {
            "prices": [
                [time, 1]
                for time in (
                    epoch_ms_at(0) - 1,
                    epoch_ms_at(0),
                    epoch_ms_at(72),
                    epoch_ms_at(72) + 1,
                )
            ]
        }
    )
    responses = [
        (
            response_id,
            1,
            None,
            "a",
            epoch_ms_at(offset_hours) // 1000,
            epoch_ms_at(72 + offset_hours) // 1000,
            timestamp_at(50),
            200,
            body,
        )
        for response_id, offset_hours in enumerate([0, -2])
    ]
    runs = [(1, 1, timestamp_at(50), "2024-06-03", "['a']")]
    result = run(
        quality.request_bounds_audit, load_runs=runs, price_responses=responses
    )
    assert_rows_equal(result, [(1, 1, "a", -7200, -7200, 2)])


def test_catalog_snapshot_audit(run):
    bodies = [
        '[{"id":"a"},{"id":"b"},{"name":"n"},7]',
        '[{"id":"a"}]',
        "[]",
        '[{"id":"c"}',
        None,
    ]
    pages = [
        *((page_id, day(1), body) for page_id, body in enumerate(bodies)),
        (9, day(8), "{}"),
    ]
    expected = [(day(1), 5, 2, 2, 1, 2), (day(8), 1, 1, 0, 0, 0)]
    assert_rows_equal(
        run(quality.catalog_snapshot_audit, catalog_pages=pages), expected
    )


def test_silver_distortion_audit(run):
    # Coin "a" has three rows for day 1, so its day 2 average is 2 in silver but 3 once deduplicated.
    bronze_rows = series("a", 1.0, 5.0) + series("a", 1.0) * 2 + series("b", 1.0, 5.0)
    expected = [("a", 2, 2, 1, 1 / 3), ("b", 2, 0, 0, None)]
    assert_rows_equal(
        run(quality.silver_distortion_audit, bronze_prices=bronze_rows), expected
    )
