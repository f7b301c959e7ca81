"""Tests for moving averages and trading signals against hand-computed values."""

import pytest

from pricetide.analytics import strategy, trend
from pricetide.operators.averages import with_daily_averages, with_row_averages
from pricetide.operators.prices import get_daily_prices
from pricetide.schemas import DATED_PRICES
from tests.support import assert_rows_equal, day, create_df

SERIES = {
    "ramp": {day_number: day_number for day_number in range(1, 26)},
    "gap": {day_number: 10 * day_number for day_number in (1, 2, 3, 7, 8, 15)},
    "nulls": {1: None, 2: 10, 3: None, 4: 20},
    "step": dict(enumerate([100] * 21 + [90] * 3 + [130] * 6 + [70] * 6, start=1)),
    "flat": dict.fromkeys(range(1, 31), 0.1),
}


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        (day(n), price, coin)
        for coin, series in SERIES.items()
        for n, price in series.items()
    ]
    return create_df(spark, DATED_PRICES, rows[::-1])


@pytest.fixture(scope="module")
def daily(prices):
    return get_daily_prices(prices)


def collect_by_coin_and_day(df, *columns: str) -> dict:
    rows = df.select("coin_id", "price_date", *columns).collect()
    return {(coin, (date - day(0)).days): tuple(values) for coin, date, *values in rows}


def test_row_windows_span_6_and_21_rows_regardless_of_dates(prices):
    expected = {
        ("ramp", 1): (1, 1),
        ("ramp", 6): (3.5, 3.5),
        ("ramp", 7): (4.5, 4),
        ("ramp", 21): (18.5, 11),
        ("ramp", 22): (19.5, 12),
        ("gap", 7): (32.5, 32.5),
        ("gap", 15): (60, 60),
        ("nulls", 1): (None, None),
        ("nulls", 3): (10, 10),
        ("nulls", 4): (15, 15),
        ("step", 25): (100, 100),
    }
    averages = collect_by_coin_and_day(
        with_row_averages(prices), "moving_avg_5", "moving_avg_20"
    )
    assert {key: averages[key] for key in expected} == expected


def test_calendar_windows_contain_fewer_rows_across_gaps(daily):
    averages = collect_by_coin_and_day(
        trend.compute_calendar_averages(daily), "avg_5_days", "days_in_5"
    )
    assert [averages[key] for key in (("ramp", 7), ("gap", 7), ("gap", 15))] == [
        (5, 5),
        (50, 2),
        (150, 1),
    ]


def test_no_signal_for_initial_trend_ties_or_constant_prices(daily):
    assert collect_by_coin_and_day(trend.find_crossovers(daily), "signal") == {
        ("step", 26): ("BUY",),
        ("step", 33): ("SELL",),
    }


def test_trade_opens_on_buy_and_closes_on_sell(daily):
    assert_rows_equal(
        strategy.build_trades(daily),
        [("step", day(26), 130.0, day(33), 70.0, 70 / 130)],
    )


def test_equity_curve_applies_fee_on_entry_and_exit(daily):
    equity = collect_by_coin_and_day(
        strategy.compute_equity_curves(daily, fee=0.1), "invested", "strategy_value"
    )
    assert equity["step", 25] == (False, 1)
    assert equity["step", 26] == (True, pytest.approx(0.9))
    assert equity["step", 36] == (False, pytest.approx(0.81 * 70 / 130))


def test_narrowing_spread_sets_expected_signal(daily):
    latest_trend_df = trend.get_latest_trend(daily.filter(daily.price_date <= day(31)))
    signals = collect_by_coin_and_day(latest_trend_df, "narrowing", "expected_signal")
    assert signals["step", 31] == (True, "SELL")
    assert signals["flat", 30] == (False, None)


def test_chart_is_sorted_and_averages_include_days_before_range(daily):
    chart = collect_by_coin_and_day(
        trend.build_chart_series(daily, day(22), day(24)), "moving_avg_20"
    )
    assert list(chart) == [
        (coin, n) for coin in ("flat", "ramp", "step") for n in (22, 23, 24)
    ]
    assert (
        chart.items()
        <= collect_by_coin_and_day(with_daily_averages(daily), "moving_avg_20").items()
    )
