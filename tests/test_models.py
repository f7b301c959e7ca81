"""Tests for model accuracy on held-out data and for look-ahead leakage."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricetide.models import queries, sql
from pricetide.models.anomalies import IMPOSSIBLE_SCORE, score_ticks
from pricetide.models.clusters import cluster_coins
from pricetide.models.crossovers import forecast_crossovers
from pricetide.models.next_day import forecast_prices
from pricetide.operators.prices import get_daily_prices
from pricetide.schemas import DATED_PRICES, PRICE_POINTS
from pricetide.sources.datasets import Datasets
from tests.awkward_data import write_awkward_datasets
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    day,
    create_df,
    epoch_ms_at,
    collect_rows,
    write_datasets,
)

KEY_COLUMNS = ["coin_id", "price_date"]
FORECAST_COLUMNS = ["forecast", "forecast_low", "forecast_high"]
FORECAST_BOUNDS_CONDITION = "0 < forecast_low <= forecast <= forecast_high < inf"


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def compute_relative_error(forecasts: pd.DataFrame) -> float:
    """Return the forecast's mean absolute log error relative to a no-change baseline."""
    errors = (
        np.log(forecasts[["forecast", "previous_price"]].div(forecasts.price, axis=0))
        .abs()
        .mean()
    )
    return errors.forecast / errors.previous_price


def test_crossover_forecast_has_high_holdout_auc(spark, sample_dir):
    labeled = queries.crossover_forecast(spark, sample_dir).dropna().toPandas()
    assert min(labeled.crossed.sum(), (~labeled.crossed).sum()) >= 100
    assert compute_auc(labeled.probability, labeled.crossed) >= 0.9


def test_price_forecast_matches_naive_baseline_with_calibrated_intervals(
    spark, sample_dir
):
    forecasts = queries.next_day_price_forecast(spark, sample_dir).toPandas()
    assert compute_relative_error(forecasts) <= 1.03
    assert (
        0.83
        <= forecasts.price.between(
            forecasts.forecast_low, forecasts.forecast_high
        ).mean()
        <= 0.97
    )


@pytest.mark.parametrize(
    ("model", "outputs", "sees_own_day"),
    [
        (forecast_crossovers, ["probability"], True),
        (forecast_prices, FORECAST_COLUMNS, False),
    ],
)
def test_future_prices_do_not_leak_into_forecast(
    spark, sample_dir, model, outputs, sees_own_day
):
    daily_df = get_daily_prices(Datasets(spark, sample_dir).bronze)
    holdout_start = daily_df.agg(F.max("price_date")).first()[0] - datetime.timedelta(
        days=29
    )
    is_future = col("price_date") >= holdout_start + datetime.timedelta(
        days=sees_own_day
    )
    perturbed_df = daily_df.withColumn(
        "price", col("price") * when(is_future, 3).otherwise(1)
    )
    before, after = (
        model(df)
        .where(col("price_date") == holdout_start)
        .orderBy(KEY_COLUMNS)
        .toPandas()[outputs]
        for df in (daily_df, perturbed_df)
    )
    assert len(before) > 10
    np.testing.assert_allclose(before, after, rtol=1e-6)


def test_clusters_are_non_empty_and_compact(spark, sample_dir):
    coins = queries.coin_clusters(spark, sample_dir).toPandas()
    features = coins[["volatility", "log_growth", "max_drawdown"]]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(coins.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == coins.cluster_no).mean() >= 0.95
    assert (
        distances[coins.index, coins.cluster_no].sum()
        <= (scaled**2).to_numpy().sum() / 2
    )


def make_dirty_prices(spark, log_prices: dict[str, np.ndarray]):
    """Build daily prices from log-price series after injecting gaps, duplicates and invalid rows."""
    rows = [
        (day(day_index), float(price), coin)
        for coin, series in log_prices.items()
        for day_index, price in enumerate(np.exp(series))
        if day_index % 40 != 39
    ]
    rows += rows[:200] + [(date, None, coin) for date, _, coin in rows[:50]]
    rows += [
        (None, 1.0, "undated"),
        (day(1), 0.0, "worthless"),
        (day(1), 1.0, "single"),
    ]
    return get_daily_prices(create_df(spark, DATED_PRICES, rows))


def test_models_learn_synthetic_momentum(spark):
    log_returns = np.random.default_rng(9).normal(0, 0.02, (40, 200))
    for t in range(1, 200):
        log_returns[:, t] += 0.7 * log_returns[:, t - 1]
    daily_df = make_dirty_prices(
        spark, {f"c{n}": series for n, series in enumerate(log_returns.cumsum(axis=1))}
    )

    forecasts = forecast_prices(daily_df).toPandas()
    assert compute_relative_error(forecasts) < 0.8
    assert (
        0.85
        <= forecasts.price.between(
            forecasts.forecast_low, forecasts.forecast_high
        ).mean()
        <= 0.95
    )
    labeled = forecast_crossovers(daily_df).dropna().toPandas()
    assert compute_auc(labeled.probability, labeled.crossed) >= 0.9
    assert labeled.probability.mean() == pytest.approx(labeled.crossed.mean(), abs=0.03)


def test_clustering_recovers_synthetic_coin_profiles(spark):
    rng = np.random.default_rng(10)
    days = np.arange(60)
    profiles = {
        "pegged": 0.0 * days,
        "rising": 0.05 * days,
        "falling": -0.05 * days,
        "jumpy": 0.4 * (days % 2),
        "wild": 1.5 * (days % 2),
    }
    log_prices = {
        f"{k}{n}": profiles[k] + rng.normal(0, 1e-3, 60)
        for k in profiles
        for n in range(9)
    }
    result = cluster_coins(make_dirty_prices(spark, log_prices)).toPandas()
    assert len(set(zip(result.coin_id.str[:-1], result.cluster_no))) == 5
    assert result.cluster_no.nunique() == 5


def test_flags_injected_errors_but_not_real_price_moves(spread_out):
    rng = np.random.default_rng(8)
    volatilities = {"wild": 0.05, "pegged": 0.0002} | {
        f"calm{n}": 0.005 for n in range(6)
    }
    log_prices = {
        coin: rng.normal(0, volatility, 600).cumsum()
        for coin, volatility in volatilities.items()
    }
    for series in log_prices.values():
        series[300] -= 0.3
    log_prices["calm0"][100:] += 0.7
    # Synthetic feed errors: misplaced decimal points, two consecutive bad ticks and a small error on a stablecoin.
    errors = {("wild", 50): 2.3, ("calm1", 70): -2.3, ("pegged", 90): 0.02}
    errors |= {("calm2", 200): 0.4, ("calm2", 201): 0.4}
    for (coin, hour), offset in errors.items():
        log_prices[coin][hour] += offset
    rows = [
        (c, epoch_ms_at(h), float(np.exp(x)), timestamp_at(h))
        for c in log_prices
        for h, x in enumerate(log_prices[c])
    ]
    rows += [
        ("frozen", epoch_ms_at(hour), 1.0, timestamp_at(0)) for hour in range(9)
    ] + [("single", 0, 1.0, timestamp_at(0))]

    scored = score_ticks(
        create_df(spread_out, PRICE_POINTS, rows + rows[:50])
    ).toPandas()
    assert len(scored) == len(rows)
    flagged = scored[scored.is_anomaly]
    assert set(zip(flagged.coin_id, flagged.epoch_ms)) == {
        (c, epoch_ms_at(hour)) for c, hour in errors
    }


@pytest.fixture(scope="module", params=["awkward", "too short to learn from", "empty"])
def odd_dir(request, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    if request.param == "awkward":
        return write_awkward_datasets(data_dir)
    days = range(0 if request.param == "empty" else 25)
    return write_datasets(
        data_dir,
        bronze_prices=[(day(n), 1.0 + n, "a") for n in days],
        price_points=[("a", epoch_ms_at(n), 1.0, timestamp_at(n)) for n in days],
    )


@pytest.mark.parametrize(
    ("query", "statement", "outputs", "condition"),
    [
        (queries.crossover_forecast, sql.HELD_OUT_SIDES, 1, "0 <= probability <= 1"),
        (
            queries.next_day_price_forecast,
            sql.HELD_OUT_PRICES,
            3,
            FORECAST_BOUNDS_CONDITION,
        ),
        (
            queries.next_day_outlook,
            sql.NEXT_DAY_FORECAST_INPUTS,
            3,
            FORECAST_BOUNDS_CONDITION,
        ),
        (queries.coin_clusters, sql.COIN_PROFILES, 1, "0 <= cluster_no <= 4"),
        (queries.tick_anomaly_model, sql.SCORED_TICKS, 3, "0 <= anomaly_score < inf"),
    ],
    ids=["crossovers", "prices", "outlook", "clusters", "anomalies"],
)
def test_every_eligible_row_has_valid_output(
    spark, odd_dir, query, statement, outputs, condition
):
    result = query(spark, odd_dir).toArrow()
    assert_matches_sql(
        result.select(result.column_names[:-outputs]), statement, odd_dir
    )
    assert result.to_pandas().eval(condition).all()


def test_flags_non_positive_prices_without_affecting_other_scores(spark):
    valid = [
        ("a", epoch_ms_at(hour), 10.0 + hour % 3, timestamp_at(hour))
        for hour in range(20)
    ]
    non_positive = [
        ("a", epoch_ms_at(5), 0.0, timestamp_at(0)),
        ("a", epoch_ms_at(7.5), -3.0, timestamp_at(8)),
        ("b", epoch_ms_at(0), 0.0, timestamp_at(0)),
    ]
    incomplete = [
        ("a", None, 0.0, timestamp_at(0)),
        ("a", epoch_ms_at(30), None, timestamp_at(30)),
    ]
    flagged = [(*row[:3], None, IMPOSSIBLE_SCORE, True) for row in non_positive]
    assert_rows_equal(
        score_ticks(
            create_df(spark, PRICE_POINTS, valid + non_positive * 2 + incomplete)
        ),
        collect_rows(score_ticks(create_df(spark, PRICE_POINTS, valid))) + flagged,
    )
