"""Queries that train and apply the models on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.models.anomalies import score_ticks
from pricetide.models.clusters import cluster_coins
from pricetide.models.crossovers import forecast_crossovers
from pricetide.models.next_day import forecast_prices, forecast_next_day_prices
from pricetide.operators.prices import get_daily_prices
from pricetide.sources.datasets import Datasets


def crossover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a crossover within three daily prices, for the last 30 days.

    The model is trained on earlier days only, so ``crossed`` allows out-of-sample evaluation.
    """
    return forecast_crossovers(get_daily_prices(Datasets(spark, data_dir).bronze))


def next_day_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead price forecasts with 90 percent prediction intervals for the last 30 days.

    The model is trained on earlier days only. Prices are close to a random walk, so the interval
    is more informative than the point forecast.
    """
    return forecast_prices(get_daily_prices(Datasets(spark, data_dir).bronze))


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day after each coin's latest price, with a 90 percent prediction interval.

    Uses the model that ``next_day_price_forecast`` evaluates, trained on the full history.
    """
    return forecast_next_day_prices(get_daily_prices(Datasets(spark, data_dir).bronze))


def coin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into five clusters by volatility, growth and drawdown.

    The clusters separate pegged, low-volatility and high-volatility coins, which need different
    thresholds. Coins with fewer than 21 daily prices are excluded.
    """
    return cluster_coins(get_daily_prices(Datasets(spark, data_dir).bronze))


def tick_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tick an anomaly score to detect feed errors.

    Unlike a fixed threshold, the model learns each coin's normal volatility and discounts
    persistent or market-wide moves. Non-positive prices are always flagged.
    """
    return score_ticks(Datasets(spark, data_dir).points)
