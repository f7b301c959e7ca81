"""Cluster coins by price behaviour: pegged, low-volatility, trending or high-volatility."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lag, lit, stddev_pop

from pricetide.analytics.trend import with_drawdown
from pricetide.operators.prices import date_window
from pricetide.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_NUM_CLUSTERS = 5
MIN_DAYS = 21
_NUM_INITIALIZATIONS = 3
_FEATURES = ("volatility", "log_growth", "max_drawdown")


def build_coin_profiles(daily: DataFrame) -> DataFrame:
    """Compute volatility, log growth and maximum drawdown for each coin with enough history."""
    return (
        with_drawdown(daily)
        .withColumn("previous_price", lag("price").over(date_window()))
        .groupBy("coin_id")
        .agg(
            expr("stddev_samp(ln(price / previous_price)) AS volatility"),
            expr(
                "ln(max_by(price, price_date) / min_by(price, price_date)) AS log_growth"
            ),
            expr("max(drawdown) AS max_drawdown"),
            expr("count(*) AS days"),
        )
        .filter(f"days >= {MIN_DAYS}")
        .drop("days")
    )


def cluster_coins(
    daily: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each coin's profile with a ``cluster_no`` from k-means on standardised features."""
    profiles = materialize(build_coin_profiles(daily), "coin-profiles")
    feature_stats = profiles.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    )
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats.first())
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(k=num_clusters, maxIter=100, tol=1e-3, predictionCol="cluster_no")
    # A poor initialisation can leave a cluster empty, so retry with a different seed.
    for attempt in range(_NUM_INITIALIZATIONS):
        model = k_means.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    else:
        log.warning(
            "The profiles fill fewer than the %d clusters that were asked for",
            num_clusters,
        )
    return model.transform(features_df).drop("features")
