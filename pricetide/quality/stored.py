"""Profiling, reconciliation and reference price validation for the stored price tables."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from pricetide.operators.averages import (
    LONG_PRECEDING,
    with_daily_averages,
    with_row_averages,
)
from pricetide.operators.joins import lookup_join
from pricetide.operators.merge import DAY_KEY
from pricetide.operators.prices import filter_valid_prices

# Maximum relative difference at which prices from two sources still match.
PRICE_TOLERANCE = 0.005


def check_known_prices(
    known_prices: DataFrame, daily_prices: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Join each reference price to the stored daily price and add a comparison ``status``."""
    stored_prices = daily_prices.withColumnRenamed("price", "stored_price")
    return lookup_join(known_prices, stored_prices, DAY_KEY, "left").selectExpr(
        "*",
        f"""CASE
            WHEN coin_id IS NULL OR price_date IS NULL THEN 'invalid'
            WHEN (quoted_price > 0 AND quoted_price < double('inf')) IS NOT TRUE THEN 'invalid'
            WHEN stored_price IS NULL THEN 'missing'
            WHEN abs(stored_price - quoted_price) <= {tolerance}D * quoted_price THEN 'ok'
            ELSE 'mismatch' END AS status""",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact counts per price table, including empty tables."""
    profiles = (
        _profile_table(prices).select(lit(name).alias("table_name"), "*")
        for name, prices in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_table(prices: DataFrame) -> DataFrame:
    metrics = {
        "row_count": "copies",
        "null_dates": "if(price_date IS NULL, copies, 0)",
        "null_prices": "if(price IS NULL, copies, 0)",
        "nonpositive_prices": "if(price <= 0, copies, 0)",
        "repeated_rows": "copies - 1",
    }
    counts_by_key = (
        prices.groupBy(*DAY_KEY, "price")
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*DAY_KEY)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()))
    )
    row_count, *other_counts = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics
    )
    return counts_by_key.agg(
        row_count,
        F.expr("count(DISTINCT coin_id) AS coin_count"),
        *other_counts,
        F.expr("count_if(price_date IS NOT NULL AND row_count > 1) AS repeated_keys"),
        F.expr("min(price_date) AS first_date"),
        F.expr("max(price_date) AS last_date"),
    )


def count_merge_losses(landing: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count the landing prices per coin and date that a merge on that key would discard."""
    combined = landing.selectExpr(*DAY_KEY, "price", "true AS landed").unionByName(
        warehouse.selectExpr(*DAY_KEY, "price", "false AS landed")
    )
    return (
        combined.filter("price_date IS NOT NULL")
        .groupBy(*DAY_KEY, "price")
        .agg(
            F.expr("count_if(landed) AS copies"),
            F.expr("bool_or(NOT landed) AS stored"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("sum(copies) AS landed_rows"),
            F.expr("count_if(copies > 0 AND price IS NOT NULL) AS landed_prices"),
            F.expr("bool_or(stored) AS blocked"),
            F.expr("count_if(NOT stored AND price IS NOT NULL) AS new_prices"),
        )
        .filter("landed_rows > 0")
        .selectExpr(
            "* EXCEPT (new_prices)", "if(blocked, new_prices, 0) AS lost_prices"
        )
    )


def reconcile(
    bronze: DataFrame, warehouse: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Count each coin's dates that match, differ or exist in only one of the two tables.

    A date matches if any bronze and warehouse price are within tolerance. To avoid a pairwise
    join, prices are binned into log-scale buckets narrower than the tolerance. A bucket with prices
    from both tables is a match; otherwise only bucket minima and maxima need to be compared.
    """
    combined = (
        filter_valid_prices(bronze)
        .selectExpr(*DAY_KEY, "price", "price AS bronze")
        .unionByName(
            filter_valid_prices(warehouse).selectExpr(
                *DAY_KEY, "price", "price AS stored"
            ),
            allowMissingColumns=True,
        )
    )
    bucket_expr = (
        f"floor(ln(price) / {math.log1p(tolerance) / 2}D)" if tolerance else "price"
    )
    buckets = combined.groupBy(*DAY_KEY, F.expr(f"{bucket_expr} AS level")).agg(
        F.expr("min(bronze) AS bronze_low"),
        F.expr("max(bronze) AS bronze_high"),
        F.expr("min(stored) AS stored_low"),
        F.expr("max(stored) AS stored_high"),
    )
    preceding_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_outcomes = (
        buckets.withColumns(
            {
                "bronze_below": F.max("bronze_high").over(preceding_window),
                "stored_below": F.max("stored_high").over(preceding_window),
            }
        )
        .groupBy(*DAY_KEY)
        .agg(F.expr(f"""CASE
                WHEN count(stored_low) = 0 THEN 'bronze_only'
                WHEN count(bronze_low) = 0 THEN 'warehouse_only'
                WHEN bool_or(
                    bronze_low IS NOT NULL AND stored_low IS NOT NULL
                    OR bronze_low - stored_below <= {tolerance}D * bronze_low
                    OR stored_low - bronze_below <= {tolerance}D * bronze_below) THEN 'agreeing'
                ELSE 'differing' END AS outcome"""))
    )
    outcomes = ("bronze_only", "warehouse_only", "agreeing", "differing")
    return daily_outcomes.groupBy("coin_id").agg(
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome}_days")
            for outcome in outcomes
        ),
        F.expr(
            "min(price_date) FILTER (WHERE outcome = 'differing') AS first_differing_date"
        ),
    )


def measure_average_distortion(
    bronze: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Compare each coin's silver long moving average with one computed from daily prices.

    Silver's window frames are row-based, so extra rows from reruns and hourly backfills make them
    span fewer days. A date is distorted if any silver row's relative error exceeds the tolerance.
    """
    average_frames = {"moving_avg_20": LONG_PRECEDING}
    silver_stats = (
        with_row_averages(bronze, average_frames)
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("min(price) FILTER (WHERE price > 0) AS price"),
            F.expr("count(*) AS row_count"),
            F.expr("min(moving_avg_20) AS lowest"),
            F.expr("max(moving_avg_20) AS highest"),
        )
    )
    relative_error = F.expr(
        "greatest(highest / moving_avg_20 - 1, 1 - lowest / moving_avg_20)"
    )
    return (
        with_daily_averages(filter_valid_prices(silver_stats), average_frames)
        .withColumn("error", when(relative_error > tolerance, relative_error))
        .groupBy("coin_id")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("sum(row_count - 1) AS surplus_rows"),
            F.expr("count(error) AS distorted_days"),
            F.expr("max(error) AS worst_error"),
        )
    )
