"""Anomaly scoring to distinguish feed errors from real market moves."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr, lag, lead, lit

from pricetide.functions.times import HOUR_MS, time_bucket_index
from pricetide.operators.joins import lookup_join
from pricetide.operators.series import apply_tick_window
from pricetide.workspace import materialize

ANOMALY_THRESHOLD = 8.0
# Score assigned to non-positive prices, which no market move can explain.
IMPOSSIBLE_SCORE = 1e15

_NEIGHBOUR_TICKS = 3
# A coin's own volatility outweighs the market prior after this many non-zero returns.
_PRIOR_MOVES = 5
_MIN_STEP = 1e-6
# Minimum number of coins in an hour for their median deviation to count as market-wide.
_MARKET_COINS = 5


def score_ticks(ticks_df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Compute an ``anomaly_score`` for each tick and flag those above the threshold.

    A real move persists, so the price is consistent with either the preceding or the following
    ticks. A feed error deviates from both. The score is that deviation, net of any market-wide
    deviation in the same hour, divided by the coin's observed volatility scaled to the time gap.
    The first and last ticks of a series are compared against one side only.

    Non-positive prices are excluded from the model. They are returned deduplicated and flagged,
    with :data:`IMPOSSIBLE_SCORE` and a null ``plausible_price``.
    """
    deviations_df = materialize(_compute_deviations(ticks_df), "tick-excursions")
    enriched_df = lookup_join(
        lookup_join(deviations_df, _typical_hourly_moves(deviations_df), ["coin_id"]),
        materialize(_median_market_deviations(deviations_df), "market-swings"),
        ["hour"],
        "left",
    )
    residual_sql = "least(abs(excursion), abs(excursion - market_swing))"
    scored_df = enriched_df.selectExpr(
        "coin_id",
        "epoch_ms",
        "price",
        "price / exp(excursion) AS plausible_price",
        f"{residual_sql} / (hourly_step * sqrt(gap_hours)) AS anomaly_score",
        f"anomaly_score > {threshold!r}D AS is_anomaly",
    )
    non_positive_df = (
        ticks_df.filter("epoch_ms IS NOT NULL AND price <= 0")
        .select("coin_id", "epoch_ms", "price")
        .distinct()
        .withColumns({"anomaly_score": lit(IMPOSSIBLE_SCORE), "is_anomaly": lit(True)})
    )
    return scored_df.unionByName(non_positive_df, allowMissingColumns=True)


def _compute_deviations(ticks_df: DataFrame) -> DataFrame:
    """Compute each tick's time-scaled log return (``step``) and deviation (``excursion``).

    The deviation is the log distance outside the range spanned by the median prices before and
    after the tick.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {
            "previous_ms": lag("epoch_ms").over(window),
            "next_ms": lead("epoch_ms").over(window),
        }
        for offset in range(1, _NEIGHBOUR_TICKS + 1):
            columns[f"before_{offset}"] = lag("price", offset).over(window)
            columns[f"after_{offset}"] = lead("price", offset).over(window)
        return columns

    def build_median_sql(side: str) -> str:
        # A median of three is robust to a single outlier among the neighbours.
        near, middle, far = (
            f"{side}_{offset}" for offset in range(1, _NEIGHBOUR_TICKS + 1)
        )
        far = f"coalesce({far}, if({middle} IS NULL, NULL, price))"
        return f"greatest(least({near}, {middle}), least(greatest({near}, {middle}), {far}))"

    windowed_df = apply_tick_window(
        ticks_df,
        build_neighbour_columns,
        before=_NEIGHBOUR_TICKS,
        after=_NEIGHBOUR_TICKS,
    )
    medians_sql = f"{build_median_sql('before')}, {build_median_sql('after')}"
    return windowed_df.withColumn(
        "hour", time_bucket_index("epoch_ms", HOUR_MS)
    ).selectExpr(
        "coin_id",
        "epoch_ms",
        "price",
        "hour",
        f"ln(price / least(greatest(price, least({medians_sql})), greatest({medians_sql}))) AS excursion",
        f"ln(price / before_1) / sqrt((epoch_ms - previous_ms) / {HOUR_MS}) AS step",
        f"greatest(epoch_ms - previous_ms, next_ms - epoch_ms, 1) / {HOUR_MS} AS gap_hours",
    )


def _typical_hourly_moves(deviations_df: DataFrame) -> DataFrame:
    """Estimate hourly volatility per coin, shrinking illiquid or stale coins toward the market."""
    # For normal returns, the 68th percentile of absolute values estimates the standard deviation.
    coin_stats_df = deviations_df.groupBy("coin_id").agg(
        expr("percentile_approx(nullifzero(abs(step)), 0.68, 200) AS own_step"),
        expr("count_if(step <> 0) AS moves"),
    )
    coin_stats_df = materialize(coin_stats_df, "coin-steps")
    market_volatility = coin_stats_df.selectExpr(
        "percentile_approx(own_step, 0.5)"
    ).scalar()
    shrinkage_sql = f"""exp(
        (moves * coalesce(ln(own_step), 0) + {_PRIOR_MOVES} * ln(market_step))
        / (moves + {_PRIOR_MOVES}))"""
    return coin_stats_df.withColumn("market_step", market_volatility).selectExpr(
        "coin_id", f"greatest({shrinkage_sql}, {_MIN_STEP}) AS hourly_step"
    )


def _median_market_deviations(deviations_df: DataFrame) -> DataFrame:
    """Compute the hourly median across coins of each coin's largest-magnitude deviation."""
    return (
        deviations_df.groupBy("hour", "coin_id")
        .agg(expr("max_by(excursion, abs(excursion)) AS excursion"))
        .groupBy("hour")
        .agg(
            expr("percentile_approx(excursion, 0.5, 200) AS market_swing"),
            expr("count(*) AS coins"),
        )
        .filter(f"coins >= {_MARKET_COINS} AND market_swing <> 0")
        .drop("coins")
    )
