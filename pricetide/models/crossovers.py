"""Predict the probability of a moving average crossover within a coin's next few daily prices."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lead, row_number

from pricetide.models.features import (
    get_holdout_start_date,
    linear_model_sql,
    with_return_features,
)
from pricetide.operators.averages import (
    LONG_PRECEDING,
    SHORT_PRECEDING,
    crossover_side,
    with_daily_averages,
)
from pricetide.operators.prices import date_window
from pricetide.workspace import materialize

HORIZON = 3
_FEATURES = ["margin_now", "margin_next", "margin_at_horizon", "closest_margin"]


def forecast_crossovers(daily: DataFrame) -> DataFrame:
    """Fit a logistic regression on earlier days and predict a ``probability`` per holdout day.

    ``crossed`` is the ground-truth label for evaluation; it is null until the outcome is known.
    """
    holdout_start = get_holdout_start_date(daily)
    examples = materialize(_build_examples(daily), "crossover-examples")
    # Labels depend on future prices. To avoid leakage, train only on those known before the holdout.
    train_df = examples.filter(col("settled_on") < holdout_start)
    return examples.filter(col("price_date") >= holdout_start).selectExpr(
        "coin_id",
        "price_date",
        "side",
        "crossed",
        f"1 / (1 + exp(-({_fit_log_odds(train_df)}))) AS probability",
    )


def _build_examples(daily: DataFrame) -> DataFrame:
    """Build the features and label for each day with a non-null ``side``.

    Upcoming averages are largely determined by the known prices that remain in their window
    frames. A margin is their projected spread at a constant price, normalised by how far the
    coin's typical moves could shift that spread over the same period.
    """
    steps = range(1, HORIZON + 1)
    sum_columns, margins = {}, []
    for step in steps:
        for name, preceding in (("short", SHORT_PRECEDING), ("long", LONG_PRECEDING)):
            overlap_window = date_window().rowsBetween(step - preceding, 0)
            sum_columns[f"{name}_sum_{step}"] = F.sum("price").over(overlap_window)
        short_avg_sql, long_avg_sql = (
            f"({name}_sum_{step} + {step} * price) / least(day_no + {step}, {preceding + 1})"
            for name, preceding in (
                ("short", SHORT_PRECEDING),
                ("long", LONG_PRECEDING),
            )
        )
        horizon_scale = math.hypot(*range(step + 1))
        margins.append(
            f"asinh(side * ({short_avg_sql} - {long_avg_sql}) / ({horizon_scale}D * day_shift))"
        )

    latest_price_weight = 1 / (SHORT_PRECEDING + 1) - 1 / (LONG_PRECEDING + 1)
    return (
        with_daily_averages(with_return_features(daily))
        .withColumns(
            {
                **sum_columns,
                "day_no": row_number().over(date_window()),
                "side": crossover_side(),
            }
        )
        .withColumns(
            {
                "next_sides": array(
                    *(lead("side", step).over(date_window()) for step in steps)
                ),
                "settled_on": lead("price_date", HORIZON).over(date_window()),
                "day_shift": expr(f"{latest_price_weight}D * typical_move * price"),
            }
        )
        .filter("side IS NOT NULL")
        .selectExpr(
            "coin_id",
            "price_date",
            "side",
            "settled_on",
            "if(settled_on IS NULL, NULL, array_position(next_sides, -side) > 0) AS crossed",
            "asinh(side * (moving_avg_5 - moving_avg_20) / day_shift) AS margin_now",
            f"{margins[0]} AS margin_next",
            f"{margins[-1]} AS margin_at_horizon",
            f"least({', '.join(margins)}) AS closest_margin",
        )
    )


def _fit_log_odds(train_df: DataFrame) -> str:
    """Return SQL for the fitted log odds, using a smoothed base rate if either class is missing."""
    num_positive, num_negative = train_df.selectExpr(
        "count_if(crossed)", "count_if(NOT crossed)"
    ).first()
    if not (num_positive and num_negative):
        return linear_model_sql(
            [], [], math.log((num_positive + 1) / (num_negative + 1))
        )
    labelled = train_df.select(
        expr("double(crossed) AS label"),
        array_to_vector(array(*_FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=30).fit(labelled)
    return linear_model_sql(_FEATURES, list(model.coefficients), model.intercept)
