"""Forecast each coin's next daily price with a prediction interval.

A single ridge regression across all coins predicts the next log return, normalised by the coin's
typical move. The interval comes from quantiles of the training residuals on the same scale, so
it is wide for a volatile coin and narrow for a pegged one.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, percentile_approx, struct

from pricetide.models.features import (
    get_holdout_start_date,
    linear_model_sql,
    with_return_features,
)
from pricetide.operators.averages import with_daily_averages
from pricetide.operators.prices import date_window
from pricetide.workspace import materialize

INTERVAL_COVERAGE = 0.9

_FEATURES = {
    "last_move": "coalesce(log_return, 0)",
    "short_trend": "ln(price / moving_avg_5)",
    "long_trend": "ln(moving_avg_5 / moving_avg_20)",
}
# Clip moves to this multiple of the typical move so that bad prices cannot dominate the fit.
_MAX_MOVE = 4.0
# Regularisation strength: shrink the weights as if this many examples had shown no price change.
_PRIOR_EXAMPLES = 500


def forecast_prices(daily: DataFrame, coverage: float = INTERVAL_COVERAGE) -> DataFrame:
    """Train on the days before the holdout period and forecast each holdout day one day ahead."""
    is_holdout = col("price_date") >= get_holdout_start_date(daily)
    examples = materialize(
        _build_examples(daily).filter("price IS NOT NULL"), "price-examples"
    )
    model = _fit(examples.filter(~is_holdout), coverage)
    return examples.filter(is_holdout).selectExpr(
        "coin_id", "price_date", "previous_price", "price", *model.forecasts()
    )


def forecast_next_day_prices(
    daily: DataFrame, coverage: float = INTERVAL_COVERAGE
) -> DataFrame:
    """Train on the full history and forecast the day after each coin's latest price."""
    examples = materialize(_build_examples(daily), "price-examples")
    model = _fit(examples.filter("price IS NOT NULL"), coverage)
    return examples.filter("is_latest").selectExpr(
        "coin_id", "price_date", "previous_price", *model.forecasts()
    )


@dataclass(frozen=True)
class _Model:
    """SQL for the expected move, and the residual bounds of the prediction interval."""

    expected_move: str
    low_error: float
    high_error: float

    def forecasts(self) -> list[str]:
        offsets = {
            "forecast": 0.0,
            "forecast_low": self.low_error,
            "forecast_high": self.high_error,
        }
        return [
            f"previous_price * exp(typical_move * ({self.expected_move} + {offset!r}D)) AS {name}"
            for name, offset in offsets.items()
        ]


def _clip_move_sql(move_sql: str) -> str:
    return f"greatest(-{_MAX_MOVE}, least({_MAX_MOVE}, {move_sql}))"


def _build_examples(daily: DataFrame) -> DataFrame:
    """Pair each daily price's features with the next day's date and, if known, its price."""
    return (
        with_daily_averages(with_return_features(daily))
        .withColumn("next", lead(struct("price_date", "price")).over(date_window()))
        .withColumn(
            "outcome", F.expr("if(next.price_date = price_date + 1, next.price, NULL)")
        )
        .selectExpr(
            "coin_id",
            "price_date + 1 AS price_date",
            "price AS previous_price",
            "outcome AS price",
            "next IS NULL AS is_latest",
            "typical_move",
            "ln(outcome / price) / typical_move AS move",
            *(
                f"{_clip_move_sql(f'{expr} / typical_move')} AS {name}"
                for name, expr in _FEATURES.items()
            ),
        )
    )


def _fit(train_df: DataFrame, coverage: float) -> _Model:
    """Fit the regression and its interval. Predict no change if labels are absent or constant."""
    count, variance = train_df.selectExpr(
        "count(*)", f"var_pop({_clip_move_sql('move')})"
    ).first()
    if not variance:
        return _Model("0", -_MAX_MOVE, _MAX_MOVE)

    labelled = train_df.select(
        F.expr(f"{_clip_move_sql('move')} AS label"),
        array_to_vector(array(*_FEATURES)).alias("features"),
    )
    ridge = LinearRegression(
        regParam=_PRIOR_EXAMPLES / count,
        fitIntercept=False,
        standardization=False,
        solver="normal",
    )
    prediction_sql = linear_model_sql(
        list(_FEATURES), list(ridge.fit(labelled).coefficients)
    )

    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual_bounds = train_df.agg(
        percentile_approx(F.expr(f"move - ({prediction_sql})"), quantile_levels, 1000)
    )
    low, high = residual_bounds.first()[0]
    return _Model(prediction_sql, min(low, 0.0), max(high, 0.0))
