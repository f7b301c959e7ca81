"""Intraday analytics. Functions take raw feed rows.

The feed can be heavily skewed toward one coin, so no window here spans all ticks of a hot coin.
Work is partitioned by coin and day, or runs on hourly or daily aggregates per coin.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    last,
    lead,
    sequence,
    struct,
)

from pricetide.functions.aggregates import closing_tick, first_by
from pricetide.functions.times import (
    DAY_MS,
    HOUR_MS,
    explode_calendar_periods,
    midnight_ms,
    next_boundary_ms,
    time_bucket_index,
)
from pricetide.operators.candles import CANDLE_PRICES, merge_candles, ticks_to_candles
from pricetide.operators.joins import lookup_join, semi_join_coins
from pricetide.operators.prices import deduplicate_ticks, filter_valid_points
from pricetide.operators.series import partition_by_coin
from pricetide.operators.time_frames import with_time_window_averages

# Maximum time a quote is forward-filled when no newer one arrives.
QUOTE_TTL_MS = 48 * HOUR_MS
# Maximum age of a lead coin quote used as a conversion rate.
RATE_TTL_MS = 2 * HOUR_MS


def compute_time_window_averages(
    points: DataFrame, window_days: tuple[int, ...] = (5, 20)
) -> DataFrame:
    """Return each tick with its mean price and tick count over each trailing N * 24-hour window.

    Non-skewed coins are shuffled once. Only hot coins are split across tasks by day.
    """
    feed = partition_by_coin(points)
    averages = with_time_window_averages(
        deduplicate_ticks(feed.whole_coins), window_days, feed.last_ms
    )
    if feed.hot_coins is None:
        return averages
    return averages.unionByName(
        with_time_window_averages(
            deduplicate_ticks(feed.hot_coins), window_days, feed.last_ms
        )
    )


def build_candles(points: DataFrame) -> DataFrame:
    """Build daily OHLC candles, plus weekly and monthly candles rolled up from them."""
    daily_candles = merge_candles(
        ticks_to_candles(deduplicate_ticks(points)), "coin_id", "price_date"
    )
    group_keys = ("coin_id", "period_kind", "period_start")
    return merge_candles(
        daily_candles.select("*", explode_calendar_periods("price_date")), *group_keys
    ).selectExpr(
        *group_keys,
        *CANDLE_PRICES,
        "price_sum / tick_count AS mean_price",
        "tick_count",
    )


def _forward_fill_quotes(points: DataFrame, step_ms: int) -> DataFrame:
    """Forward-fill the latest unexpired quote to each ``grid_ms``, a multiple of ``step_ms``."""
    last_tick_per_step = (
        filter_valid_points(points)
        .groupBy(next_boundary_ms("epoch_ms", step_ms).alias("first_ms"), "coin_id")
        .agg(closing_tick().alias("tick"))
        .selectExpr("coin_id", "first_ms", "tick.epoch_ms AS tick_ms", "tick.price")
    )
    replaced_ms = lead("first_ms").over(
        Window.partitionBy("coin_id").orderBy("first_ms")
    )
    last_ms = f"least(replaced_ms - 1, tick_ms + {QUOTE_TTL_MS})"
    return last_tick_per_step.withColumn("replaced_ms", replaced_ms).selectExpr(
        "coin_id",
        f"explode(sequence(first_ms, {last_ms}, {step_ms})) AS grid_ms",
        "tick_ms",
        "price",
        "replaced_ms IS NULL AS is_last_tick",
    )


def resample_hourly(points: DataFrame) -> DataFrame:
    """Forward-fill hourly prices between each coin's first and last tick, up to the quote TTL."""
    return (
        _forward_fill_quotes(points, HOUR_MS)
        .filter("NOT is_last_tick OR grid_ms = tick_ms")
        .selectExpr("coin_id", "grid_ms AS hour_ms", "tick_ms", "price")
    )


def compare_day_start_prices(
    reference_prices: DataFrame, points: DataFrame
) -> DataFrame:
    """Join each reference price to the tick as of the start of its date and compute their ratio."""
    day_starts = reference_prices.withColumn("grid_ms", midnight_ms("price_date"))
    bounds = day_starts.agg(F.min("grid_ms") - QUOTE_TTL_MS, F.max("grid_ms")).first()
    points_in_range = points.filter(col("epoch_ms").between(*bounds))
    quotes = _forward_fill_quotes(
        semi_join_coins(points_in_range, reference_prices), DAY_MS
    )
    return lookup_join(day_starts, quotes, ["coin_id", "grid_ms"], "left").selectExpr(
        "check_id",
        "coin_id",
        "price_date",
        "tick_ms",
        "price",
        "quoted_price / price quote_ratio",
    )


def compute_time_weighted_prices(points: DataFrame) -> DataFrame:
    """Compute each coin's daily time-weighted average price (TWAP)."""
    coin_day_window = Window.partitionBy("coin_id", "day").orderBy("epoch_ms")
    daily_summary = (
        deduplicate_ticks(points)
        .withColumn("day", time_bucket_index("epoch_ms", DAY_MS))
        .withColumn(
            "stood_ms", lead("epoch_ms").over(coin_day_window) - col("epoch_ms")
        )
        .groupBy("coin_id", "day")
        .agg(
            expr("min(epoch_ms) AS open_ms"),
            expr("max(epoch_ms) AS close_ms"),
            expr("max_by(price, epoch_ms) AS close_price"),
            expr("coalesce(sum(price * stood_ms), 0) AS price_ms"),
        )
    )
    # Closing quotes are not weighted yet. Carry each forward until the next open or its expiry.
    next_open_ms = lead("open_ms").over(Window.partitionBy("coin_id").orderBy("day"))
    expiry_ms = expr(
        f"least(coalesce(next_open_ms, close_ms), close_ms + {QUOTE_TTL_MS})"
    )
    return (
        daily_summary.withColumn("next_open_ms", next_open_ms)
        .withColumn("end_ms", expiry_ms)
        .withColumn(
            "on_day", explode(sequence("day", time_bucket_index("end_ms", DAY_MS)))
        )
        .selectExpr(
            "coin_id",
            "date_from_unix_date(on_day) AS price_date",
            f"least(end_ms, (on_day + 1) * {DAY_MS}) - greatest(close_ms, on_day * {DAY_MS})"
            " AS closing_ms",
            "closing_ms + if(on_day = day, close_ms - open_ms, 0) AS part_ms",
            "closing_ms * close_price + if(on_day = day, price_ms, 0) AS part_price_ms",
        )
        .filter("part_ms > 0")
        .groupBy("coin_id", "price_date")
        .agg(
            expr("sum(part_ms) AS covered_ms"),
            expr("sum(part_price_ms) / sum(part_ms) AS weighted_price"),
        )
    )


def convert_to_lead_coin(points: DataFrame, lead_coin_id: str) -> DataFrame:
    """Divide all other coins' prices by the lead coin's price as of each tick.

    The rate is looked up once per distinct timestamp, partitioned by hour. Partition size is
    therefore bounded by the milliseconds in an hour, regardless of the number of coins.
    """
    is_lead = col("coin_id") == lead_coin_id
    lead_ticks = deduplicate_ticks(points.filter(is_lead)).withColumn(
        "hour", time_bucket_index("epoch_ms", HOUR_MS)
    )
    lead_ticks = lead_ticks.selectExpr(
        "hour", "epoch_ms", "struct(epoch_ms, price) AS rate"
    )
    carryover_rates = (
        lead_ticks.groupBy("hour")
        .agg(expr("max(rate) AS rate"))
        .selectExpr(
            f"explode(sequence(hour + 1, hour + {RATE_TTL_MS // HOUR_MS})) AS hour",
            "rate.epoch_ms",
            "rate",
        )
    )
    other_points = filter_valid_points(points.filter(~is_lead))
    timestamps = (
        other_points.select("epoch_ms")
        .distinct()
        .withColumn("hour", time_bucket_index("epoch_ms", HOUR_MS))
    )

    as_of_window = Window.partitionBy("hour").orderBy("epoch_ms", col("rate").isNull())
    rates = (
        lead_ticks.unionByName(carryover_rates)
        .unionByName(timestamps, allowMissingColumns=True)
        .withColumn("latest", last("rate", ignorenulls=True).over(as_of_window))
        .filter(f"rate IS NULL AND epoch_ms - latest.epoch_ms <= {RATE_TTL_MS}")
        .selectExpr(
            "epoch_ms", "latest.epoch_ms AS lead_ms", "latest.price AS lead_price"
        )
    )
    ticks_with_rates = lookup_join(
        deduplicate_ticks(other_points), rates, ["epoch_ms"], "left"
    )
    return ticks_with_rates.withColumn("price_in_lead", expr("price / lead_price"))


def downsample(points: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Keep each coin's first, last, lowest and highest tick per equal-width time bucket.

    These four points preserve the shape of the full line chart (Jugel et al., "M4", 2014).
    """
    time_spans = (
        filter_valid_points(points)
        .groupBy("coin_id")
        .agg(
            expr("min(epoch_ms) AS first_ms"),
            expr("max(epoch_ms) - min(epoch_ms) + 1 AS span_ms"),
        )
    )
    m4_ticks = array(
        expr(
            "named_struct('epoch_ms', min(epoch_ms), 'price', min_by(price, epoch_ms))"
        ),
        expr(
            "named_struct('epoch_ms', max(epoch_ms), 'price', max_by(price, epoch_ms))"
        ),
        *(
            struct(
                extreme["epoch_ms"].alias("epoch_ms"), extreme["price"].alias("price")
            )
            for extreme in (
                first_by("price", "epoch_ms"),
                first_by("-price", "epoch_ms", "price"),
            )
        ),
    )
    return (
        lookup_join(deduplicate_ticks(points), time_spans, ["coin_id"])
        .groupBy(
            "coin_id",
            expr(f"int({num_buckets} * (epoch_ms - first_ms) div span_ms) slice_no"),
        )
        .agg(array_distinct(m4_ticks).alias("kept"))
        .selectExpr("coin_id", "slice_no", "inline(kept)")
        .select("coin_id", "epoch_ms", "slice_no", "price")
    )
