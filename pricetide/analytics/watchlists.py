"""Watchlist analytics. ``members`` has one row per ``watchlist_id`` and ``coin_id``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, product

from pricetide.functions.aggregates import closing_tick
from pricetide.functions.times import DAY_MS, HOUR_MS, time_bucket_index
from pricetide.operators.joins import lookup_join, salted_join
from pricetide.operators.prices import filter_valid_points, with_growth
from pricetide.operators.vectors import Tile, compare_in_tiles, build_daily_vectors
from pricetide.workspace import materialize

STALE_AFTER_MS = 3 * HOUR_MS
INDEX_BASE = 100
MIN_OVERLAP_DAYS = 20
MEMBERS_PER_BLOCK = 500


def build_dashboard(
    members: DataFrame, points: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each member's name, latest price, 24-hour growth and staleness flag."""
    valid_points = filter_valid_points(points)
    time_bounds = materialize(_get_quote_time_bounds(valid_points), "quote-times")
    quotes = (
        lookup_join(valid_points, time_bounds, ["coin_id"])
        .filter(
            f"epoch_ms = latest_ms OR epoch_ms BETWEEN search_from_ms AND latest_ms - {DAY_MS}"
        )
        .groupBy("coin_id", "latest_ms", expr("epoch_ms = latest_ms AS is_latest"))
        .agg(closing_tick().alias("tick"))
        .groupBy("coin_id", "latest_ms")
        .agg(
            expr("max(tick.price) FILTER (WHERE is_latest) AS latest_price"),
            expr("max(tick.price) FILTER (WHERE NOT is_latest) AS earlier_price"),
        )
    )
    named_members = lookup_join(
        members, catalog.select("coin_id", "coin_name"), ["coin_id"], "left"
    )
    return (
        lookup_join(named_members, quotes, ["coin_id"], "left")
        .withColumn("feed_ms", time_bounds.agg(F.max("latest_ms")).scalar())
        .selectExpr(
            "* EXCEPT (earlier_price, feed_ms)",
            "latest_price / earlier_price AS growth_24h",
            f"(feed_ms - latest_ms > {STALE_AFTER_MS}) IS NOT FALSE AS stale",
        )
    )


def _get_quote_time_bounds(valid_points: DataFrame) -> DataFrame:
    """Return each coin's latest timestamp and a lower bound for the tick 24 hours earlier."""
    daily_bounds = valid_points.groupBy(
        "coin_id", time_bucket_index("epoch_ms", DAY_MS).alias("day")
    ).agg(expr("min(epoch_ms) AS open_ms"), expr("max(epoch_ms) AS close_ms"))
    lookback_close_sql = (
        f"max(close_ms) FILTER (WHERE close_ms <= latest_ms - {DAY_MS})"
    )
    return (
        daily_bounds.withColumn(
            "latest_ms", F.max("close_ms").over(Window.partitionBy("coin_id"))
        )
        .groupBy("coin_id", "latest_ms")
        .agg(expr(f"coalesce({lookback_close_sql}, min(open_ms)) AS search_from_ms"))
    )


def compute_equal_weight_index(
    members: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Compute an equal-weight index for each watchlist, rebalanced daily."""
    growth_vectors = build_daily_vectors(
        with_growth(daily_prices).filter("growth IS NOT NULL"), "growth"
    )
    cumulative_window = Window.partitionBy("watchlist_id").orderBy("price_date")
    return (
        salted_join(members, growth_vectors, "coin_id")
        .selectExpr("watchlist_id", "inline(arrays_zip(days, values)) AS (day, growth)")
        .groupBy("watchlist_id", expr("date_from_unix_date(day) AS price_date"))
        .agg(expr("int(count(*)) AS coin_count"), expr("avg(growth) AS mean_growth"))
        .withColumn(
            "index_level", INDEX_BASE * product("mean_growth").over(cumulative_window)
        )
    )


def compute_correlations(
    members: DataFrame, daily_prices: DataFrame, block_members: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Compute the correlation of daily returns for each member pair with enough overlapping days.

    A coin's returns are shuffled once per watchlist rather than once per pair, and very large
    watchlists are split across multiple tasks.
    """
    returns = build_daily_vectors(
        with_growth(daily_prices).filter("growth IS NOT NULL"), "growth - 1"
    )
    returns = returns.filter(f"size(days) >= {MIN_OVERLAP_DAYS}")
    block_counts = members.groupBy("watchlist_id").agg(
        expr(f"ceil(count(*) / {block_members}) AS block_count")
    )
    return compare_in_tiles(
        salted_join(
            lookup_join(members, block_counts, ["watchlist_id"]), returns, "coin_id"
        ),
        ["watchlist_id"],
        _correlate_tile,
        "watchlist_id bigint, coin_a string, coin_b string, shared_days int, correlation double",
    )


def _correlate_tile(tile: Tile) -> Iterator[dict]:
    for row_idx in range(len(tile.values)):
        candidate_mask = (
            tile.in_second_block
            if tile.in_first_block[row_idx]
            else tile.in_first_block
        )
        pair_indices = row_idx + 1 + np.flatnonzero(candidate_mask[row_idx + 1 :])
        day_mask = tile.present[row_idx]
        pair_indices = pair_indices[
            (tile.present[pair_indices] & day_mask).sum(axis=1) >= MIN_OVERLAP_DAYS
        ]
        if not len(pair_indices):
            continue
        overlap_mask = tile.present[np.ix_(pair_indices, day_mask)]
        centered_a = _center_masked_rows(tile.values[row_idx, day_mask], overlap_mask)
        centered_b = _center_masked_rows(
            tile.values[np.ix_(pair_indices, day_mask)], overlap_mask
        )
        norm_product = np.linalg.norm(centered_a, axis=1) * np.linalg.norm(
            centered_b, axis=1
        )
        correlation = (centered_a * centered_b).sum(axis=1) / np.where(
            norm_product > 0, norm_product, 1
        )
        yield {
            "watchlist_id": tile.rows["watchlist_id"].take(pair_indices),
            "coin_a": tile.coin_ids(np.full(len(pair_indices), row_idx)),
            "coin_b": tile.coin_ids(pair_indices),
            "shared_days": overlap_mask.sum(axis=1),
            "correlation": pa.array(correlation.clip(-1, 1), mask=norm_product == 0),
        }


def _center_masked_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center each row where ``mask`` is true. Other cells and constant rows are exactly 0."""
    row_min = np.where(mask, values, np.inf).min(axis=1, keepdims=True)
    shifted = np.where(mask, values - row_min, 0)
    return np.where(mask, shifted - shifted.mean(axis=1, keepdims=True, where=mask), 0)
