"""Market-wide analytics: breadth, top movers and return similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from pricetide.operators.averages import with_signals
from pricetide.operators.components import assign_coin_groups
from pricetide.operators.prices import get_daily_prices, first_tick_per_day, with_growth
from pricetide.operators.similarity import find_spanning_edges, find_similar_pairs
from pricetide.operators.vectors import build_daily_vectors
from pricetide.workspace import materialize

SIMILARITY_THRESHOLD = 0.9
# With fewer days of non-zero returns, two coins can appear similar by chance.
MIN_MOVING_DAYS = 20


def build_unified_history(
    points: DataFrame, bronze: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Return one price per coin and date from the most precise source available."""
    sources = {
        "price_points": first_tick_per_day(points),
        "bronze_prices": get_daily_prices(bronze),
        "warehouse_prices": get_daily_prices(warehouse),
    }
    candidates, *fallbacks = (
        daily_prices.selectExpr("coin_id", "price_date", "price", f"{rank} AS rank")
        for rank, daily_prices in enumerate(sources.values())
    )
    for fallback in fallbacks:
        candidates = candidates.unionByName(fallback)
    return candidates.groupBy("coin_id", "price_date").agg(
        expr("min_by(price, rank) AS price"),
        lit(list(sources))[F.min("rank")].alias("source_table"),
        expr("int(count(*)) AS source_count"),
    )


def compute_market_breadth(daily_prices: DataFrame) -> DataFrame:
    """Count uptrending coins, downtrending coins and crossover signals per date."""
    return (
        with_signals(daily_prices)
        .groupBy("price_date")
        .agg(
            expr("count(*) AS coin_count"),
            expr("count_if(side > 0) AS rising_coins"),
            expr("count_if(side < 0) AS falling_coins"),
            expr("count_if(signal = 'BUY') AS buy_signals"),
            expr("count_if(signal = 'SELL') AS sell_signals"),
        )
    )


def rank_top_movers(
    daily_prices: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the top gainers and losers per date. Each task keeps its top N before the shuffle."""
    rank_window = Window.partitionBy("price_date", "direction").orderBy(
        expr("if(growth > 1, -growth, growth)"), "coin_id"
    )
    return (
        with_growth(daily_prices)
        .filter("growth <> 1")
        .withColumn("direction", expr("if(growth > 1, 'up', 'down')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(catalog, "coin_id", "left")
        .select(
            "price_date",
            "direction",
            "place",
            "coin_id",
            "coin_name",
            "price",
            "growth",
        )
    )


def _build_return_vectors(daily_prices: DataFrame) -> DataFrame:
    """Build vectors of non-zero log returns for coins with at least ``MIN_MOVING_DAYS`` of them."""
    price_changes = with_growth(daily_prices).filter("growth <> 1")
    vectors = build_daily_vectors(price_changes, "ln(growth)").filter(
        f"size(days) >= {MIN_MOVING_DAYS}"
    )
    return materialize(vectors, "return-vectors")


def find_similar_coins(
    daily_prices: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find coin pairs whose returns have cosine similarity >= ``threshold``. May miss a few."""
    return find_similar_pairs(_build_return_vectors(daily_prices), threshold)


def find_comoving_groups(
    daily_prices: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find exact connected components of coins with return cosine similarity >= ``threshold``."""
    vectors = _build_return_vectors(daily_prices)
    return assign_coin_groups(
        vectors.select("coin_id"), find_spanning_edges(vectors, threshold)
    )
