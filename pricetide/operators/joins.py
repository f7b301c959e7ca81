"""Joins between a large, possibly skewed DataFrame and one with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from pricetide.session import get_shuffle_partitions

_KEY_HASH = "_key_hash"
_MAX_PUSHDOWN_COINS = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with a lookup table, allowing hot keys in ``df`` to be split across tasks.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, adaptive query execution
    splits skewed partitions, but only when both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A lookup just aggregated by the join keys
    violates the first condition. Adding a hash of the keys as an extra join key satisfies both.
    """
    # Equal values of different types, such as int and bigint, hash differently.
    lookup_keys = (col(key).try_cast(df.schema[key].dataType) for key in keys)
    joined = df.withColumn(_KEY_HASH, xxhash64(*keys)).join(
        lookup_df.withColumn(_KEY_HASH, xxhash64(*lookup_keys)), [_KEY_HASH, *keys], how
    )
    lookup_columns = [
        name for name in joined.columns if name != _KEY_HASH and name not in df.columns
    ]
    return joined.select(*df.columns, *lookup_columns)


def semi_join_coins(df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Keep rows whose ``coin_id`` is in ``filter_df``, using filter pushdown for small id sets."""
    coins = filter_df.select("coin_id").dropna().distinct()
    coin_ids = [row.coin_id for row in coins.take(_MAX_PUSHDOWN_COINS + 1)]
    if len(coin_ids) <= _MAX_PUSHDOWN_COINS:
        return df.filter(col("coin_id").isin(coin_ids))
    return lookup_join(df, coins, ["coin_id"], "left_semi")


def salted_join(
    df: DataFrame, wide_df: DataFrame, key: str, rows_per_salt: int = 1_000
) -> DataFrame:
    """Inner-join narrow, distinct rows with one wide row per key, using salting.

    Spark detects skew from a join's input size, but here it is the output that is large. Each key
    is therefore salted in proportion to its row count, and its wide row is replicated per salt.
    """
    salt_counts = df.groupBy(key).agg(
        expr(f"ceil(count(*) / {rows_per_salt}) AS _salts")
    )
    salted = lookup_join(df, salt_counts, [key]).select(
        *df.columns, pmod(xxhash64(*df.columns), "_salts").alias("_salt")
    )
    replicated = wide_df.join(salt_counts, key).select(
        *wide_df.columns, expr("explode(sequence(0, _salts - 1)) AS _salt")
    )
    # Set the partition count explicitly, or Spark would coalesce the small input partitions.
    repartitioned = salted.repartition(
        get_shuffle_partitions(df.sparkSession), key, "_salt"
    )
    return repartitioned.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")
