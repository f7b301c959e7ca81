"""Data quality checks for coin IDs and names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from pricetide.functions.payloads import parse_catalog_items, extract_entry_id
from pricetide.functions.text import normalize_text, parse_coin_list
from pricetide.operators.joins import lookup_join


def find_name_collisions(catalog: DataFrame) -> DataFrame:
    """Return coins with duplicate names, ignoring case and leading or trailing spaces."""
    normalized = catalog.select(
        "coin_id", "coin_name", normalize_text("coin_name").alias("name_key")
    )
    normalized = normalized.filter("name_key <> ''")
    name_counts = normalized.groupBy("name_key", "coin_name").agg(
        expr("count(*) AS exact_coins")
    )
    duplicate_keys = (
        name_counts.groupBy("name_key")
        .agg(expr("sum(exact_coins) AS similar_coins"))
        .filter("similar_coins > 1")
    )
    collisions = lookup_join(normalized, duplicate_keys, ["name_key"])
    return lookup_join(collisions, name_counts, ["name_key", "coin_name"])


def find_unknown_watchlist_ids(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return watchlist coin IDs missing from the catalog, with a suggested match if one exists."""
    listed_ids = (
        runs.select(
            "watchlist_id", explode(parse_coin_list("coin_list")).alias("listed_id")
        )
        .groupBy("listed_id")
        .agg(
            expr("count(*) AS run_count"),
            expr("count(DISTINCT watchlist_id) AS watchlist_count"),
        )
    )
    unknown_ids = listed_ids.join(
        catalog.selectExpr("coin_id AS listed_id"), "listed_id", "left_anti"
    )
    suggestions = catalog.groupBy(normalize_text("coin_id").alias("id_key")).agg(
        expr("min(coin_id) AS suggested_id")
    )
    normalized_ids = unknown_ids.withColumn("id_key", normalize_text("listed_id"))
    return lookup_join(normalized_ids, suggestions, ["id_key"], "left").drop("id_key")


def audit_snapshots(pages: DataFrame) -> DataFrame:
    """Compute page and entry quality metrics per snapshot.

    Without this audit, coins on a malformed page would appear to be delisted.
    """
    items = pages.select(
        "snapshot_date", explode(array(parse_catalog_items("body"))).alias("items")
    )
    return (
        items.selectExpr(
            "snapshot_date", "items IS NULL AS unreadable", "posexplode_outer(items)"
        )
        .withColumn("coin_id", extract_entry_id("col"))
        .groupBy("snapshot_date")
        .agg(
            expr("count_if(pos IS NULL OR pos = 0) AS page_count"),
            expr("count_if(unreadable) AS unreadable_pages"),
            expr("count(pos) - count(coin_id) AS items_without_id"),
            expr("count(coin_id) - count(DISTINCT coin_id) AS repeated_entries"),
            expr("count(DISTINCT coin_id) AS coin_count"),
        )
    )
