"""Parse raw coin list pages into catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from pricetide.functions.payloads import parse_catalog_items, extract_entry_id


def parse_catalog_entries(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per object with a string ID, with its page and position."""
    items = pages.select(
        "snapshot_date",
        "page_id",
        posexplode(parse_catalog_items("body")).alias("position", "item"),
    )
    return (
        items.withColumn("coin_id", extract_entry_id("item"))
        .filter("coin_id IS NOT NULL")
        .selectExpr("* EXCEPT (item)", "item.symbol", "item.name AS coin_name")
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is not a JSON array."""
    return pages.filter(parse_catalog_items("body").isNull())


def get_current_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of the latest non-empty snapshot and of any later snapshots.

    The latest snapshot almost always has entries, in which case older pages are not parsed.
    """
    latest_date = pages.agg(F.max("snapshot_date")).first()[0]
    if parse_catalog_entries(
        pages.filter(col("snapshot_date") == latest_date)
    ).isEmpty():
        latest_date = (
            parse_catalog_entries(pages).agg(F.max("snapshot_date")).first()[0]
        )
    return pages.filter(col("snapshot_date") >= latest_date) if latest_date else pages


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by snapshot and coin, keeping the last by page ID and position."""
    return (
        entries.groupBy("coin_id", "snapshot_date")
        .agg(expr("max(struct(page_id, position, symbol, coin_name)) AS entry"))
        .select("coin_id", "entry.symbol", "entry.coin_name", "snapshot_date")
    )


def find_coin_ids(pages: DataFrame, coin_name: str) -> DataFrame:
    """Return the IDs of the current entries (zero or more) with exactly this display name."""
    entries = parse_catalog_entries(get_current_pages(pages))
    return entries.filter(col("coin_name") == coin_name).select("coin_id")
