"""Load the coin list and sync the stored catalog with it."""

from pyspark.sql import DataFrame

from pricetide.jobs.intake import set_aside
from pricetide.sources.catalog_pages import (
    parse_catalog_entries,
    get_current_pages,
    deduplicate_entries,
    unreadable_pages,
)
from pricetide.sources.lake import Lake


def load_catalog(lake: Lake, pages: DataFrame) -> DataFrame:
    """Return one row per coin from the latest snapshot, and quarantine its malformed pages."""
    current_pages = get_current_pages(pages)
    set_aside(lake, "unreadable_pages", unreadable_pages(current_pages), "page_id")
    return deduplicate_entries(parse_catalog_entries(current_pages))


def compare_catalogs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return every coin in either catalog with its current values and its ``change_type``."""
    previous = existing.selectExpr("coin_id", "struct(symbol, coin_name) AS before")
    current = incoming.selectExpr("coin_id", "struct(symbol, coin_name) AS now")
    return previous.join(current, "coin_id", "full").selectExpr(
        "coin_id",
        "coalesce(now, before).symbol AS symbol",
        "coalesce(now, before).coin_name AS coin_name",
        """CASE
            WHEN before IS NULL THEN 'new'
            WHEN now IS NULL THEN 'delisted'
            WHEN now.symbol <=> before.symbol AND now.coin_name <=> before.coin_name THEN 'same'
            ELSE 'changed' END AS change_type""",
    )


def update_catalog(lake: Lake, pages: DataFrame) -> DataFrame:
    """Insert new coins, update changed ones, and flag delisted ones without deleting them."""
    catalog = lake["catalog"]
    incoming = load_catalog(lake, pages)
    if catalog.exists():
        catalog.rewrite(compare_catalogs(catalog.read(), incoming))
    else:
        catalog.append(compare_catalogs(incoming.limit(0), incoming))
    return catalog.read()
