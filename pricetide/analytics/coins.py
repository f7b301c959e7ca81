"""Track changes to coin ids, symbols and names across catalog snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, lag, lead, struct

from pricetide.operators.components import assign_coin_groups
from pricetide.operators.joins import lookup_join
from pricetide.sources.catalog_pages import parse_catalog_entries, deduplicate_entries
from pricetide.workspace import materialize


def build_name_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name over consecutive snapshots."""
    listings = materialize(
        deduplicate_entries(parse_catalog_entries(pages)), "listings"
    )
    # The unpartitioned window is safe because there is only one row per date.
    snapshots = (
        listings.select("snapshot_date")
        .distinct()
        .withColumn(
            "next_snapshot", lead("snapshot_date").over(Window.orderBy("snapshot_date"))
        )
    )

    coin_window = Window.partitionBy("coin_id").orderBy("snapshot_date")
    expected = lag(struct("next_snapshot", "symbol", "coin_name")).over(coin_window)
    is_same_version = expected.eqNullSafe(
        struct("snapshot_date", "symbol", "coin_name")
    )
    return (
        lookup_join(listings, snapshots, ["snapshot_date"])
        .withColumn("opens_version", ~is_same_version)
        .withColumn("version", count_if("opens_version").over(coin_window))
        .groupBy("coin_id", "version", "symbol", "coin_name")
        .agg(
            expr("min(snapshot_date) AS valid_from"),
            expr("max_by(next_snapshot, snapshot_date) AS valid_to"),
        )
        .select("coin_id", "valid_from", "valid_to", "symbol", "coin_name")
    )


def find_identity_groups(pages: DataFrame) -> DataFrame:
    """Group coin ids that have ever had the same symbol and name."""
    labels = (
        deduplicate_entries(parse_catalog_entries(pages))
        .drop("snapshot_date")
        .distinct()
    )
    labels = materialize(labels, "coin-labels")
    complete_labels = labels.filter("symbol <> '' AND coin_name <> ''")
    # Linking each id to its label's minimum id gives the same components as linking all pairs.
    min_ids = (
        complete_labels.groupBy("symbol", "coin_name")
        .agg(expr("min(coin_id) AS coin_a"), expr("count(*) AS ids"))
        .filter("ids > 1")
    )
    edges = lookup_join(complete_labels, min_ids, ["symbol", "coin_name"])
    return assign_coin_groups(
        labels.select("coin_id").distinct(),
        edges.selectExpr("coin_a", "coin_id AS coin_b"),
    )
