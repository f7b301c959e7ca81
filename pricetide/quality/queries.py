"""Entry points that run the data quality checks on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.prices import get_daily_prices
from pricetide.quality import catalog, feed, loads, stored
from pricetide.sources.datasets import Datasets


def newest_points_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently fetched feed rows.

    Ties are broken on every column, so the result is deterministic.
    """
    return feed.get_latest_rows(Datasets(spark, data_dir).points)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that the API revised between fetches.

    An insert-only load keeps the first version, so the stored values may be out of date.
    """
    return feed.find_price_revisions(Datasets(spark, data_dir).points)


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with a price per coin and date.

    Every date between a coin's first and last is included, even if it has no prices.
    """
    return feed.compute_hourly_coverage(Datasets(spark, data_dir).points)


def flat_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long streaks of stale quotes.

    A price that is unchanged for 24 consecutive ticks indicates a pegged coin or a stalled
    feed.
    """
    return feed.find_stale_quotes(Datasets(spark, data_dir).points)


def price_spike_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices above twice or below half the median of their neighbours.

    Up to five ticks on each side count as neighbours. A single spike distorts the long moving
    average for 21 rows.
    """
    return feed.detect_spikes(Datasets(spark, data_dir).points)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coins and points per day, week and month.

    The feed is scanned once. Estimates are typically within 1% of the true count;
    ``row_count`` is exact.
    """
    return feed.estimate_cardinality(Datasets(spark, data_dir).points)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price and typical price range per coin and month.

    The range spans the 5th to the 95th percentile of the raw rows, which makes it robust to
    outliers.
    """
    return feed.estimate_monthly_price_quantiles(Datasets(spark, data_dir).points)


def approx_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between event time and first fetch, per date.

    ``late_points`` is the exact number of prices that a two-day lookback would have missed.
    """
    return feed.estimate_arrival_delays(Datasets(spark, data_dir).points)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch completeness of each hourly run.

    A run continues when individual coins fail, so a successful run does not guarantee a complete
    load.
    """
    datasets = Datasets(spark, data_dir)
    return loads.audit_runs(datasets.runs, datasets.responses)


def fetch_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, fetched prices and new prices per hour.

    Runs request overlapping date ranges; this shows how much new data the refetching yields.
    """
    return loads.compute_fetch_overlap(Datasets(spark, data_dir).responses)


def known_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze daily prices against external reference prices.

    The status is ``ok`` if the prices match within 0.5%, and otherwise ``mismatch``, ``missing``
    or ``invalid``.
    """
    datasets = Datasets(spark, data_dir)
    return stored.check_known_prices(
        datasets.known_prices, get_daily_prices(datasets.bronze)
    )


def stored_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, non-positive prices and duplicates in the bronze, landing and warehouse tables.

    The tables have no key constraints, so a faulty load shows up here first.
    """
    datasets = Datasets(spark, data_dir)
    table_names = ("bronze_prices", "landing_prices", "warehouse_prices")
    return stored.profile_tables({name: datasets.read(name) for name in table_names})


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing prices that a merge on coin and date would discard.

    Once the key exists in the warehouse, later prices for that date are skipped. This is a dry run.
    """
    datasets = Datasets(spark, data_dir)
    return stored.count_merge_losses(datasets.landing, datasets.warehouse)


def bronze_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile backfilled bronze prices with hourly-loaded warehouse prices.

    The tables are loaded independently. A date matches if any warehouse price is within 0.5% of
    any bronze price.
    """
    datasets = Datasets(spark, data_dir)
    return stored.reconcile(datasets.bronze, datasets.warehouse)


def catalog_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins for which a lookup by name could be ambiguous.

    Names collide if they are equal after trimming spaces and lowercasing ASCII letters.
    """
    return catalog.find_name_collisions(Datasets(spark, data_dir).catalog)


def watchlist_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist IDs that are missing from the catalog and suggest corrections.

    Each unknown ID wastes one request per run. A suggested ID differs only in case or in leading
    and trailing spaces.
    """
    datasets = Datasets(spark, data_dir)
    return catalog.find_unknown_watchlist_ids(datasets.runs, datasets.catalog)


def catalog_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each coin list snapshot.

    Check this before treating a coin as delisted: coins on a malformed page are also missing from
    the snapshot.
    """
    return catalog.audit_snapshots(Datasets(spark, data_dir).catalog_pages)


def request_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose time range differs from the range planned for their run.

    A whole-hour offset suggests that a host computed midnight in its local time zone.
    """
    datasets = Datasets(spark, data_dir)
    return loads.find_shifted_bounds(datasets.runs, datasets.read("price_responses"))


def silver_distortion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how multiple bronze rows per date distort each coin's moving averages.

    Compares the silver long moving average with one computed from a single price per day, to show
    where compaction would change the result.
    """
    return stored.measure_average_distortion(Datasets(spark, data_dir).bronze)
