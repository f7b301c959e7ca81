"""Readers for a directory of input datasets, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.sources.tables import Table


@dataclass(frozen=True)
class Datasets:
    """Reader that loads the datasets in a directory on demand, using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        """Return the table for a dataset listed in :data:`pricetide.schemas.DATASETS`."""
        path = f"{self.folder}/{name}.parquet"
        return Table(self.spark, path=path, schema=schemas.DATASETS[name])

    def read(self, name: str) -> DataFrame:
        """Read the named dataset as a DataFrame."""
        return self.table(name).read()

    @property
    def points(self) -> DataFrame:
        """The raw intraday price feed."""
        return self.read("price_points")

    @property
    def responses(self) -> DataFrame:
        """Raw price API responses, repartitioned if needed for parallel parsing."""
        return repartition_responses(self.read("price_responses"))

    @property
    def runs(self) -> DataFrame:
        """The parameters of the hourly runs."""
        return self.read("load_runs")

    @property
    def requests(self) -> DataFrame:
        """Manually entered backfill requests."""
        return self.read("backfill_requests")

    @property
    def bronze(self) -> DataFrame:
        """The backfilled prices."""
        return self.read("bronze_prices")

    @property
    def landing(self) -> DataFrame:
        """Hourly prices staged in the landing table and not yet merged."""
        return self.read("landing_prices")

    @property
    def warehouse(self) -> DataFrame:
        """Prices merged into the warehouse by the hourly load."""
        return self.read("warehouse_prices")

    @property
    def catalog_pages(self) -> DataFrame:
        """Raw snapshots of the coin list."""
        return self.read("catalog_pages")

    @property
    def catalog(self) -> DataFrame:
        """The stored coin catalog."""
        return self.read("coin_catalog")

    @property
    def known_prices(self) -> DataFrame:
        """Reference prices from an external source."""
        return self.read("known_prices")


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition responses to the default parallelism if the scan has fewer partitions.

    Bodies compress well and are expensive to parse, so even small files can be CPU-intensive.
    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() >= parallelism:
        return responses
    return responses.repartition(parallelism, "response_id")
