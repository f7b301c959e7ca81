"""Load a warehouse table in a database or other external store through a Spark connector."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.folders import get_local_path
from pricetide.jobs.hourly import merge_landing
from pricetide.operators.merge import DAY_KEY, insert_missing
from pricetide.session import is_local_mode
from pricetide.sources.lake import Lake, unique_table_name
from pricetide.workspace import working_folder


def load_warehouse(
    lake: Lake,
    connector: str,
    options: Mapping[str, str],
    table_name: str,
    price_batches: Sequence[DataFrame],
) -> DataFrame:
    """Merge each price batch and then the landing table into the target, and return the target.

    The target is created if it is missing, and merges are insert-only. Each batch inserts all its
    rows whose coin and date are not yet in the target, and reads only its own dates from the
    target. The landing table is cleared once its merge has succeeded.
    """
    table_option = "dbtable" if connector == "jdbc" else "table"
    lake = lake.with_table(
        "warehouse", format=connector, options={**options, table_option: table_name}
    )
    target = lake["warehouse"]
    target.prepare()
    for prices in price_batches:
        insert_missing(target, prices.select("price_date", "price", "coin_id"), DAY_KEY)
    return (
        merge_landing(lake["landing"], target)
        if lake["landing"].exists()
        else target.read()
    )


def create_temp_target(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Return the connector and options for an empty database that lasts until the application ends.

    Uses a SQLite database in the shared folder, where every executor can open it. SQLite does not
    work on remote storage, so in that case it falls back to :func:`create_in_memory_database`.
    """
    if folder := get_local_path(spark, working_folder(spark, "database")):
        return "sqlite", {"database": f"{folder}/warehouse.db"}
    return "jdbc", {"url": create_in_memory_database(spark)}


def create_in_memory_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new, empty in-memory database for test runs.

    It uses the embedded Derby engine that ships with Spark and is visible only to this process.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "Give the JDBC URL of a database that all executors can reach."
        )
    # By default, Derby writes a log file to the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:{unique_table_name('warehouse')};create=true"
