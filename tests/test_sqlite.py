"""Tests for the SQLite connector and warehouse loads into a database accessible to all executors."""

import math
import sqlite3
from contextlib import closing
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id, unix_date
from pyspark.sql.types import StructType

from pricetide.folders import get_local_path
from pricetide.jobs import connector
from pricetide.jobs.queries import connector_warehouse_load
from pricetide.operators.merge import DAY_KEY, insert_missing
from pricetide.schemas import DATED_PRICES
from pricetide.session import run_concurrently
from pricetide.sources import sqlite
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    day,
    create_df,
    collect_rows,
    write_datasets,
)

STORED_ROWS = [(day(1), None, "a"), (None, 1.0, "a")]
BACKFILLED_ROWS = [(day(2), 2.0, "a"), (day(2), 2.0, "a"), (None, 1.0, "a")]
LANDED_ROWS = [(day(2), -3.0, "b")]


@pytest.fixture
def loads_dir(spark, tmp_path) -> str:
    return write_datasets(
        tmp_path,
        warehouse_prices=STORED_ROWS,
        bronze_prices=[(day(1), 9.0, "a"), *BACKFILLED_ROWS],
        landing_prices=[(day(2), 9.0, "a"), *LANDED_ROWS],
    )


@pytest.fixture
def options(tmp_path) -> dict[str, str]:
    return {
        "database": str(tmp_path / "prices.db"),
        "table": "prices",
        "rowsPerTask": "10",
    }


@pytest.fixture
def table(lake, options):
    return lake.with_table("warehouse", format="sqlite", options=options)["warehouse"]


def test_cluster_load_does_not_require_jdbc_url(spread_out, loads_dir):
    with mock.patch.object(spread_out.sparkContext, "master", "yarn"):
        assert_rows_equal(
            connector_warehouse_load(spread_out, loads_dir),
            STORED_ROWS + BACKFILLED_ROWS + LANDED_ROWS,
        )


def test_writes_work_from_any_thread_and_preserve_active_session(
    spark, spread_out, table
):
    run_concurrently(
        spark, lambda: table.append(create_df(spark, DATED_PRICES, STORED_ROWS))
    )
    df = create_df(spread_out, DATED_PRICES, LANDED_ROWS)
    jvm_session_cls = spark._jvm.org.apache.spark.sql.SparkSession
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    table.append(df)
    assert jvm_session_cls.active() == spark._jsparkSession
    assert_rows_equal(table.read(), STORED_ROWS + LANDED_ROWS)


def test_load_uses_jdbc_when_url_is_provided(spark, loads_dir):
    loaded_df = connector_warehouse_load(
        spark, loads_dir, connector.create_in_memory_database(spark)
    )
    assert "JDBCRelation" in loaded_df._jdf.queryExecution().toString()
    assert_rows_equal(loaded_df, STORED_ROWS + BACKFILLED_ROWS + LANDED_ROWS)


def test_cluster_with_only_remote_storage_requires_jdbc_url(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./a", tmp_path.as_uri()
    )
    assert get_local_path(spark, f"file://{tmp_path}/a b") == f"{tmp_path}/a b"
    with mock.patch.object(connector, "working_folder", return_value="viewfs://far/a"):
        assert connector.create_temp_target(spark)[0] == "jdbc"
        with mock.patch.object(spark.sparkContext, "master", "yarn"):
            with pytest.raises(RuntimeError, match="JDBC URL"):
                connector.create_temp_target(spark)


def test_prices_and_ids_round_trip_and_compare_exactly(spark, lake, options):
    prices = [5e-324, 0.1 + 0.2, -0.0, 2.0**62, math.nan, -math.inf, None]
    initial_rows = [(day(1), price, "a") for price in prices]
    coins = ["A", "a ", "a\0", "", "007", "NaN", "é😀" * 20_000]
    new_rows = [(day(1), 1.0, coin) for coin in coins]
    batches = [create_df(spark, DATED_PRICES, initial_rows)]
    connector.load_warehouse(lake, "sqlite", options, 'the "prices"', batches)

    lake.fill(landing=create_df(spark, DATED_PRICES, [(day(1), 9.0, "a"), *new_rows]))
    loaded_df = connector.load_warehouse(
        lake, "sqlite", options, 'the "prices"', batches
    )
    assert sorted(map(repr, collect_rows(loaded_df))) == sorted(
        map(repr, initial_rows + new_rows)
    )
    assert lake["landing"].read().isEmpty()


def test_extreme_dates_round_trip_and_are_not_reinserted(spark, table):
    epoch_days = [(-800_000,), (-141_432,), (-1,), (3_000_000,)]
    df = create_df(spark, "number int", epoch_days).selectExpr(
        "date_from_unix_date(number) AS price_date", "1D AS price", "'a' AS coin_id"
    )
    for _ in range(2):
        insert_missing(table, df, DAY_KEY)
    assert_rows_equal(table.read().select(unix_date("price_date")), epoch_days)


def test_reads_prune_to_batch_date_ranges_and_split_skewed_dates(spark, table):
    uniform_rows = [(day(n), 1.0, coin) for n in range(1, 99) for coin in "abcd"]
    rows = uniform_rows + [
        (date, float(n), "a") for n in range(40) for date in (day(4), None)
    ]
    table.append(create_df(spark, DATED_PRICES, rows).repartition(8))
    batch_df = create_df(
        spark, "price_date date", [(day(3),), (day(9),), (day(90),), (None,)]
    )
    expected_dates = {day(n) for n in (*range(3, 10), 90)}
    pruned_df = table.read_around(batch_df, "price_date")
    assert_rows_equal(pruned_df, [row for row in rows if row[0] in expected_dates])
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(
        table.read_around(batch_df.filter("price_date IS NULL"), "price_date"), []
    )
    for df in (pruned_df, table.read()):
        assert (
            max(
                size
                for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
            )
            <= 10
        )


def test_writes_are_idempotent_across_task_retries(table, options):
    batches = create_arrow_table(DATED_PRICES, BACKFILLED_ROWS).to_batches()
    writer = sqlite.SqliteSource(options).writer(
        StructType.fromDDL(DATED_PRICES), False
    )

    def yield_then_fail():
        yield from batches
        raise ConnectionError

    with mock.patch.object(sqlite, "TaskContext") as task_context:
        task_context.get().partitionId.return_value = 0
        with pytest.raises(ConnectionError):
            writer.write(yield_then_fail())
        for _ in range(2):
            writer.write(iter(batches))
    assert_rows_equal(table.read(), BACKFILLED_ROWS)


def test_failed_merge_leaves_landing_and_target_unchanged(spark, lake, table, options):
    table.append(create_df(spark, DATED_PRICES, STORED_ROWS))
    with closing(sqlite3.connect(options["database"])) as conn:
        abort_sql = "SELECT RAISE(ABORT, 'closed for inserts')"
        conn.execute(
            f"CREATE TRIGGER closed BEFORE INSERT ON prices BEGIN {abort_sql}; END"
        )
    lake.fill(landing=create_df(spark, DATED_PRICES, LANDED_ROWS))
    with pytest.raises(Exception, match="closed for inserts"):
        connector.load_warehouse(lake, "sqlite", options, "prices", [])
    assert_rows_equal(
        lake["landing"].read().select("price_date", "price", "coin_id"), LANDED_ROWS
    )
    assert_rows_equal(table.read(), STORED_ROWS)


def test_table_with_mismatched_schema_is_rejected_and_not_overwritten(
    spark, table, options
):
    with closing(sqlite3.connect(options["database"])) as conn:
        conn.execute("CREATE TABLE prices (price_date TEXT, price REAL, coin_id TEXT)")
    with pytest.raises(Exception, match="has no column price_date UNIX_DATE"):
        table.prepare()
    with pytest.raises(Exception, match="only adds rows"):
        table.overwrite(create_df(spark, DATED_PRICES, LANDED_ROWS))
