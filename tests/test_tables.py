"""Tests for each table storage type and for key-based merges (upsert and insert-only)."""

import dataclasses
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, when

from pricetide.jobs.bronze import compact
from pricetide.operators.merge import DAY_KEY, insert_missing, upsert
from pricetide.schemas import DATED_PRICES
from pricetide.sources.lake import BY_MONTH, Lake, unique_table_name
from pricetide.sources.tables import Table
from pricetide.workspace import ScratchSpace, materialize, get_shared_folder
from tests.support import assert_rows_equal, day, create_df

ROWS = [(day(1), 100.0, "a"), (day(40), 200.0, "a"), (None, 7.0, "a")]


@pytest.fixture(
    params=["managed", "external", "partitioned folder", "partitioned managed"]
)
def table(request, spark, tmp_path) -> Table:
    name = unique_table_name("test")
    path = str(tmp_path / "table")
    table_configs = {
        "managed": {"name": name},
        "external": {"name": name, "path": path},
        "partitioned folder": {
            "path": path,
            "schema": DATED_PRICES,
            "partitioning": BY_MONTH,
        },
        "partitioned managed": {"name": name, "partitioning": BY_MONTH},
    }
    table = Table(spark, **table_configs[request.param])
    assert not table.exists()
    table.append(create_df(spark, DATED_PRICES, ROWS))
    return table


def test_truncate_preserves_table_and_schema(spark, table):
    table.truncate()
    assert table.read().columns == ["price_date", "price", "coin_id"]
    table.append(create_df(spark, DATED_PRICES, ROWS[:1]))
    assert_rows_equal(table.read(), ROWS[:1])


def test_overwrite_replaces_rows_and_schema(spark, table):
    table = dataclasses.replace(table, schema=None)
    table.overwrite(
        create_df(spark, "price_date date, note string", [(day(90), "new")])
    )
    assert_rows_equal(table.read(), [(day(90), "new")])


def test_upsert_replaces_only_matching_keys_and_allows_later_appends(spark, table):
    changes = [(day(1), 101.0, "a"), (day(2), 5.0, "b")]
    upsert(table, create_df(spark, DATED_PRICES, changes), DAY_KEY)
    table.append(create_df(spark, DATED_PRICES, [(day(3), 1.0, "c")]))
    assert_rows_equal(table.read(), [*changes, *ROWS[1:], (day(3), 1.0, "c")])


def test_failed_rewrite_does_not_lose_rows(table):
    failing_expr = when(col("price") == 200, raise_error("stopped")).otherwise(lit(1.0))
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(table.read().withColumn("price", failing_expr))
    assert_rows_equal(table.read(), ROWS)


@pytest.mark.parametrize("named", [False, True])
def test_interrupted_partition_swap_does_not_lose_rows(spark, lake, named):
    table = lake["bronze"]
    if named:
        table = Table(spark, name=unique_table_name("test"), partitioning=BY_MONTH)
    table.append(create_df(spark, DATED_PRICES, ROWS * 2))

    def delete_june_partition_then_fail(*_):
        for file in table._scan().inputFiles():
            if "2024-06-01" in file:
                Path(urlsplit(file).path).unlink()
        raise InterruptedError

    with mock.patch.object(
        Table, "_replace_partitions", delete_june_partition_then_fail
    ):
        with pytest.raises(InterruptedError):
            table.rewrite(table.read().filter("price <> 200").distinct())
    assert_rows_equal(table.read(), [*ROWS, ROWS[1]])

    new_row = (day(2), 5.0, "a")
    insert_missing(table, create_df(spark, DATED_PRICES, [ROWS[0], new_row]), DAY_KEY)
    assert_rows_equal(table.read(), [*ROWS, ROWS[1], new_row])
    assert not any("_rewrite" in file for file in table.read().inputFiles())


def test_table_overrides_preserve_schema_and_partitioning(spark, tmp_path):
    overrides = {
        "bronze": {"path": str(tmp_path / "elsewhere")},
        "landing": {"format": "json"},
    }
    df = create_df(spark, DATED_PRICES, ROWS * 2)
    lake = Lake(spark, str(tmp_path / "lake"), overrides).fill(bronze=df, landing=df)
    compact(lake["bronze"])
    assert_rows_equal(lake["bronze"].read(), ROWS)
    assert (tmp_path / "elsewhere" / "price_month=2024-06-01").exists()
    lake["landing"].truncate()
    assert_rows_equal(lake["landing"].read().select(*df.columns), [])


def test_rewrite_rejects_unpartitioned_path_based_table(spark, tmp_path):
    table = Table(spark, path=str(tmp_path / "table"))
    table.append(create_df(spark, DATED_PRICES, ROWS))
    with pytest.raises(ValueError, match="named or partitioned"):
        table.rewrite(table.read())


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip_with_options(spark, tmp_path, file_format):
    options = {"header": "true", "sep": ";", "path": str(tmp_path / "table")}
    table = Table(spark, format=file_format, options=options, schema=DATED_PRICES)
    table.overwrite(create_df(spark, DATED_PRICES, ROWS))
    assert_rows_equal(table.read(), ROWS)


@pytest.mark.parametrize("name", ["history", "landing", "warehouse"])
def test_failed_initial_write_can_be_retried(spark, lake, name):
    df = create_df(spark, DATED_PRICES, ROWS)
    with pytest.raises(Exception, match="stopped"):
        lake[name].append(
            df.coalesce(1).withColumn("price", raise_error("stopped") + 1.0)
        )
    insert_missing(lake[name], df, DAY_KEY)
    assert_rows_equal(lake[name].read().select(*df.columns), ROWS)


def test_insert_only_merge(spark, lake):
    existing_rows = [(day(1), 100.0, "a")]
    warehouse = lake.fill(warehouse=create_df(spark, DATED_PRICES, existing_rows))[
        "warehouse"
    ]
    new_rows = [(day(1), 5.0, "b"), (day(2), 101.0, "a"), (day(2), 102.0, "a")]
    null_date_row = (None, 7.0, "a")
    batch_df = create_df(
        spark, DATED_PRICES, [(day(1), 999.0, "a"), *new_rows, null_date_row]
    )

    insert_missing(warehouse, batch_df, DAY_KEY)
    assert_rows_equal(warehouse.read(), [*existing_rows, *new_rows, null_date_row])
    insert_missing(warehouse, batch_df, DAY_KEY)
    assert_rows_equal(
        warehouse.read(), [*existing_rows, *new_rows, null_date_row, null_date_row]
    )


@pytest.mark.parametrize("write", [insert_missing, upsert])
def test_merges_prune_unaffected_partitions(spark, lake, write):
    warehouse = lake.fill(warehouse=create_df(spark, DATED_PRICES, ROWS))["warehouse"]
    # Corrupt the July partition so that a read would fail and a rewrite would be detected.
    (july_file,) = Path(warehouse.path).glob("price_month=2024-07-01/*.parquet")
    july_file.write_bytes(b"unreadable")
    write(warehouse, create_df(spark, DATED_PRICES, [(day(2), 1.0, "a")]), DAY_KEY)
    assert july_file.read_bytes() == b"unreadable"


def test_lake_rejects_overrides_for_unknown_tables(spark):
    with pytest.raises(ValueError, match="gold"):
        Lake(spark, "anywhere", {"gold": {}})


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        files = scratch.materialize(spark.range(3), "test").inputFiles()
        assert all(Path(urlsplit(file).path).exists() for file in files)
    assert files and not any(Path(urlsplit(file).path).exists() for file in files)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


_BATCH_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([day(1), day(40)]), st.none() | st.floats(0, 9), st.text("aA")
    ),
    max_size=8,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(_BATCH_STRATEGY, _BATCH_STRATEGY)
def test_insert_missing_is_idempotent_and_preserves_existing_rows(
    spark, existing_rows, batch_rows
):
    warehouse = Lake.scratch(spark).fill(
        warehouse=create_df(spark, DATED_PRICES, existing_rows)
    )["warehouse"]
    existing_keys = {(date, coin) for date, _, coin in existing_rows}
    expected = existing_rows + [
        row for row in batch_rows if (row[0], row[2]) not in existing_keys
    ]
    for _ in range(2):
        insert_missing(warehouse, create_df(spark, DATED_PRICES, batch_rows), DAY_KEY)
        assert_rows_equal(warehouse.read(), expected)
