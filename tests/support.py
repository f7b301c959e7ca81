"""Helpers for building small inputs and comparing results."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schemas

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
JUNE_1_MS = 1_717_200_000_000


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is 2024-06-01."""
    return datetime.date(2024, 6, 1) + datetime.timedelta(days=day_number - 1)


def epoch_ms_at(hours: float) -> int:
    """Return the epoch milliseconds at an offset of `hours` from 2024-06-01 00:00 UTC."""
    return JUNE_1_MS + round(hours * HOUR_MS)


def timestamp_at(hours: float) -> datetime.datetime:
    """Return the timestamp at an offset of `hours` from 2024-06-01 00:00 UTC."""
    return datetime.datetime(2024, 6, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_datasets(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write every dataset to `folder` as Parquet, leaving unspecified datasets empty."""
    for name, schema in schemas.DATASETS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match within float tolerance, ignoring order but counting duplicates."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the SQL output."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(statement, data_dir)
    actual_columns = _describe_columns(actual)
    expected_columns = _describe_columns(expected)
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} is not {expected_columns}"
    assert_rows_equal(actual, collect_rows(expected))


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{column.name} {str(column.type).split('[')[0]}" for column in table.schema
    ]


def _sort_key(row: Sequence) -> list[tuple]:
    def key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9e}"))
        return (0,) if value is None else (1, value)

    return [key(value) for value in row]


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-14)
    return one == other
