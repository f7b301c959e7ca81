"""A common interface for catalog, path-based and connector-backed tables."""

import json
import math
import operator
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from pricetide.folders import (
    has_data,
    make_folder,
    list_paths_with_prefix,
    path_exists,
    remove_temp_folder,
)
from pricetide.session import session_settings
from pricetide.sources.sqlite import sqlite_format

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Matches the version suffix on the location of a rewritten table.
_VERSION_SUFFIX = re.compile(r"(\.v[0-9a-f]{32})?/?$")
# Prefix of the hidden directory where new partitions are staged before being swapped in.
_STAGING_PREFIX = "_rewrite-"
_MAX_RANGES = 16
_DATABASE_CONNECTIONS = 8


@dataclass(frozen=True)
class Partitioning:
    """A partition column that is derived from a table's own columns and hidden from readers."""

    column: str
    data_type: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A stored table.

    Pass ``name`` for a catalog table, ``path`` for a path-based table, both for an external
    table, or neither for a connector configured by ``format`` and ``options``. ``schema`` skips
    schema inference and allows an empty partitioned directory to be read.
    Writes assume a single writer per table.
    """

    spark: SparkSession
    name: str | None = None
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    partitioning: Partitioning | None = None

    def __str__(self) -> str:
        return self.name or self.path or f"a {self.format} table"

    @property
    def is_connector(self) -> bool:
        """Whether the table is accessed only through its format and options."""
        return not self.name and self.path is None

    def exists(self) -> bool:
        """Return whether the table can be read.

        Connector tables cannot be checked and are assumed to exist; see :meth:`prepare`.
        """
        if self.name:
            return self.spark.catalog.tableExists(self.name)
        if self.is_connector:
            return True
        if self.schema:
            return path_exists(self.spark, self.path)
        return has_data(self.spark, self.path)

    def prepare(self) -> None:
        """Ensure the declared columns are readable, without modifying existing rows.

        Creates a connector table if it does not exist, or adds missing columns to an existing
        catalog table. This is a no-op for path-based tables.
        """
        if self.schema and self.is_connector:
            self.append(create_empty_df(self.spark, self.schema))
        elif self.schema and self.name and self.exists():
            self._add_columns_of(create_empty_df(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._without_partition(self._current())

    def read_around(self, df: DataFrame, key: str | None) -> DataFrame:
        """Read a superset of the stored rows whose partition and ``key`` match a row in ``df``.

        ``key`` is a date or numeric column. Its ranges in ``df`` are pushed down to the scan, so
        files, row groups and connector rows outside them are skipped.
        """
        if not key and not self.partitioning:
            return self.read()
        partition_expr = self.partitioning.expression if self.partitioning else "NULL"
        month_expr = (
            f"trunc({key}, 'month')"
            if dict(df.dtypes).get(key) == "date"
            else "date(NULL)"
        )
        # Safe to collect: the result is bounded by the number of months and partitions.
        monthly_stats = (
            df.groupBy(expr(f"unix_date({month_expr})"))
            .agg(
                expr(
                    f"array(string(min({key or 0})), string(max({key or 0}))) AS bounds"
                ),
                expr(f"collect_set(array(string({partition_expr}))) AS folders"),
            )
            .collect()
        )
        if key:
            non_null_stats = sorted(
                row for row in monthly_stats if row.bounds[0] is not None
            )
            stored_df = self._current_within(
                key, _coalesce_ranges([row.bounds for row in non_null_stats])
            )
        else:
            stored_df = self._current()
        if self.partitioning:
            stored_df = stored_df.filter(
                self._in_folders(
                    [value for row in monthly_stats for (value,) in row.folders]
                )
            )
        return self._without_partition(stored_df)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._finish_stopped_swap()
        self._save(self._writer(df).mode("append"))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and the schema with ``df``, which must not read from this table."""
        writer = self._writer(df).mode("overwrite").option("overwriteSchema", "true")
        if self.partitioning and self.name:
            with session_settings(df.sparkSession, {_OVERWRITE_MODE: "static"}):
                self._save(writer)
        elif self.partitioning:
            self._save(writer.option("partitionOverwriteMode", "static"))
        else:
            self._save(writer)

    def truncate(self) -> None:
        """Remove all rows and keep the table and its schema."""
        empty_df = create_empty_df(self.spark, self.read().schema)
        if self.name:
            self._insert_overwrite(empty_df, "static")
        else:
            self.overwrite(empty_df)

    def rewrite(self, df: DataFrame) -> None:
        """Replace stored rows with ``df``, which may be derived from this table.

        All new rows are staged before anything is replaced. A partitioned table then overwrites
        only the partitions present in ``df``. If that swap is interrupted, reads take those
        partitions from the staged copy, and the next write completes the swap. An unpartitioned
        table is pointed at the new files in one catalog update, and its old files are retained
        as a fallback.
        """
        if self.partitioning:
            self._finish_stopped_swap()
            staging_path = f"{self._folder()}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
            df.write.parquet(f"{staging_path}/rows")
            make_folder(self.spark, f"{staging_path}/complete")
            self._swap_in(staging_path)
            remove_temp_folder(self.spark, staging_path)
        elif self.name:
            location = _VERSION_SUFFIX.sub(
                f".v{uuid.uuid4().hex}", self._location(), count=1
            )
            self._writer(df).save(location)
            self._add_columns_of(df)
            self._sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
                location=location,
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            raise ValueError(
                "Only a named or partitioned table can be rewritten safely."
            )

    def _swap_in(self, staging_path: str) -> None:
        self._replace_partitions(self.spark.read.parquet(f"{staging_path}/rows"))
        make_folder(self.spark, f"{staging_path}/swapped")

    def _replace_partitions(self, df: DataFrame) -> None:
        if self.name:
            self._insert_overwrite(df, "dynamic")
        else:
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            self._save(writer.mode("overwrite"))

    def _stopped_swap(self) -> str | None:
        if not self.partitioning or not self.exists():
            return None
        for staging_path in list_paths_with_prefix(
            self.spark, self._folder(), _STAGING_PREFIX
        ):
            is_staged = path_exists(self.spark, f"{staging_path}/complete")
            if is_staged and not path_exists(self.spark, f"{staging_path}/swapped"):
                return staging_path
        return None

    def _finish_stopped_swap(self) -> None:
        # Keep the staged copy, because existing query plans still read from it.
        if staging_path := self._stopped_swap():
            self._swap_in(staging_path)

    def _current(self) -> DataFrame:
        staging_path = self._stopped_swap()
        if not staging_path:
            return self._scan()
        staged_df = self._with_partition(
            self.spark.read.parquet(f"{staging_path}/rows")
        )
        partitions = (
            staged_df.selectExpr(f"string({self.partitioning.column})")
            .distinct()
            .collect()
        )
        unaffected_df = self._scan().filter(
            ~self._in_folders([row[0] for row in partitions])
        )
        return unaffected_df.unionByName(staged_df)

    def _current_within(
        self, column: str, ranges: Sequence[Sequence[str]]
    ) -> DataFrame:
        predicates = (col(column).between(lower, upper) for lower, upper in ranges)
        return self._current().filter(reduce(operator.or_, predicates, lit(False)))

    def _in_folders(self, values: Sequence[str | None]) -> Column:
        partition_col = col(self.partitioning.column).cast("string")
        in_values = partition_col.isin(
            list({value for value in values if value is not None})
        )
        return (
            partition_col.isNull() | in_values
            if None in values
            else partition_col.isNotNull() & in_values
        )

    def _add_columns_of(self, df: DataFrame) -> None:
        if new_fields := df.drop(*self._scan().columns).schema.toNullable():
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})"
            )

    def _folder(self) -> str:
        return self._location() if self.name else self.path or self.options["path"]

    def _scan(self) -> DataFrame:
        if self.name:
            return self.spark.table(self.name)
        reader = self.spark.read.format(self.format).options(**self.options)
        if self.schema and self.partitioning:
            partition_ddl = f"{self.partitioning.column} {self.partitioning.data_type}"
            reader = reader.schema(f"{self.schema}, {partition_ddl}")
        elif self.schema:
            reader = reader.schema(self.schema)
        return reader.load(self.path)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if not self.partitioning:
            return df
        return df.withColumn(
            self.partitioning.column, expr(self.partitioning.expression)
        )

    def _without_partition(self, df: DataFrame) -> DataFrame:
        return df.drop(self.partitioning.column) if self.partitioning else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write
        if self.partitioning:
            # Rebalance to produce evenly sized files even when partitions are skewed.
            column = self.partitioning.column
            writer = (
                self._with_partition(df)
                .hint("rebalance", column)
                .write.partitionBy(column)
            )
        return writer.format(self.format).options(**self.options)

    def _save(self, writer: DataFrameWriter) -> None:
        if not self.name:
            writer.save(self.path)
        elif self.path and not self.exists():
            writer.saveAsTable(self.name, path=self.path)
        elif self.path:
            writer.saveAsTable(self.name, path=self._location())
        else:
            writer.saveAsTable(self.name)

    def _insert_overwrite(self, df: DataFrame, mode: str) -> None:
        aligned_df = self._with_partition(df).select(*self._scan().columns)
        with session_settings(df.sparkSession, {_OVERWRITE_MODE: mode}):
            aligned_df.write.insertInto(self.name, overwrite=True)

    def _location(self) -> str:
        description = self._sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
        ).first()[0]
        return json.loads(description)["location"]

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name, **params})


class DatabaseTable(Table):
    """A JDBC table, specified by the ``url`` and ``dbtable`` options.

    Only date and numeric range filters are pushed down. Strings are compared in Spark, so the
    database's collation rules for case and trailing spaces do not matter.
    """

    def _scan(self) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.options)
        df = reader.load()
        date_cols = [name for name, dtype in df.dtypes if dtype == "date"]
        if not date_cols or "partitionColumn" in self.options:
            return df
        lower, upper = self._range_of(date_cols[0])
        if lower is None:
            return df
        num_partitions = self.options.get("numPartitions", _DATABASE_CONNECTIONS)
        return reader.load(
            partitionColumn=date_cols[0],
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        )

    def _range_of(self, column: str) -> tuple[str | None, str | None]:
        """Query the database for a column's min and max, used as bounds for partitioned reads."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        quoted_col = dialect.quoteIdentifier(column)
        table = self.options["dbtable"]
        query = f"(SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}) bounds"
        bounds_df = self.spark.read.load(
            format=self.format, **{**self.options, "dbtable": query}
        )
        return tuple(bounds_df.selectExpr("string(low)", "string(high)").first())


class SqliteTable(Table):
    """A SQLite table, specified by the ``database`` and ``table`` options.

    It requires a ``schema`` and is append-only.
    """

    def _scan(self) -> DataFrame:
        with sqlite_format(self.spark):
            return super()._scan()

    def _current_within(
        self, column: str, ranges: Sequence[Sequence[str]]
    ) -> DataFrame:
        # Spark does not push OR predicates down to Python data sources, so pass ranges as options.
        range_options = {"rangeColumn": column, "ranges": json.dumps(ranges)}
        return replace(self, options={**self.options, **range_options})._current()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Sort by date so each task makes one pass over the index and rows are clustered by date.
        date_cols = [name for name, dtype in df.dtypes if dtype == "date"]
        return super()._writer(df.sortWithinPartitions(*date_cols) if date_cols else df)

    def _save(self, writer: DataFrameWriter) -> None:
        with sqlite_format(writer._spark):
            super()._save(writer)


def open_table(spark: SparkSession, **settings) -> Table:
    """Return a :class:`Table`, using the format-specific subclass if there is one."""
    table_classes = {"jdbc": DatabaseTable, "sqlite": SqliteTable}
    return table_classes.get(settings.get("format"), Table)(spark, **settings)


def _coalesce_ranges(ranges: Sequence[Sequence[str]]) -> list[tuple[str, str]]:
    """Merge sorted, non-overlapping ranges into at most ``_MAX_RANGES`` covering ranges."""
    groups = batched(ranges, max(math.ceil(len(ranges) / _MAX_RANGES), 1))
    return [(group[0][0], group[-1][1]) for group in groups]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{schema_ddl}>>)) LIMIT 0"
    )
