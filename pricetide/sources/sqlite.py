"""A Spark connector for SQLite, a serverless database that multiple processes can open.

Each task opens its own connection, so the database must be on a filesystem that is mounted on all
executors and supports file locking. Reads run in parallel, while commits are serialized.
"""

import json
import math
import sqlite3
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.workspace import register_pickle_by_value

# Dates are stored as epoch days. BLOB preserves a number exactly, whereas DOUBLE turns -0.0 into 0.0.
_COLUMN_TYPES = {
    "string": "TEXT",
    "date": "UNIX_DATE",
    "double": "BLOB",
    "bigint": "BIGINT",
}
# Sentinel for NaN, which SQLite would otherwise store as null.
_NAN = "NaN"
_COMMITS_TABLE = "pricetide_commits"
_ROWS_PER_TASK = 250_000
_ROWS_PER_BATCH = 10_000
_LOCK_TIMEOUT_S = 3600

_REGISTERED_SESSIONS: WeakSet = WeakSet()


class SqliteSource(DataSource):
    """Reads and appends to the table specified by the ``database`` and ``table`` options.

    Reads require a schema and assign at most ``rowsPerTask`` rows to each task. To filter a read,
    set ``rangeColumn`` to a date or bigint column and ``ranges`` to a JSON list of non-overlapping
    ``[first, last]`` string pairs.
    """

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("The SQLite connector only adds rows.")
        writer = _Writer(self.options, schema)
        writer.create_table()
        return writer


@contextmanager
def sqlite_format(spark: SparkSession) -> Iterator[None]:
    """Register the ``sqlite`` format and make ``spark`` the active session within the context.

    Spark resolves Python data sources in the thread's active session, which may differ or be unset.
    """
    jvm_session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_class.getActiveSession()
    jvm_session_class.setActiveSession(spark._jsparkSession)
    try:
        if spark not in _REGISTERED_SESSIONS:
            register_pickle_by_value()
            spark.dataSource.register(SqliteSource)
            _REGISTERED_SESSIONS.add(spark)
        yield
    finally:
        jvm_session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


class _TableAccess:
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.options, self.schema = options, schema
        self.path = options["database"]
        self.table = _quote_identifier(options["table"])
        self.kinds = {column.name: column.dataType.simpleString() for column in schema}
        self.columns = ", ".join(map(_quote_identifier, self.kinds))
        if unsupported := set(self.kinds.values()) - _COLUMN_TYPES.keys():
            raise ValueError(
                f"The SQLite connector cannot store {', '.join(sorted(unsupported))}."
            )

    def check_columns(self, database: sqlite3.Connection) -> None:
        """Raise if a column is missing or has a different type, as its keys would never match."""
        stored_types = {
            row[1]: row[2]
            for row in database.execute(f"PRAGMA table_info({self.table})")
        }
        for name, dtype in self.kinds.items():
            if stored_types.get(name) != _COLUMN_TYPES[dtype]:
                raise ValueError(
                    f"Table {self.table} has no column {name} {_COLUMN_TYPES[dtype]}."
                )


class _Reader(_TableAccess, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        with _connect(self.path) as database:
            self.check_columns(database)
            predicates = list(self._conditions(database))
        return [InputPartition(predicate) for predicate in predicates or ["FALSE"]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self.schema)
        query = f"SELECT {self.columns} FROM {self.table} WHERE {partition.value}"
        with _connect(self.path) as database, closing(
            database.execute(query)
        ) as cursor:
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(map(_to_arrow_array, zip(*rows), arrow_schema.types)),
                    arrow_schema,
                )

    def _conditions(self, database: sqlite3.Connection) -> Iterator[str]:
        if column := self.options.get("rangeColumn"):
            parse_bound = _to_epoch_days if self.kinds[column] == "date" else int
            for first, last in json.loads(self.options["ranges"]):
                yield from self._split(
                    database,
                    _quote_identifier(column),
                    parse_bound(first),
                    parse_bound(last),
                )
        else:
            for first in range(1, self._last_row(database) + 1, self._task_rows):
                yield f"rowid BETWEEN {first} AND {first + self._task_rows - 1}"

    def _split(
        self,
        database: sqlite3.Connection,
        column: str,
        first: int,
        last: int,
        predicate: str = "TRUE",
    ) -> Iterator[str]:
        """Split a range into one predicate per task. Skewed values are further split by rowid."""
        while first <= last:
            boundary_row = database.execute(
                f"SELECT {column} FROM {self.table} WHERE {predicate} AND {column} BETWEEN ? AND ? "
                f"ORDER BY {column} LIMIT 1 OFFSET ?",
                (first, last, self._task_rows),
            ).fetchone()
            end = boundary_row[0] - 1 if boundary_row else last
            if end < first:
                skew_predicate = f"{column} = {first}"
                yield from self._split(
                    database, "rowid", 1, self._last_row(database), skew_predicate
                )
            else:
                yield f"{predicate} AND {column} BETWEEN {first} AND {end}"
            first = max(first, end) + 1

    def _last_row(self, database: sqlite3.Connection) -> int:
        return (
            database.execute(f"SELECT max(rowid) FROM {self.table}").fetchone()[0] or 0
        )

    @property
    def _task_rows(self) -> int:
        return int(self.options.get("rowsPerTask", _ROWS_PER_TASK))


class _Writer(_TableAccess, DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        super().__init__(options, schema)
        self.write_id = uuid.uuid4().hex

    def create_table(self) -> None:
        """Create the table and an index on each date column if they do not exist."""
        column_defs = (
            f"{_quote_identifier(name)} {_COLUMN_TYPES[dtype]}"
            for name, dtype in self.kinds.items()
        )
        with _connect(self.path) as database:
            database.execute(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({', '.join(column_defs)})"
            )
            self.check_columns(database)
            for name in (name for name, dtype in self.kinds.items() if dtype == "date"):
                index, column = _quote_identifier(
                    f"{self.options['table']}_by_{name}"
                ), _quote_identifier(name)
                database.execute(
                    f"CREATE INDEX IF NOT EXISTS {index} ON {self.table} ({column})"
                )
            database.execute(
                f"CREATE TABLE IF NOT EXISTS {_COMMITS_TABLE} (task TEXT PRIMARY KEY)"
            )

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        # Stage rows in a task-local database, so the shared one is locked only during the copy.
        with tempfile.TemporaryDirectory(prefix="pricetide-") as temp_dir:
            staging_path = f"{temp_dir}/staged.db"
            placeholders = ", ".join("?" * len(self.kinds))
            with _connect(staging_path) as database:
                database.execute("PRAGMA synchronous = OFF")
                database.execute(f"CREATE TABLE incoming ({self.columns})")
                for batch in batches:
                    rows = zip(*map(_to_sqlite_values, batch.columns))
                    database.executemany(
                        f"INSERT INTO incoming VALUES ({placeholders})", rows
                    )
            self._commit_once(
                staging_path, f"{self.write_id}-{TaskContext.get().partitionId()}"
            )
        return WriterCommitMessage()

    def _commit_once(self, staging_path: str, task_id: str) -> None:
        """Insert a task's rows in one transaction, unless another attempt already committed them."""
        insert_sql = f"INSERT INTO main.{self.table} ({self.columns}) SELECT * FROM staged.incoming"
        with _connect(self.path) as database:
            database.execute("ATTACH ? AS staged", (staging_path,))
            if database.execute(
                f"INSERT OR IGNORE INTO {_COMMITS_TABLE} VALUES (?)", (task_id,)
            ).rowcount:
                database.execute(insert_sql)


@contextmanager
def _connect(path: str) -> Iterator[sqlite3.Connection]:
    """Yield a connection that commits its transaction on success and rolls back on error."""
    with closing(sqlite3.connect(path, timeout=_LOCK_TIMEOUT_S)) as database, database:
        yield database


def _to_sqlite_values(column: pa.Array) -> list:
    storage_array = column.view(pa.int32()) if column.type == pa.date32() else column
    values = np.full(len(storage_array), None)
    values[np.asarray(storage_array.is_valid())] = np.asarray(storage_array.drop_null())
    if column.type == pa.float64():
        values[values != values] = _NAN
    return values.tolist()


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    if kind == pa.float64():
        values = [math.nan if value == _NAN else value for value in values]
    return pa.array(values, kind)


def _to_epoch_days(date: str) -> int:
    return int(np.datetime64(date, "D").astype(int))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
