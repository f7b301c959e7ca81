"""Temporary storage that is shared by all executors and survives executor loss."""

import pickle
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any, Self

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from pricetide.folders import resolve_hadoop_path, make_folder, remove_temp_folder
from pricetide.session import is_local_mode, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Materializing truncates the lineage, so the upstream shuffle files will not be read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task falls back to sorting by output partition only once it has this many files open.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/pricetide-{purpose}-{uuid.uuid4().hex}"
    )


def working_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    temp_dir = make_temp_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage."""
    return _materialize(rows, working_folder(rows.sparkSession, purpose))


class ScratchSpace:
    """A context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def materialize(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Like :func:`materialize`, but the result is valid only inside the ``with`` block."""
        self._folders.append(working_folder(self._spark, purpose))
        return _materialize(rows, self._folders[-1])

    def materialize_parts(
        self, rows: DataFrame, partition_expr: Column, num_partitions: int, purpose: str
    ) -> Iterator[DataFrame]:
        """Write rows once, partitioned by zero-based ``partition_expr``; yield each partition."""
        temp_dir = working_folder(self._spark, purpose)
        self._folders.append(temp_dir)
        partitioned_df = rows.withColumn("part", partition_expr).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(temp_dir, mode="append")
        for partition_id in range(num_partitions):
            make_folder(self._spark, f"{temp_dir}/part={partition_id}")
            yield self._spark.read.schema(rows.schema).parquet(
                f"{temp_dir}/part={partition_id}"
            )

    def materialize_split(
        self, rows: DataFrame, flag_column: str, purpose: str
    ) -> tuple[DataFrame, DataFrame]:
        """Write rows once without a shuffle; return those where ``flag_column`` is true and false.

        Partition pruning ensures that each returned DataFrame scans only its own files.
        """
        temp_dir = working_folder(self._spark, purpose)
        self._folders.append(temp_dir)
        with session_settings(
            rows.sparkSession, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF
        ):
            rows.write.partitionBy(flag_column).parquet(
                temp_dir, mode="append", compression="zstd"
            )
        df = self._spark.read.schema(rows.schema).parquet(temp_dir)
        return df.filter(df[flag_column]).drop(flag_column), df.filter(
            ~df[flag_column]
        ).drop(flag_column)

    def release(self, keep_newest: int = 0) -> None:
        """Delete all intermediate tables except the ``keep_newest`` most recent."""
        while len(self._folders) > keep_newest:
            remove_temp_folder(self._spark, self._folders.pop(0))


def _materialize(rows: DataFrame, temp_dir: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{temp_dir}/rows"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value() -> None:
    """Pickle this package's code by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


class BroadcastValue:
    """A value of bounded size, broadcast once to each executor along with its class definition."""

    def __init__(self, spark: SparkSession, value: Any):
        register_pickle_by_value()
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The broadcast value, deserialized on first access."""
        return pickle.loads(self._pickled.value)
