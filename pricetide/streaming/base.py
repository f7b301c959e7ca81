"""Base classes for streaming jobs: startup, checkpoint recovery and idempotent batch writes."""

from abc import ABC, abstractmethod
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricetide.folders import path_exists
from pricetide.session import (
    SHUFFLE_PARTITIONS,
    is_local_mode,
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
)
from pricetide.sources.tables import create_empty_df
from pricetide.workspace import cached

_FILES_PER_BATCH = 20_000


class StreamJob(ABC):
    """A streaming job that reads files from ``inbox``, with its checkpoint and output in ``home``.

    A job recreated with the same ``home`` resumes from its checkpoint. Spark may then reprocess
    the last micro-batch, so every ``write_batch`` implementation must be idempotent.
    """

    output_mode = "append"
    # Whether files can be processed in any order, so a backlog can be split into arbitrary batches.
    takes_any_order = False

    def __init__(self, spark: SparkSession, inbox: str, home: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.home = home

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        with session_settings(self.spark, self._stream_settings()):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def arrivals(self, schema: str, inbox: str | None = None) -> DataFrame:
        """Stream Parquet files recursively from ``inbox``, which defaults to the job's own."""
        reader = self.spark.readStream.schema(schema)
        if self.takes_any_order:
            reader = reader.option("maxFilesPerTrigger", _FILES_PER_BATCH)
        return reader.parquet(inbox or self.inbox, recursiveFileLookup=True)

    def write_part(self, table_name: str, partition: int | str, df: DataFrame) -> None:
        """Overwrite one partition of an output table, replacing data from any earlier attempt."""
        df.write.mode("overwrite").parquet(f"{self.home}/{table_name}/part={partition}")

    def read_output(self, table_name: str, schema: str) -> DataFrame:
        """Read an output table, or return an empty DataFrame if no batch has been written yet."""
        path = f"{self.home}/{table_name}"
        struct_type = StructType.fromDDL(schema)
        if not path_exists(self.spark, path):
            return create_empty_df(self.spark, struct_type)
        return (
            self.spark.read.schema(struct_type).parquet(path).select(*struct_type.names)
        )

    def carried(
        self, spark: SparkSession, table_name: str, schema: str, batch_id: int
    ) -> DataFrame:
        """Read the state written by the previous micro-batch.

        Each batch writes its state to partition ``batch_id % 2``. The two partitions alternate,
        so a retried batch still finds its input unchanged.
        """
        if batch_id == 0:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            f"{self.home}/{table_name}/part={(batch_id - 1) % 2}"
        )

    def _stream_settings(self) -> dict[str, str]:
        if not is_local_mode(self.spark):
            return {}
        # Every state partition writes files in every batch, and Spark cannot coalesce them.
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            SHUFFLE_PARTITIONS: str(min(get_shuffle_partitions(self.spark), num_cores))
        }


class Progress(NamedTuple):
    """The final results, next state and provisional results of a :class:`RollingJob` batch."""

    final: DataFrame
    carry: DataFrame
    provisional: DataFrame | None = None


class RollingJob(StreamJob):
    """A stateful streaming job whose recent results can be updated or retracted by later rows.

    Finalized results are written to an immutable per-batch partition. The rest go to a single
    ``provisional`` partition that each batch overwrites. The state needed to update them is
    stored in the ``carry`` table, so no batch has to scan the full history.
    """

    carry_schema: str
    result_schema: str

    @abstractmethod
    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge the previous state with a new micro-batch."""

    @abstractmethod
    def divide(self, merged_df: DataFrame) -> Progress:
        """Derive the results and the next state from the merged rows."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state_df = self.carried(spark, "carry", self.carry_schema, batch_id)
        result_columns = StructType.fromDDL(self.result_schema).names
        with cached(self.advance(state_df, batch_df)) as merged_df:
            final_df, next_state_df, provisional_df = self.divide(merged_df)
            writes = [
                ("result", batch_id, final_df.select(*result_columns)),
                ("carry", batch_id % 2, next_state_df.select(*state_df.columns)),
            ]
            if provisional_df is not None:
                writes.append(
                    ("result", "provisional", provisional_df.select(*result_columns))
                )
            run_concurrently(
                spark, *(partial(self.write_part, *args) for args in writes)
            )

    def result(self) -> DataFrame:
        return self.read_output("result", self.result_schema)
