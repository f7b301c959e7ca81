"""Replay historical data through a streaming job, for example to backfill or rebuild its output."""

import datetime
import posixpath
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.folders import make_folder, move_folder, path_exists
from pricetide.streaming.base import StreamJob
from pricetide.workspace import working_folder


class ReplaySource(NamedTuple):
    """Historical rows, their arrival timestamp column and the input directory to replay into."""

    rows: DataFrame
    arrived_at: str
    inbox: str


def replay(
    job: StreamJob,
    *sources: ReplaySource,
    deliveries: int = 2,
    at_end: Callable[[datetime.datetime], None] | None = None,
) -> None:
    """Replay the sources in consecutive time intervals, running the job to completion after each.

    Each source is written in one pass, partitioned by interval, and whole partitions are then
    moved into its input directory. ``at_end`` is called with the latest arrival timestamp after
    the last delivery, before the job's final run.
    """
    spark = job.spark
    arrival_dfs = (
        df.selectExpr(f"unix_micros({arrival_column}) AS us")
        for df, arrival_column, _ in sources
    )
    first_us, last_us = (
        reduce(DataFrame.union, arrival_dfs)
        .selectExpr("nvl(min(us), 0)", "nvl(max(us), 0)")
        .first()
    )
    interval_us = (last_us - first_us) // deliveries + 1

    staging_dirs = {}
    for df, arrival_column, inbox in sources:
        staging_dirs[inbox] = working_folder(spark, "replay")
        delivery_expr = expr(
            f"(unix_micros({arrival_column}) - {first_us}) div {interval_us}"
        )
        writer = df.withColumn("delivery", delivery_expr).write.partitionBy("delivery")
        writer.mode("append").parquet(staging_dirs[inbox])
        make_folder(spark, inbox)

    for delivery_id in range(deliveries):
        for inbox, staging_dir in staging_dirs.items():
            partition_path = f"{staging_dir}/delivery={delivery_id}"
            if path_exists(spark, partition_path):
                move_folder(
                    spark,
                    partition_path,
                    f"{inbox}/{posixpath.basename(staging_dir)}-{delivery_id}",
                )
        if at_end and delivery_id == deliveries - 1:
            at_end(datetime.datetime.fromtimestamp(last_us / 1e6, datetime.UTC))
        job.catch_up()
