"""Streaming jobs that load tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pricetide import schemas
from pricetide.functions.aggregates import first_by
from pricetide.functions.times import utc_date
from pricetide.operators.merge import DAY_KEY, insert_missing, upsert
from pricetide.operators.prices import filter_valid_points
from pricetide.session import run_concurrently
from pricetide.sources.datasets import repartition_responses
from pricetide.sources.responses import (
    DECODED_COLUMNS,
    parsed_once,
    explode_price_pairs,
    get_rejected_responses,
)
from pricetide.sources.tables import Table, create_empty_df
from pricetide.streaming.base import StreamJob
from pricetide.streaming.feed import TickJob
from pricetide.workspace import cached


class ResponseIngest(StreamJob):
    """Parses each incoming response once and quarantines those with malformed bodies."""

    takes_any_order = True

    def stream(self) -> DataFrame:
        return self.arrivals(schemas.PRICE_RESPONSES)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with parsed_once(repartition_responses(batch_df)) as parsed_df:
            prices_df = explode_price_pairs(parsed_df).select(*DECODED_COLUMNS)
            rejected_df = get_rejected_responses(parsed_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.write_part("prices", batch_id, prices_df),
                lambda: self.write_part("quarantine", batch_id, rejected_df),
            )

    def result(self) -> DataFrame:
        return self.read_output("prices", schemas.DECODED_PRICES)

    def quarantine(self) -> DataFrame:
        """Return the responses that could not be parsed, each with its ``reason``."""
        return self.read_output(
            "quarantine", f"{schemas.PRICE_RESPONSES}, reason string"
        )


class TickDeduplication(TickJob):
    """Appends the first price per coin and event time, and quarantines rows that aren't on time."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_ticks(ticks_df: DataFrame) -> None:
            self.write_part(
                "ticks",
                batch_id,
                ticks_df.withColumn("price_date", utc_date("epoch_ms")),
            )

        self.take_new_ticks(batch_df, batch_id, append_ticks)

    def result(self) -> DataFrame:
        return self.read_output("ticks", schemas.STREAMED_TICKS)


class TableJob(StreamJob):
    """A streaming job that maintains a target table from the price feed."""

    result_schema: str

    def __init__(
        self, spark: SparkSession, inbox: str, home: str, table: Table
    ) -> None:
        super().__init__(spark, inbox, home)
        self.table = table

    def result(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else create_empty_df(self.spark, self.result_schema)
        )


class WarehouseMerge(TableJob):
    """Inserts the first price to arrive for each coin and date missing from the warehouse.

    No separate state is needed: a retried batch finds its keys in the warehouse and is a no-op.
    """

    result_schema = schemas.DATED_PRICES

    def stream(self) -> DataFrame:
        return filter_valid_points(self.arrivals(schemas.PRICE_POINTS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_prices_df = (
            batch_df.groupBy("coin_id", utc_date("epoch_ms").alias("price_date"))
            .agg(first_by("fetched_at", "epoch_ms", "price").alias("first"))
            .select("price_date", "first.price", "coin_id")
        )
        insert_missing(self.table, daily_prices_df, DAY_KEY, one_per_key=True)


class LatestPrice(TableJob):
    """Upserts each coin's latest price, regardless of the arrival order of rows and corrections."""

    output_mode = "update"
    takes_any_order = True
    result_schema = schemas.PRICE_POINTS

    def stream(self) -> DataFrame:
        return (
            filter_valid_points(self.arrivals(schemas.PRICE_POINTS))
            .groupBy("coin_id")
            .agg(expr("max(struct(epoch_ms, fetched_at, -price, price)) AS best"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.select(
            "coin_id", "best.epoch_ms", "best.price", "best.fetched_at"
        )
        with cached(updates_df):
            upsert(self.table, updates_df, ["coin_id"])
