"""Join the run stream with the response stream to find unanswered coin requests."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from pricetide import schemas
from pricetide.folders import make_folder
from pricetide.operators.joins import lookup_join
from pricetide.plans.runs import build_run_requests
from pricetide.sources.responses import parse_responses
from pricetide.streaming.base import Progress, RollingJob

RESPONSE_TIMEOUT = datetime.timedelta(hours=1)

_TIMEOUT_INTERVAL = f"INTERVAL {RESPONSE_TIMEOUT.total_seconds()} SECONDS"
_REQUEST_KEY = ("run_id", "coin_id")
_CLOCK_SCHEMA = "started_at timestamp, fetched_at timestamp"


class UnansweredRequests(RollingJob):
    """Emits one row per requested coin with no valid response within an hour of its run's start.

    Runs arrive in ``inbox`` in ``started_at`` order, and responses arrive in ``responses_inbox``
    in ``fetched_at`` order. Either stream may lag behind the other.

    The job processes three row types. Requests have a ``started_at`` and attempts have a
    ``fetched_at``. Watermark (clock) rows have no key, and their two timestamps track the
    event-time progress of each stream.
    """

    result_schema = (
        "run_id bigint, coin_id string, started_at timestamp, attempt_count int"
    )
    carry_schema = f"run_id bigint, coin_id string, {_CLOCK_SCHEMA}, good boolean"

    def __init__(
        self, spark: SparkSession, inbox: str, home: str, responses_inbox: str
    ) -> None:
        super().__init__(spark, inbox, home)
        self.responses_inbox = responses_inbox
        self._clock_inbox = f"{home}/clock"
        make_folder(spark, self._clock_inbox)

    def declare_complete(self, watermark: datetime.datetime) -> None:
        """Mark the input as complete up to ``watermark``, advancing event time on idle streams."""
        watermark_df = self.spark.range(1, numPartitions=1).select(
            lit(watermark), lit(watermark)
        )
        watermark_df.toDF("started_at", "fetched_at").write.mode("append").parquet(
            self._clock_inbox
        )

    def stream(self) -> DataFrame:
        requests_df = build_run_requests(self.arrivals(schemas.LOAD_RUNS)).select(
            *_REQUEST_KEY, "started_at"
        )
        responses_df = self.arrivals(schemas.PRICE_RESPONSES, self.responses_inbox)
        attempts_df = parse_responses(
            responses_df.filter("run_id IS NOT NULL")
        ).selectExpr(*_REQUEST_KEY, "fetched_at", "pairs IS NOT NULL AS good")
        return requests_df.unionByName(
            attempts_df, allowMissingColumns=True
        ).unionByName(
            self.arrivals(_CLOCK_SCHEMA, self._clock_inbox), allowMissingColumns=True
        )

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return state_df.unionByName(batch_df)

    def divide(self, merged_df: DataFrame) -> Progress:
        watermark_df = merged_df.selectExpr(
            "max(started_at) AS started_at", "max(fetched_at) AS fetched_at"
        )
        runs_watermark, responses_watermark = (
            timestamp_micros(lit(epoch_us).cast("bigint"))
            for epoch_us in watermark_df.select(
                *map(unix_micros, watermark_df.columns)
            ).first()
        )
        # The one-hour response window has closed for requests started at or before this cutoff.
        timeout_cutoff = responses_watermark - expr(_TIMEOUT_INTERVAL)
        is_window_closed = col("started_at") <= timeout_cutoff
        is_attempt_expired = (col("fetched_at") <= timeout_cutoff) & (
            col("fetched_at") <= runs_watermark
        )

        events_df = merged_df.filter("run_id IS NOT NULL")
        pending_df = events_df.filter(
            ~(is_window_closed | is_attempt_expired).eqNullSafe(True)
        )
        return Progress(
            final=_find_unanswered_requests(
                events_df.filter(is_window_closed),
                events_df.filter("fetched_at IS NOT NULL"),
            ),
            carry=pending_df.unionByName(watermark_df, allowMissingColumns=True),
        )


def _find_unanswered_requests(
    requests_df: DataFrame, attempts_df: DataFrame
) -> DataFrame:
    start_times_df = requests_df.select(*_REQUEST_KEY, "started_at")
    return (
        lookup_join(attempts_df.drop("started_at"), start_times_df, _REQUEST_KEY)
        .filter(f"fetched_at BETWEEN started_at AND started_at + {_TIMEOUT_INTERVAL}")
        .unionByName(requests_df)
        .groupBy(*_REQUEST_KEY, "started_at")
        .agg(
            expr("int(count(good)) AS attempt_count"), expr("bool_or(good) AS answered")
        )
        .filter("answered IS NOT TRUE")
        .drop("answered")
    )
