"""Parse raw price responses into price rows and rejected records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from pricetide.functions.payloads import parse_price_pairs, reject_reason
from pricetide.functions.times import VALID_EPOCH_RANGE_MS, utc_date
from pricetide.session import session_settings
from pricetide.workspace import ScratchSpace

DECODED_COLUMNS = (
    "response_id",
    "pair_no",
    "coin_id",
    "epoch_ms",
    "price_date",
    "price",
)

_ROW_GROUP_SETTING = "parquet.block.size"
# Files split only at row group boundaries, and a default-sized one holds tens of millions of pairs.
_ROW_GROUP_BYTES = 4 * 2**20


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``pairs`` (null if invalid), keeping the raw text of invalid bodies only."""
    # Filters are not pushed down through a generator, so each body is parsed once regardless of
    # how the result is used.
    parsed_df = responses.select(
        "*", explode(array(parse_price_pairs("body"))).alias("pairs")
    )
    return parsed_df.withColumn("body", expr("if(pairs IS NULL, body, NULL)"))


@contextmanager
def parsed_once(responses: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`parse_responses`, materialized for reuse across actions.

    It is written to a scratch table, which is compressed and read in splits of bounded size.
    Caching would hold all pairs of a scan task in one block, many times the size of its input files.
    """
    spark = responses.sparkSession
    row_group_bytes = spark.conf.get(_ROW_GROUP_SETTING, str(_ROW_GROUP_BYTES))
    with ScratchSpace(spark) as scratch:
        with session_settings(spark, {_ROW_GROUP_SETTING: row_group_bytes}):
            parsed_df = scratch.materialize(
                parse_responses(responses), "parsed-responses"
            )
        yield parsed_df


def explode_price_pairs(parsed_df: DataFrame) -> DataFrame:
    """Explode ``pairs`` into rows, adding ``pair_no``, ``epoch_ms``, ``price`` and ``price_date``.

    ``price_date`` is null for timestamps outside the years 1 to 9999.
    """
    is_valid_epoch = col("epoch_ms").between(*VALID_EPOCH_RANGE_MS)
    return (
        parsed_df.selectExpr("*", "posexplode(pairs) AS (position, pair)")
        .selectExpr(
            "* EXCEPT (pairs, position, pair)", "position + 1 AS pair_no", "pair.*"
        )
        .withColumn("price_date", when(is_valid_epoch, utc_date("epoch_ms")))
    )


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the full responses that failed to parse, with a rejection ``reason``."""
    return (
        parsed_df.filter("pairs IS NULL")
        .drop("pairs")
        .withColumn("reason", reject_reason("body"))
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode valid responses into one row per price pair, with its coin and date."""
    return explode_price_pairs(parse_responses(responses)).select(*DECODED_COLUMNS)
