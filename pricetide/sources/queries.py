"""Queries that decode raw payloads from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.defaults import LEAD_COIN_NAME
from pricetide.sources.catalog_pages import find_coin_ids
from pricetide.sources.datasets import Datasets
from pricetide.sources.responses import decode_responses


def coin_id_lookup(
    spark: SparkSession, data_dir: str, name: str = LEAD_COIN_NAME
) -> DataFrame:
    """Look up coin IDs by display name in the latest coin list snapshot.

    Price requests require an ID, but users know coins by name. The match is exact, and a name
    can map to zero or more IDs.
    """
    return find_coin_ids(Datasets(spark, data_dir).catalog_pages, name)


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price in each valid response.

    Prices are not filtered or deduplicated, so each row can be traced to its request and its
    position in the response.
    """
    return decode_responses(Datasets(spark, data_dir).responses)
