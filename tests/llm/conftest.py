"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import SparkSession

from pricetide.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture
def tiny_blocks(spread_out: SparkSession) -> SparkSession:
    """Return a session whose block size splits even a small corpus into many blocks and shards."""
    spread_out.conf.set(BLOCK_BYTES_SETTING, "1500")
    return spread_out
