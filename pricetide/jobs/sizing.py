"""Scale the number of shuffle partitions with row count to keep task size bounded."""

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import SparkSession

from pricetide.session import (
    SHUFFLE_PARTITIONS,
    session_settings,
    get_shuffle_partitions,
)

PARTITION_ROWS_SETTING = "spark.pricetide.shufflePartitionRows"
_DEFAULT_PARTITION_ROWS = 1_000_000


def scale_shuffle_partitions(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that sets enough shuffle partitions for ``num_rows`` price rows.

    Adaptive query execution coalesces small partitions, but cannot split those of a window, an
    aggregation or a non-skewed join. The session's setting is kept if it is already high enough.
    """
    required_partitions = math.ceil(
        num_rows
        / int(spark.conf.get(PARTITION_ROWS_SETTING, str(_DEFAULT_PARTITION_ROWS)))
    )
    if required_partitions <= get_shuffle_partitions(spark):
        return nullcontext()
    return session_settings(spark, {SHUFFLE_PARTITIONS: str(required_partitions)})
