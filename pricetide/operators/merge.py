"""Key-based inserts and upserts for table formats that have no ``MERGE`` statement.

In a partitioned table, the keys must determine the partition. Reads are pruned to the partitions
that a batch touches and, in any table, to the batch's range of dates, times or ids. Cost
therefore scales with the batch rather than the table's history.

Pass ``one_per_key`` for rows that were aggregated by the keys. They cannot be skewed, so the
join can reuse the aggregation's shuffle, and they are cached so the aggregation runs only once.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from pricetide.operators.joins import lookup_join
from pricetide.sources.tables import Table
from pricetide.workspace import ScratchSpace, cached

DAY_KEY = ("coin_id", "price_date")
TICK_KEY = ("epoch_ms", "coin_id")


def anti_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    *,
    one_per_key: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``stored``.

    The input is not deduplicated, and a key containing a null never matches.
    """
    stored_keys = stored.select(*keys).distinct()
    if one_per_key:
        return rows.join(stored_keys, list(keys), "left_anti").select(*rows.columns)
    return lookup_join(rows, stored_keys, keys, "left_anti")


def filter_new_rows(
    table: Table, rows: DataFrame, keys: Sequence[str], *, one_per_key: bool = False
) -> DataFrame:
    """Return the rows whose key is not in the table, or all rows if the table does not exist."""
    table.prepare()
    if not table.exists():
        return rows
    stored = _read_overlapping_rows(table, rows, keys)
    return anti_join_stored(rows, stored, keys, one_per_key=one_per_key)


def insert_missing(
    table: Table, rows: DataFrame, keys: Sequence[str], *, one_per_key: bool = False
) -> None:
    """Append rows with new keys, creating the table if needed. Existing rows are unchanged."""
    # The rows are read twice: once to compute their bounds and once to write them.
    with cached(rows) if one_per_key and table.exists() else nullcontext():
        append_atomic_per_key(
            table, filter_new_rows(table, rows, keys, one_per_key=one_per_key), keys
        )


def append_atomic_per_key(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append rows atomically per key: an interrupted write stores all of a key's rows or none.

    Files are committed together. Connectors commit per task, so the rows are repartitioned by
    key, after being materialized in case they were derived from the target table.
    """
    with ScratchSpace(table.spark) as scratch:
        if table.is_connector:
            rows = scratch.materialize(rows, "inserts").repartition(*keys)
        table.append(rows)


def upsert(table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``changes`` into a table with one row per key, replacing rows with matching keys.

    ``changes`` is read several times, so pass it cached or materialized.
    """
    if not table.exists():
        table.append(changes)
        return
    unchanged = anti_join_stored(
        table.read_around(changes, None), changes, keys, one_per_key=True
    )
    table.rewrite(unchanged.unionByName(changes))


def _read_overlapping_rows(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    range_keys = (key for key in keys if dict(rows.dtypes)[key] in ("date", "bigint"))
    return table.read_around(rows, next(range_keys, None))
