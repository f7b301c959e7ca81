"""The standard set of tables that the jobs maintain, stored under one root directory."""

import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.functions.times import VALID_EPOCH_RANGE_MS, DAY_MS
from pricetide.session import run_concurrently
from pricetide.sources.tables import Partitioning, Table, open_table
from pricetide.workspace import make_temp_path

BY_MONTH = Partitioning("price_month", "date", "trunc(price_date, 'month')")
_HAS_DATE = "epoch_ms BETWEEN {} AND {}".format(*VALID_EPOCH_RANGE_MS)
_TICK_DATE = (
    f"if({_HAS_DATE}, date_from_unix_date(int(floor(epoch_ms / {DAY_MS}))), NULL)"
)
BY_DAY = Partitioning("price_day", "date", _TICK_DATE)
BY_WEEK = Partitioning("price_week", "date", f"trunc({_TICK_DATE}, 'week')")
BY_COIN_BUCKET = Partitioning("coin_bucket", "int", "pmod(hash(coin_id), 8)")

LAYOUTS: dict[str, dict[str, Any]] = {
    "responses": {"schema": schemas.PRICE_RESPONSES},
    "catalog_pages": {"schema": schemas.CATALOG_PAGES},
    "catalog": {
        "schema": f"{schemas.COIN_CATALOG}, change_type string",
        "partitioning": BY_COIN_BUCKET,
    },
    "history": {},
    "bronze": {"schema": schemas.DATED_PRICES, "partitioning": BY_MONTH},
    "silver": {"schema": schemas.SILVER, "partitioning": BY_MONTH},
    "landing": {"schema": schemas.LANDING},
    "warehouse": {"schema": schemas.DATED_PRICES, "partitioning": BY_MONTH},
    "hourly_ticks": {"schema": schemas.HOURLY_TICKS, "partitioning": BY_WEEK},
    "corrected_ticks": {"schema": schemas.CORRECTED_TICKS, "partitioning": BY_DAY},
    "current_prices": {"schema": schemas.PRICE_POINTS, "partitioning": BY_COIN_BUCKET},
    "invalid_runs": {},
    "invalid_requests": {},
    "rejected_responses": {},
    "unreadable_pages": {},
    "undated_prices": {},
    "unanswered_coins": {},
}


class Lake:
    """Provides access to each table in :data:`LAYOUTS` as a Parquet directory under ``root``.

    ``overrides`` maps a table stored elsewhere to its own :class:`Table` arguments. Omitted
    arguments default to the layout, except that its partitioning is not applied to catalog
    tables and connectors, which have their own layouts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: Mapping[str, Mapping[str, Any]] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})
        unknown_tables = self._overrides.keys() - LAYOUTS.keys()
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the shared temp directory, isolated from live tables."""
        return cls(spark, make_temp_path(spark, "lake"))

    def __getitem__(self, table: str) -> Table:
        settings = self._overrides.get(table, {})
        layout = LAYOUTS[table]
        if "name" in settings or "options" in settings and "path" not in settings:
            layout = {"schema": layout.get("schema")}
        else:
            layout = {"path": f"{self.root}/{table}", **layout}
        return open_table(self.spark, **{**layout, **settings})

    def with_table(self, table: str, **settings: Any) -> "Lake":
        """Return a copy of this lake with one table's :class:`Table` arguments overridden."""
        return Lake(self.spark, self.root, {**self._overrides, table: settings})

    def with_named(self, table: str, name: str | None = None) -> "Lake":
        """Return a copy with ``table`` in the catalog, under ``name`` or a generated name."""
        name = name or unique_table_name(table)
        settings = {
            "path": f"{self.root}/{table}.{name}",
            **self._overrides.get(table, {}),
        }
        return self.with_table(table, **{**settings, "name": name})

    def fill(self, **tables: DataFrame) -> "Lake":
        """Overwrite each given table with its DataFrame and return this lake."""
        writes = (partial(self[table].overwrite, df) for table, df in tables.items())
        run_concurrently(self.spark, *writes)
        return self


def unique_table_name(label: str) -> str:
    """Generate a catalog table name that is unique across jobs."""
    return f"pricetide_{label}_{uuid.uuid4().hex}"
