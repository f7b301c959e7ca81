"""TOML configuration of the lake and the price service for the CLI."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from pricetide.sources.lake import Lake
from pricetide.sources.price_service import PriceService
from pricetide.sources.tables import Partitioning


@dataclass(frozen=True)
class Config:
    """``lake`` is the root path; ``tables`` and ``service`` hold constructor arguments."""

    lake: str
    tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    service: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> "Config":
        """Read a configuration file."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def open_lake(self, spark: SparkSession) -> Lake:
        """Create a ``Lake`` from the configured root path and table settings."""
        tables = {table: dict(settings) for table, settings in self.tables.items()}
        for settings in tables.values():
            if "partitioning" in settings:
                settings["partitioning"] = Partitioning(**settings["partitioning"])
        return Lake(spark, self.lake, tables)

    def price_service(self) -> PriceService:
        """Create a ``PriceService`` from the service settings.

        ``secret_headers`` maps header names to environment variables, to keep keys out of files.
        """
        settings = dict(self.service)
        if "base_url" not in settings:
            raise ValueError(
                "The configuration needs a [service] section with a base_url."
            )
        headers = dict(settings.pop("headers", {}))
        for header, env_var in settings.pop("secret_headers", {}).items():
            if env_var not in os.environ:
                raise ValueError(
                    f"Header {header} needs the environment variable {env_var}."
                )
            headers[header] = os.environ[env_var]
        return PriceService(headers=headers, **settings)
