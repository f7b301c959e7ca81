"""Aggregates that select one row per group and support partial (map-side) aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def first_by(*sort_exprs: str) -> Column:
    """Return the first row in sort order, as a struct of the sort expressions.

    Plain columns keep their names in the struct. Negate a number to sort it descending.
    """
    return expr(f"min(struct({', '.join(sort_exprs)}))")


def opening_tick() -> Column:
    """Return the earliest tick among valid feed rows. No prior deduplication is needed."""
    return first_by("epoch_ms", "fetched_at", "price")


def closing_tick() -> Column:
    """Return the latest tick among valid feed rows. No prior deduplication is needed."""
    return first_by("-epoch_ms", "fetched_at", "price", "epoch_ms")


def sorted_median(values: str) -> Column:
    """Return the median of a sorted array of non-null values, or null if it is empty."""
    return expr(
        f"(get({values}, int((size({values}) - 1) / 2)) + get({values}, int(size({values}) / 2)))"
        " / 2"
    )
