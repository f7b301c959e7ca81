"""Strict parsers for user-entered strings in run parameters, requests and coin names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    regexp_extract_all,
    translate,
    trim,
    when,
)

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"

_QUOTED_ID_PATTERN = r"""(?:'[^'"\\]*'|"[^'"\\]*")"""
# The quantifier is possessive so that a list of any length is matched without recursion.
_COIN_LIST_PATTERN = rf"^\s*\[\s*(?:{_QUOTED_ID_PATTERN}\s*(?:,\s*|(?=\])))*+\]\s*\z"
_ID_CAPTURE_PATTERN = r"""['"]([^'"]*)['"]"""


def parse_strict_date(col_name: str) -> Column:
    """Parse dates like ``2024-06-01`` or ``2024-6-1``; null for other formats or invalid dates."""
    return when(
        col(col_name).rlike(_DATE_PATTERN), expr(f"try_cast({col_name} AS date)")
    )


def parse_coin_list(col_name: str) -> Column:
    """Parse a list like ``['a', "b",]`` into distinct IDs; null unless the whole string matches."""
    ids = regexp_extract_all(col_name, lit(_ID_CAPTURE_PATTERN), 1)
    return when(col(col_name).rlike(_COIN_LIST_PATTERN), array_distinct(ids))


def normalize_text(col_name: str) -> Column:
    """Trim spaces and lowercase ASCII letters. Accented characters and homoglyphs stay distinct."""
    return translate(trim(col_name), string.ascii_uppercase, string.ascii_lowercase)
