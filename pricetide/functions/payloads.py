"""Strict parsers for the price service's JSON response bodies. Partial parses are rejected."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import expr

PRICE_BODY_SCHEMA = "struct<prices: array<array<double>>>"
CATALOG_ENTRY_SCHEMA = "struct<id: variant, symbol: string, name: string>"

_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxNumLen', '2147483647',
    'columnNameOfCorruptRecord', 'damage')"""
# Doubles represent every integer below this limit exactly.
_MAX_EXACT_DOUBLE_INT = 2**53
# Matches a body in which no array starts with a value that has a fraction or an exponent.
_LISTS_START_WITH_INT_PATTERN = r"^(?:[^\[]*\[(?>[^,.eE\[]*)(?![.eE]))*+[^\[]*\z"
# Sentinel keys that delimit a body in its JSON envelope. Random, so a body cannot spoof them.
_OPENING = secrets.token_hex(12)
_CLOSING = secrets.token_hex(12)


def _parse_json_as_array_sql(json_expr: str, schema: str) -> str:
    """Build SQL that parses JSON into a one-element array, empty unless it all matches ``schema``.

    On its own, ``from_json`` ignores anything after the first value and returns partial results
    for malformed input. Wrapping the input in an envelope detects both cases. Input that escapes
    its enclosing array either adds an envelope key or drops one, and is rejected.
    """
    return f"""flatten(transform(
        array(from_json(
            concat('{{"parts":{{"{_OPENING}":[', {json_expr}, '],"{_CLOSING}":[]}}}}'),
            'parts map<string, array<{schema}>>, damage string',
            {_JSON_OPTIONS})),
        envelope -> if(
            envelope.damage IS NULL
                AND map_keys(envelope.parts) = array('{_OPENING}', '{_CLOSING}')
                AND size(envelope.parts['{_OPENING}']) = 1,
            envelope.parts['{_OPENING}'],
            array())))"""


def _parse_json_sql(json_expr: str, schema: str) -> str:
    return f"get({_parse_json_as_array_sql(json_expr, schema)}, 0)"


def parse_price_pairs(body: str) -> Column:
    """Parse a response body into ``epoch_ms, price`` pairs, or null if any part is invalid.

    A valid body is a JSON object whose ``prices`` array contains only pairs of an integer and a
    number or null. Timestamps that overflow ``bigint`` and prices that overflow ``double`` become
    null. Doubles cannot distinguish ``1.0`` from ``1`` and lose precision on large integers, so
    the rare body that may contain such a timestamp is parsed again with string values.
    """
    string_pairs_sql = f"""filter(
        {_parse_json_as_array_sql(body, "struct<prices: array<array<string>>>")},
        read -> forall(read.prices, pair -> size(pair) = 2 AND get(pair, 0) RLIKE '^-?[0-9]+$'))"""
    price_sql = "if(abs(pair[1]) < double('inf'), pair[1], NULL) AS price"
    return expr(f"""get(transform(
        filter({_parse_json_as_array_sql(body, PRICE_BODY_SCHEMA)}, doc -> doc.prices IS NOT NULL),
        doc -> if(
            forall(doc.prices, pair -> size(pair) = 2 AND abs(get(pair, 0)) < {_MAX_EXACT_DOUBLE_INT})
                AND {body} RLIKE r'{_LISTS_START_WITH_INT_PATTERN}',
            transform(doc.prices, pair -> struct(bigint(pair[0]) AS epoch_ms, {price_sql})),
            zip_with(get({string_pairs_sql}, 0).prices, doc.prices,
                (texts, pair) -> struct(try_cast(texts[0] AS bigint) AS epoch_ms, {price_sql})))
        ), 0)""")


def reject_reason(body: str) -> Column:
    """Return why :func:`parse_price_pairs` rejected a body. Not meaningful for valid bodies."""
    return expr(f"""CASE
        WHEN {body} IS NULL OR {body} = '' THEN 'no_body'
        WHEN size({_parse_json_as_array_sql(body, "string")}) = 0 THEN 'malformed'
        WHEN {_parse_json_sql(body, "struct<prices: array<string>>")}.prices IS NULL THEN 'no_prices'
        ELSE 'bad_pair' END""")


def parse_catalog_items(body: str) -> Column:
    """Parse the items of a coin list page, or return null unless the whole body is a JSON array.

    An array with non-object items does not match the declared schema, so it is parsed again item
    by item and those items become null. A string item can then look identical to an object. To
    distinguish them, check a copy of the page with escapes removed, where strings have no quotes.
    """
    entry_sql = _parse_json_sql("item", CATALOG_ENTRY_SCHEMA)
    without_escapes_sql = rf"regexp_replace({body}, r'\\.', '')"
    return expr(f"""coalesce(
        {_parse_json_sql(body, f"array<{CATALOG_ENTRY_SCHEMA}>")},
        zip_with(
            {_parse_json_sql(body, "array<string>")},
            {_parse_json_sql(without_escapes_sql, "array<string>")},
            (item, bare) -> if(bare LIKE '{{%"%', {entry_sql}, NULL)))""")


def extract_entry_id(item: str) -> Column:
    """Return the ID of an item from :func:`parse_catalog_items`, or null if it is not a string."""
    return expr(f"if(schema_of_variant({item}.id) = 'STRING', string({item}.id), NULL)")
