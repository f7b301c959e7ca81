"""DuckDB reference queries that define the expected output of payload decoding."""

SCREENED_RESPONSES = """
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM price_responses
),
screened AS (
    SELECT *, CASE
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.prices') IS DISTINCT FROM 'ARRAY' THEN 'no_prices'
        WHEN len(list_filter(json_extract(doc, '$.prices[*]'), lambda pair: (
            json_array_length(pair) = 2
            AND json_type(pair, '$[0]') IN ('BIGINT', 'UBIGINT')
            AND json_type(pair, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        ) IS NOT TRUE)) > 0 THEN 'bad_pair' END AS reason
    FROM documents
)"""

PRICE_PAIRS = f"""{SCREENED_RESPONSES},
good AS (SELECT * FROM screened WHERE reason IS NULL),
pairs AS (
    SELECT * EXCLUDE (pair),
        (pair ->> 0)::BIGINT AS epoch_ms,
        epoch_ms((pair ->> 0)::BIGINT)::DATE AS price_date,
        (pair ->> 1)::DOUBLE AS price
    FROM (
        SELECT response_id, generate_subscripts(items, 1)::INT AS pair_no, coin_id, fetched_at,
            unnest(items) AS pair
        FROM (SELECT *, json_extract(doc, '$.prices[*]') AS items FROM good)
    )
)"""

COIN_LIST_ENTRIES = """
entries AS (
    SELECT snapshot_date, page_id, position,
        item ->> 'id' AS coin_id, item ->> 'symbol' AS symbol, item ->> 'name' AS coin_name
    FROM (
        SELECT *, generate_subscripts(items, 1) AS position, unnest(items) AS item
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items
            FROM catalog_pages
        )
    )
    WHERE json_type(item, '$.id') = 'VARCHAR'
),
listings AS (
    SELECT coin_id, symbol, coin_name, snapshot_date FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, coin_id ORDER BY page_id DESC, position DESC) = 1
)"""

COIN_ID_LOOKUP = f"""
WITH {COIN_LIST_ENTRIES}
SELECT coin_id FROM entries
WHERE coin_name = 'Quorlin' AND snapshot_date = (SELECT max(snapshot_date) FROM entries)"""

DECODED_PRICES = f"""
WITH {PRICE_PAIRS}
SELECT response_id, pair_no, coin_id, epoch_ms, price_date, price FROM pairs"""
