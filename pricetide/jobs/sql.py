"""DuckDB reference queries for the expected table contents after each job."""

from pricetide.operators.sql import DAILY, moving_averages_cte, daily_prices_cte
from pricetide.plans.sql import REQUESTS, RUNS
from pricetide.sources.sql import (
    COIN_LIST_ENTRIES,
    COIN_ID_LOOKUP,
    PRICE_PAIRS,
    SCREENED_RESPONSES,
)

_ROW_ORDER = "price_date NULLS FIRST, price NULLS FIRST"
_WITHIN_BOUNDS = "epoch_ms BETWEEN epoch_ms(from_date) AND epoch_ms(to_date)"
_STORED_PRICES = "SELECT price_date, price, coin_id FROM warehouse_prices"

_LANDED_CTE = f"""{RUNS}, {PRICE_PAIRS},
landed AS (
    SELECT run_id, started_at, coin_id, epoch_ms, price_date, price
    FROM run_coins
    JOIN (SELECT run_id, coin_id, min(response_id) AS response_id FROM good GROUP BY ALL)
        USING (run_id, coin_id)
    JOIN pairs USING (response_id, coin_id)
    WHERE {_WITHIN_BOUNDS}
)"""

NEWEST_CATALOG = f"""
WITH {COIN_LIST_ENTRIES}
SELECT * FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)"""

UPDATED_CATALOG = f"""
SELECT coalesce(n.coin_id, c.coin_id) AS coin_id,
    if(n.coin_id IS NULL, c.symbol, n.symbol) AS symbol,
    if(n.coin_id IS NULL, c.coin_name, n.coin_name) AS coin_name,
    CASE
        WHEN c.coin_id IS NULL THEN 'new'
        WHEN n.coin_id IS NULL THEN 'delisted'
        WHEN n.symbol IS DISTINCT FROM c.symbol THEN 'changed'
        WHEN n.coin_name IS DISTINCT FROM c.coin_name THEN 'changed'
        ELSE 'same' END AS change_type
FROM ({NEWEST_CATALOG}) n FULL JOIN coin_catalog c ON n.coin_id = c.coin_id"""

RUN_CALLS = f"""
WITH {RUNS}
SELECT run_id, coin_id, 'USD' AS vs_currency, from_date, to_date,
    epoch(from_date)::BIGINT AS from_s, epoch(to_date)::BIGINT AS to_s,
    '/coins/' || coin_id || '/market_chart/range' AS request_path
FROM run_coins"""

REJECTED_RESPONSES = f"""
WITH {SCREENED_RESPONSES}
SELECT response_id, coin_id, http_status, reason FROM screened WHERE reason IS NOT NULL"""

RANGE_HISTORY = f"""
WITH {PRICE_PAIRS}
SELECT price_date, price, coin_id FROM pairs
WHERE response_id IN (
    SELECT response_id FROM good WHERE from_s = 1717200000 AND to_s = 1727740800
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

LABELLED_HISTORY = f"""
WITH {moving_averages_cte("bronze_prices", _ROW_ORDER)}
SELECT price_date, price, coin_id, coalesce(coin_name, coin_id) AS coin_label,
    moving_avg_5 AS moving_avg
FROM averaged LEFT JOIN coin_catalog USING (coin_id)"""

LEAD_COIN_NAME_AVERAGES = f"""
WITH history AS (FROM ({RANGE_HISTORY}) WHERE coin_id IN ({COIN_ID_LOOKUP})),
{moving_averages_cte("history", _ROW_ORDER)}
SELECT coin_id, 'Quorlin' AS coin_name, price_date, price, moving_avg_5 AS moving_avg
FROM averaged"""

BACKFILLED_BRONZE = f"""
WITH {REQUESTS}, {PRICE_PAIRS}
SELECT price_date, price, coin_id FROM bronze_prices
UNION ALL
SELECT price_date, price, coin_id
FROM valid_requests
JOIN (SELECT request_id, coin_id, min(response_id) AS response_id FROM good GROUP BY ALL)
    USING (request_id, coin_id)
JOIN pairs USING (response_id, coin_id)
WHERE {_WITHIN_BOUNDS}"""

BACKFILLED_SILVER = f"""
WITH {REQUESTS}, {PRICE_PAIRS},
bronze AS (
    SELECT price_date, price, coin_id FROM bronze_prices
    UNION ALL
    SELECT price_date, first(price ORDER BY epoch_ms, price), coin_id
    FROM valid_requests
    JOIN good USING (request_id, coin_id)
    JOIN pairs USING (response_id, coin_id)
    ANTI JOIN bronze_prices USING (coin_id, price_date)
    WHERE {_WITHIN_BOUNDS} AND price IS NOT NULL
    GROUP BY ALL
), {moving_averages_cte("bronze", _ROW_ORDER)}
SELECT * EXCLUDE (place) FROM averaged"""

COMPACTED_BRONZE = """
SELECT price_date, price, coin_id, count(*) AS copies FROM bronze_prices GROUP BY ALL"""

SILVER = f"""
WITH {moving_averages_cte("bronze_prices", _ROW_ORDER)}
SELECT * EXCLUDE (place) FROM averaged"""

SILVER_CHANGES = f"""
WITH {DAILY}, {daily_prices_cte("warehouse_prices", "late")},
combined AS (
    SELECT *, false AS is_new FROM daily
    UNION ALL
    SELECT *, true FROM late ANTI JOIN daily USING (coin_id, price_date)
), {moving_averages_cte("combined")}
SELECT * EXCLUDE (place, is_new), if(is_new, 'inserted', 'updated') AS change_type FROM averaged a
WHERE EXISTS (
    FROM averaged n
    WHERE n.is_new AND n.coin_id = a.coin_id AND a.place - n.place BETWEEN 0 AND 20)"""

LANDED_PRICES = f"""
WITH {_LANDED_CTE}
SELECT run_id, price_date, price, coin_id FROM landed"""

MERGED_WAREHOUSE = f"""
{_STORED_PRICES}
UNION ALL
SELECT price_date, price, coin_id
FROM landing_prices ANTI JOIN warehouse_prices USING (coin_id, price_date)"""

WAREHOUSE_AVERAGES = f"""
WITH {daily_prices_cte(f"({MERGED_WAREHOUSE})")}, {moving_averages_cte("daily")}
SELECT * EXCLUDE (place) FROM averaged"""

WAREHOUSE_AFTER_RUNS = f"""
WITH {_LANDED_CTE}
{_STORED_PRICES}
UNION ALL
SELECT price_date, price, coin_id FROM landed ANTI JOIN warehouse_prices USING (coin_id, price_date)
QUALIFY rank() OVER (PARTITION BY coin_id, price_date ORDER BY started_at, run_id) = 1"""

SILVER_AFTER_RUNS = f"""
WITH {daily_prices_cte(f"({WAREHOUSE_AFTER_RUNS})")}, {moving_averages_cte("daily")}
SELECT * EXCLUDE (place) FROM averaged"""

ALL_STORES_MERGED = f"""
WITH backfilled AS (
    {_STORED_PRICES}
    UNION ALL BY NAME
    FROM bronze_prices ANTI JOIN warehouse_prices USING (coin_id, price_date)
)
FROM backfilled
UNION ALL BY NAME
FROM landing_prices ANTI JOIN backfilled USING (coin_id, price_date)"""

TICKS_AFTER_RUNS = f"""
WITH {_LANDED_CTE}
SELECT coin_id, epoch_ms, price_date, price, run_id FROM landed
QUALIFY row_number() OVER (
    PARTITION BY coin_id, epoch_ms ORDER BY started_at, run_id, price NULLS LAST) = 1"""

RECOVERED_WAREHOUSE = f"""
{_STORED_PRICES}
UNION ALL
SELECT DISTINCT price_date, price, coin_id
FROM landing_prices ANTI JOIN warehouse_prices USING (coin_id, price_date)
WHERE price_date IS NOT NULL"""


def _build_latest_versions_sql(table: str) -> str:
    return f"""(
    SELECT coin_id, epoch_ms, price, fetched_at FROM {table}
    WHERE epoch_ms IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY coin_id, epoch_ms ORDER BY fetched_at DESC, price) = 1
)"""


CORRECTED_TICKS = f"""
WITH {PRICE_PAIRS},
versions AS (
    SELECT *, true AS stored FROM {_build_latest_versions_sql("price_points")}
    UNION ALL
    SELECT *, false FROM {_build_latest_versions_sql("pairs")}
)
SELECT * EXCLUDE (starting), CASE
    WHEN starting IS NULL THEN 'inserted' WHEN starting <> price THEN 'corrected'
    ELSE 'same' END AS change_type
FROM (
    SELECT coin_id, epoch_ms, first(price ORDER BY fetched_at DESC, stored DESC) AS price,
        max(fetched_at) AS fetched_at, max(price) FILTER (stored) AS starting
    FROM versions GROUP BY ALL
)"""
