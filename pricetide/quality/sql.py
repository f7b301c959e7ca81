"""DuckDB reference queries that define the expected results of the data quality checks."""

import string

from pricetide.jobs.sql import SILVER
from pricetide.operators.sql import DAILY, TICKS, moving_averages_cte
from pricetide.plans.sql import RUNS
from pricetide.sources.sql import COIN_LIST_ENTRIES, SCREENED_RESPONSES, PRICE_PAIRS

LATEST_ROWS = """
SELECT (row_number() OVER (
    ORDER BY fetched_at DESC, epoch_ms DESC NULLS LAST, coin_id, price NULLS LAST))::INT AS row_no,
    coin_id, epoch_ms, price, fetched_at
FROM price_points QUALIFY row_no <= 20"""

REVISIONS = """
SELECT coin_id, epoch_ms, count(DISTINCT price)::INT AS version_count,
    first(price ORDER BY fetched_at, price) AS first_price,
    first(price ORDER BY fetched_at DESC, price) AS last_price,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM price_points WHERE epoch_ms IS NOT NULL AND price IS NOT NULL
GROUP BY ALL HAVING version_count > 1"""

HOURLY_COVERAGE = f"""
WITH {TICKS},
hours AS (
    SELECT coin_id, unnest(range(min(price_date), max(price_date) + 1, INTERVAL 1 HOUR)) AS hour
    FROM ticks GROUP BY coin_id
),
filled AS (
    SELECT coin_id, hour::DATE AS price_date, hour(hour) AS hour_no, coalesce(ticks, 0) AS ticks
    FROM hours LEFT JOIN (
        SELECT coin_id, date_trunc('hour', epoch_ms(epoch_ms)) AS hour, count(*) AS ticks
        FROM ticks GROUP BY ALL
    ) USING (coin_id, hour)
)
SELECT coin_id, price_date, sum(ticks)::BIGINT AS tick_count,
    (count(*) FILTER (ticks > 0))::INT AS hours_covered,
    max(hour_no - last_covered)::INT AS longest_gap_hours
FROM (
    SELECT *, max(if(ticks > 0, hour_no, -1))
        OVER (PARTITION BY coin_id, price_date ORDER BY hour_no) AS last_covered
    FROM filled
)
GROUP BY ALL"""

STALE_QUOTES = f"""
WITH {TICKS}
SELECT coin_id, min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms, price, count(*) AS tick_count,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, epoch_ms = max(epoch_ms) OVER (PARTITION BY coin_id) AS is_last,
        row_number() OVER (PARTITION BY coin_id ORDER BY epoch_ms)
            - row_number() OVER (PARTITION BY coin_id, price ORDER BY epoch_ms) AS stretch
    FROM ticks
)
GROUP BY coin_id, price, stretch HAVING count(*) >= 24"""

SPIKES = f"""
WITH {TICKS}
SELECT coin_id, epoch_ms, price, median(price) OVER around AS neighbour_median,
    if(price > neighbour_median, 'high', 'low') AS direction
FROM ticks
WINDOW around AS (
    PARTITION BY coin_id ORDER BY epoch_ms
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER around >= 4
    AND (price > 2 * neighbour_median OR price < neighbour_median / 2)"""

EXACT_CARDINALITY = """
SELECT period_kind, date_trunc(period_kind, epoch_ms(epoch_ms))::DATE AS period_start,
    count(*) AS row_count, count(DISTINCT coin_id) AS coins,
    count(DISTINCT (coin_id, epoch_ms)) AS points
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM price_points)
WHERE epoch_ms IS NOT NULL GROUP BY ALL"""

SORTED_MONTHLY_PRICES = """
SELECT coin_id, date_trunc('month', epoch_ms(epoch_ms))::DATE AS month_start,
    list(price ORDER BY price) AS prices
FROM price_points WHERE epoch_ms IS NOT NULL AND price > 0 GROUP BY ALL"""

SORTED_DAILY_DELAYS = """
SELECT epoch_ms(epoch_ms)::DATE AS price_date, list(delay_ms ORDER BY delay_ms) AS delays
FROM (
    SELECT epoch_ms, epoch_us(min(fetched_at)) // 1000 - epoch_ms AS delay_ms
    FROM price_points WHERE epoch_ms IS NOT NULL GROUP BY coin_id, epoch_ms
)
GROUP BY ALL"""

RUN_AUDIT = f"""
WITH {RUNS}, {SCREENED_RESPONSES},
counted AS (
    SELECT run_id, len(coins)::INT AS listed,
        (SELECT count(DISTINCT coin_id) FROM screened j
            WHERE j.run_id = r.run_id AND j.coin_id IN r.coins AND reason IS NULL)::INT AS answered,
        (SELECT count(DISTINCT coin_id) FROM screened j
            WHERE j.run_id = r.run_id AND j.coin_id IN r.coins)::INT AS called
    FROM runs r WHERE run_day IS NOT NULL AND coins IS NOT NULL
)
SELECT run_id,
    CASE
        WHEN listed IS NULL THEN 'invalid'
        WHEN answered = listed THEN 'complete'
        WHEN answered > 0 THEN 'partial'
        ELSE 'failed' END AS status,
    listed, answered, called - answered AS failed, listed - called AS unfetched
FROM load_runs LEFT JOIN counted USING (run_id)"""

FETCH_OVERLAP = f"""
WITH {PRICE_PAIRS},
events AS (
    SELECT fetched_at, 'response' AS kind FROM screened
    UNION ALL SELECT fetched_at, 'bad' FROM screened WHERE reason IS NOT NULL
    UNION ALL SELECT fetched_at, 'pair' FROM pairs
    UNION ALL SELECT min(fetched_at), 'new' FROM pairs GROUP BY coin_id, epoch_ms
)
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS fetch_hour,
    count(*) FILTER (kind = 'response') AS response_count,
    count(*) FILTER (kind = 'bad') AS bad_responses,
    count(*) FILTER (kind = 'pair') AS pair_count, count(*) FILTER (kind = 'new') AS new_points
FROM events GROUP BY ALL"""

KNOWN_PRICE_STATUS = f"""
WITH {DAILY}
SELECT check_id, coin_id, price_date, quoted_price, price AS stored_price,
    CASE
        WHEN coin_id IS NULL OR price_date IS NULL OR quoted_price IS NULL THEN 'invalid'
        WHEN quoted_price <= 0 OR NOT isfinite(quoted_price) THEN 'invalid'
        WHEN price IS NULL THEN 'missing'
        WHEN abs(price - quoted_price) <= 0.005 * quoted_price THEN 'ok'
        ELSE 'mismatch' END AS status
FROM known_prices LEFT JOIN daily USING (coin_id, price_date)"""


def _profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count,
    count(*) - count(price_date) AS null_dates, count(*) - count(price) AS null_prices,
    count(*) FILTER (price <= 0) AS nonpositive_prices,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
    (SELECT count(*) FROM (
        SELECT coin_id, price_date FROM {table} GROUP BY ALL HAVING count(price_date) > 1
    )) AS repeated_keys,
    min(price_date) AS first_date, max(price_date) AS last_date
FROM {table}"""


TABLE_PROFILES = " UNION ALL ".join(
    map(_profile_sql, ("bronze_prices", "landing_prices", "warehouse_prices"))
)

MERGE_LOSSES = """
SELECT coin_id, price_date, count(*) AS landed_rows, count(DISTINCT price) AS landed_prices,
    bool_or(stored IS NOT NULL) AS blocked,
    count(DISTINCT price) FILTER (NOT list_contains(stored, price)) AS lost_prices
FROM landing_prices
LEFT JOIN (SELECT coin_id, price_date, list(price) AS stored FROM warehouse_prices GROUP BY ALL)
    USING (coin_id, price_date)
WHERE price_date IS NOT NULL GROUP BY ALL"""

RECONCILIATION = """
WITH days AS (
    SELECT coin_id, price_date, count(b.price) > 0 AS in_bronze, count(w.price) > 0 AS in_warehouse,
        bool_or(abs(b.price - w.price) <= 0.005 * b.price) AS agrees
    FROM (SELECT DISTINCT * FROM bronze_prices WHERE price > 0) b
    FULL JOIN (SELECT DISTINCT * FROM warehouse_prices WHERE price > 0) w
        USING (coin_id, price_date)
    WHERE price_date IS NOT NULL GROUP BY coin_id, price_date
)
SELECT coin_id, count(*) FILTER (NOT in_warehouse) AS bronze_only_days,
    count(*) FILTER (NOT in_bronze) AS warehouse_only_days,
    count(*) FILTER (agrees) AS agreeing_days, count(*) FILTER (NOT agrees) AS differing_days,
    min(price_date) FILTER (NOT agrees) AS first_differing_date
FROM days GROUP BY ALL"""


def _normalize_text_sql(expr: str) -> str:
    return f"translate(trim({expr}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


NAME_COLLISIONS = f"""
SELECT *, count(*) OVER (PARTITION BY name_key) AS similar_coins,
    count(*) OVER (PARTITION BY coin_name) AS exact_coins
FROM (SELECT coin_id, coin_name, {_normalize_text_sql("coin_name")} AS name_key FROM coin_catalog)
WHERE name_key <> '' QUALIFY similar_coins > 1"""

UNKNOWN_WATCHLIST_IDS = f"""
WITH {RUNS}
SELECT listed_id, count(DISTINCT run_id) AS run_count,
    count(DISTINCT watchlist_id) AS watchlist_count, min(coin_id) AS suggested_id
FROM (SELECT run_id, watchlist_id, unnest(coins) AS listed_id FROM runs)
LEFT JOIN coin_catalog ON {_normalize_text_sql("coin_id")} = {_normalize_text_sql("listed_id")}
WHERE listed_id NOT IN (SELECT coin_id FROM coin_catalog) GROUP BY ALL"""

SNAPSHOT_AUDIT = f"""
WITH {COIN_LIST_ENTRIES},
page_totals AS (
    SELECT snapshot_date, count(*) AS page_count,
        count(*) FILTER (json_type(doc) IS DISTINCT FROM 'ARRAY') AS unreadable_pages,
        coalesce(sum(json_array_length(doc)), 0)::BIGINT AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM catalog_pages)
    GROUP BY ALL
)
SELECT snapshot_date, page_count, unreadable_pages, items - count(coin_id) AS items_without_id,
    count(coin_id) - count(DISTINCT coin_id) AS repeated_entries,
    count(DISTINCT coin_id) AS coin_count
FROM page_totals LEFT JOIN entries USING (snapshot_date)
GROUP BY snapshot_date, page_count, unreadable_pages, items"""

SHIFTED_BOUNDS = f"""
WITH {RUNS}, {PRICE_PAIRS}
SELECT response_id, run_id, coin_id, from_s - epoch(from_date)::BIGINT AS from_shift_s,
    to_s - epoch(to_date)::BIGINT AS to_shift_s,
    CASE WHEN count(reason) = 0 THEN (count(*) FILTER (
        epoch_ms NOT BETWEEN epoch_ms(from_date) AND epoch_ms(to_date)))::INT END AS stray_pairs
FROM run_coins JOIN screened USING (run_id, coin_id) LEFT JOIN pairs USING (response_id, coin_id)
WHERE from_shift_s <> 0 OR to_shift_s <> 0 GROUP BY ALL"""

AVERAGE_DISTORTION = f"""
WITH {DAILY}, {moving_averages_cte("daily")},
errors AS (
    SELECT coin_id, price_date, abs(s.moving_avg_20 / d.moving_avg_20 - 1) AS error
    FROM ({SILVER}) s JOIN averaged d USING (coin_id, price_date)
)
SELECT coin_id, count(DISTINCT price_date) AS day_count, count(*) - day_count AS surplus_rows,
    count(DISTINCT price_date) FILTER (error > 0.005) AS distorted_days,
    max(error) FILTER (error > 0.005) AS worst_error
FROM errors GROUP BY coin_id"""
