"""DuckDB reference queries that define the expected output of the fetch plans."""

from pricetide.sources.sql import SCREENED_RESPONSES


def _parse_date_sql(column: str) -> str:
    pattern = r"\d{4}-\d{1,2}-\d{1,2}"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS DATE) END"


_QUOTED_ID_PATTERN = r"""(''[^''"\\]*''|"[^''"\\]*")"""

RUNS = rf"""
runs AS (
    SELECT *, {_parse_date_sql("run_date")} AS run_day,
        CASE WHEN regexp_full_match(coin_list, '\s*\[\s*({_QUOTED_ID_PATTERN}(\s*,\s*{_QUOTED_ID_PATTERN})*\s*,?)?\s*\]\s*')
        THEN list_distinct([id[2:-2] FOR id IN regexp_extract_all(coin_list, '{_QUOTED_ID_PATTERN}')]) END AS coins
    FROM load_runs
),
run_coins AS (
    SELECT run_id, started_at, run_day - 2 AS from_date, run_day + 1 AS to_date,
        unnest(coins) AS coin_id
    FROM runs WHERE run_day IS NOT NULL
)"""

MEMBERS = f"""{RUNS},
members AS (
    SELECT watchlist_id, unnest(coins) AS coin_id
    FROM (
        SELECT * FROM runs WHERE coins IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY watchlist_id ORDER BY started_at DESC, run_id DESC) = 1
    )
)"""

REQUESTS = f"""
requests AS (
    SELECT request_id, coin_id, requested_at,
        {_parse_date_sql("from_date")} AS from_date, {_parse_date_sql("to_date")} AS to_date
    FROM backfill_requests
),
valid_requests AS (SELECT * FROM requests WHERE from_date <= to_date)"""

REVIEWED_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, coin_id, epoch(from_date)::BIGINT AS from_s, epoch(to_date)::BIGINT AS to_s,
    CASE
        WHEN from_date IS NULL OR to_date IS NULL THEN 'bad_date'
        WHEN from_date > to_date THEN 'reversed'
        WHEN make_timestamp(epoch_us(requested_at))::DATE - from_date > 360 THEN 'too_old'
        WHEN coin_id NOT IN (SELECT coin_id FROM coin_catalog) THEN 'unknown_coin'
        ELSE 'ok' END AS status
FROM requests"""

COALESCED_REQUESTS = f"""
WITH {REQUESTS},
starts AS (
    SELECT DISTINCT coin_id, from_date FROM valid_requests r
    WHERE NOT EXISTS (
        FROM valid_requests o
        WHERE o.coin_id = r.coin_id AND o.from_date < r.from_date AND o.to_date >= r.from_date)
)
SELECT r.coin_id, s.from_date, max(to_date) AS to_date, count(*) AS request_count,
    min(request_id) AS first_request_id
FROM valid_requests r ASOF JOIN starts s ON r.coin_id = s.coin_id AND r.from_date >= s.from_date
GROUP BY ALL"""

REQUESTED_POINTS = f"""
WITH {REQUESTS}
SELECT coin_id, epoch_ms, price, fetched_at FROM price_points p
WHERE EXISTS (
    FROM valid_requests r
    WHERE r.coin_id = p.coin_id AND p.epoch_ms BETWEEN epoch_ms(from_date) AND epoch_ms(to_date))"""

MISSING_RANGES = """
WITH days AS (
    SELECT DISTINCT coin_id, price_date FROM warehouse_prices
    WHERE price_date IS NOT NULL AND price > 0
),
expected AS (
    SELECT coin_id, newest,
        unnest(generate_series(first_day, newest, INTERVAL 1 DAY))::DATE AS price_date
    FROM (
        SELECT coin_id, min(price_date) AS first_day, (SELECT max(price_date) FROM days) AS newest
        FROM days GROUP BY coin_id
    )
),
missing AS (
    SELECT *, price_date - (row_number() OVER (PARTITION BY coin_id ORDER BY price_date))::INT gap
    FROM expected ANTI JOIN days USING (coin_id, price_date)
)
SELECT coin_id, min(price_date) AS from_date, max(price_date) + 1 AS to_date,
    count(*)::INT AS missing_days, max(price_date) = newest AS still_open,
    newest - min(price_date) > 2 AS needs_backfill
FROM missing GROUP BY coin_id, gap, newest"""

UNANSWERED_RANGES = f"""
WITH {RUNS}, {REQUESTS}, {SCREENED_RESPONSES},
wanted AS (
    SELECT coin_id, epoch(from_date)::BIGINT AS from_s, epoch(to_date)::BIGINT AS to_s,
        count(*) AS wanted_by
    FROM (FROM run_coins UNION ALL BY NAME FROM valid_requests) GROUP BY ALL
)
SELECT *, CASE
    WHEN attempts = 0 THEN 'fetch'
    WHEN last_status // 100 = 4 AND last_status NOT IN (408, 429) THEN 'give_up'
    ELSE 'retry' END AS action
FROM (
    SELECT coin_id, from_s, to_s, wanted_by, count(response_id) AS attempts,
        last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM wanted LEFT JOIN screened USING (coin_id, from_s, to_s)
    GROUP BY ALL HAVING count(response_id) = count(reason)
)"""

SCHEDULE_GAPS = f"""
WITH {RUNS},
timed AS (SELECT *, floor(epoch(started_at) / 3600)::BIGINT AS hour FROM runs),
valid AS (FROM timed WHERE run_day IS NOT NULL AND coins IS NOT NULL),
due AS (
    SELECT watchlist_id, unnest(range(min(hour), (SELECT max(hour) + 1 FROM timed))) AS hour
    FROM valid GROUP BY watchlist_id
),
skipped AS (
    SELECT *, epoch_ms(hour * 3600000)::DATE AS day, (
        SELECT min(v.hour) FROM valid v
        WHERE v.watchlist_id = due.watchlist_id AND v.hour > due.hour
    ) AS resumed
    FROM due ANTI JOIN valid USING (watchlist_id, hour)
)
SELECT watchlist_id, to_timestamp(min(hour) * 3600) AS paused_at,
    to_timestamp(resumed * 3600) AS resumed_at, count(*)::INT AS skipped_hours,
    (count(DISTINCT day) FILTER (NOT EXISTS (
        FROM valid v WHERE v.watchlist_id = s.watchlist_id AND v.hour > s.hour
            AND s.day BETWEEN v.run_day - 2 AND v.run_day
    )))::INT AS unrecovered_days
FROM skipped s GROUP BY watchlist_id, resumed"""
