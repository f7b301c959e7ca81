"""DuckDB reference queries for each streaming job's expected output once all rows have arrived."""

from pricetide.operators.sql import SIGNALS
from pricetide.plans.sql import RUNS
from pricetide.sources.sql import SCREENED_RESPONSES


def _build_deduplicated_ticks_sql(condition: str) -> str:
    return f"""
    SELECT coin_id, epoch_ms, epoch_ms(epoch_ms)::DATE AS price_date, price, fetched_at
    FROM price_points
    WHERE {condition} AND epoch_us(fetched_at) - epoch_ms * 1000 BETWEEN 0 AND 96 * 3600000000
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, epoch_ms ORDER BY fetched_at, price NULLS LAST) = 1"""


_TICKS = f"ticks AS ({_build_deduplicated_ticks_sql('price > 0')})"

FIRST_SEEN_TICKS = _build_deduplicated_ticks_sql("true")

MERGED_WAREHOUSE = """
SELECT price_date, price, coin_id FROM warehouse_prices
UNION ALL
SELECT price_date, first(price ORDER BY fetched_at, epoch_ms, price), coin_id
FROM (SELECT *, epoch_ms(epoch_ms)::DATE AS price_date FROM price_points)
ANTI JOIN warehouse_prices USING (coin_id, price_date)
WHERE epoch_ms IS NOT NULL AND price > 0 GROUP BY ALL"""

LATEST_PRICES = """
SELECT coin_id, epoch_ms, price, fetched_at FROM price_points
WHERE epoch_ms IS NOT NULL AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY coin_id ORDER BY epoch_ms DESC, fetched_at DESC, price) = 1"""

DAILY_CANDLES = f"""
WITH {_TICKS}
SELECT coin_id, price_date, min_by(price, epoch_ms) AS open_price, max(price) AS high_price,
    min(price) AS low_price, max_by(price, epoch_ms) AS close_price, count(*) AS tick_count
FROM ticks GROUP BY ALL"""

SLIDING_AVERAGES = f"""
WITH {_TICKS}
SELECT coin_id, first_date, first_date + 4 AS last_date, count(*) AS tick_count,
    avg(price) AS mean_price
FROM (SELECT *, price_date - unnest([0, 1, 2, 3, 4]) AS first_date FROM ticks) GROUP BY ALL"""

CROSSOVER_ALERTS = f"""
WITH {_TICKS},
daily AS (SELECT coin_id, price_date, min_by(price, epoch_ms) AS price FROM ticks GROUP BY ALL),
{SIGNALS}
SELECT * EXCLUDE (place, side) FROM signals WHERE signal IS NOT NULL"""

FEED_OUTAGES = f"""
WITH {_TICKS}
SELECT *, coalesce(resumed_ms, (SELECT max(epoch_ms) FROM ticks)) - last_seen_ms AS silent_ms
FROM (
    SELECT coin_id, epoch_ms AS last_seen_ms,
        lead(epoch_ms) OVER (PARTITION BY coin_id ORDER BY epoch_ms) AS resumed_ms
    FROM ticks
)
WHERE silent_ms > 3 * 3600000"""

UNANSWERED_REQUESTS = f"""
WITH {RUNS}, {SCREENED_RESPONSES}
SELECT r.run_id, r.coin_id, started_at, count(response_id)::INT AS attempt_count
FROM run_coins r
LEFT JOIN screened j ON r.run_id = j.run_id AND r.coin_id = j.coin_id
    AND epoch_us(fetched_at) - epoch_us(started_at) BETWEEN 0 AND 3600000000
GROUP BY ALL HAVING count(response_id) = count(reason)"""
