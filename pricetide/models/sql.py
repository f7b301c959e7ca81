"""DuckDB reference SQL for the rows and non-predicted columns that each model must return."""

from pricetide.operators.sql import DAILY, SIGNALS, TICKS

_HELD_OUT = "price_date > (SELECT max(price_date) - 30 FROM daily)"

HELD_OUT_SIDES = f"""
WITH {DAILY}, {SIGNALS}
SELECT coin_id, price_date, side::INT AS side,
    CASE WHEN len(later) = 3 THEN list_contains(later, -side) END AS crossed
FROM (
    SELECT *, list(side) OVER (
        PARTITION BY coin_id ORDER BY price_date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS later
    FROM sides
)
WHERE side IS NOT NULL AND {_HELD_OUT}"""

HELD_OUT_PRICES = f"""
WITH {DAILY}
SELECT coin_id, price_date, previous_price, price
FROM daily
JOIN (SELECT coin_id, price_date + 1 AS price_date, price AS previous_price FROM daily)
    USING (coin_id, price_date)
WHERE {_HELD_OUT}"""

NEXT_DAY_FORECAST_INPUTS = f"""
WITH {DAILY}
SELECT coin_id, max(daily.price_date) + 1 AS price_date,
    max_by(price, daily.price_date) AS previous_price
FROM daily GROUP BY coin_id"""

COIN_PROFILES = f"""
WITH {DAILY}
SELECT coin_id, stddev_samp(move) AS volatility, sum(move) AS log_growth, max(fall) AS max_drawdown
FROM (
    SELECT coin_id, ln(price / lag(price) OVER w) AS move, 1 - price / max(price) OVER w AS fall
    FROM daily WINDOW w AS (PARTITION BY coin_id ORDER BY price_date)
)
GROUP BY ALL HAVING count(*) >= 21"""

SCORED_TICKS = f"""
WITH {TICKS}
SELECT coin_id, epoch_ms, price FROM ticks
UNION ALL
SELECT DISTINCT coin_id, epoch_ms, price FROM price_points
WHERE epoch_ms IS NOT NULL AND price <= 0"""
