"""DuckDB common table expressions (CTEs) equivalent to the shared operators.

Each package's ``sql`` module uses them to build reference queries, written for clarity rather
than scale. The tests compare the Spark jobs' output against those queries.
"""

TICKS = """
ticks AS (
    SELECT coin_id, epoch_ms, price, epoch_ms(epoch_ms)::DATE AS price_date
    FROM price_points
    WHERE epoch_ms IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY coin_id, epoch_ms ORDER BY fetched_at, price) = 1
)"""


def daily_prices_cte(table: str, cte_name: str = "daily") -> str:
    """Build a CTE that selects the minimum positive price per coin and date."""
    return f"""
{cte_name} AS (
    SELECT coin_id, price_date, min(price) AS price
    FROM {table} WHERE price_date IS NOT NULL AND price > 0 GROUP BY ALL
)"""


def moving_averages_cte(table: str, order_by: str = "price_date") -> str:
    """Build a CTE that adds the short and long moving averages to a table."""
    return f"""
averaged AS (
    SELECT *,
        avg(price) OVER (PARTITION BY coin_id ORDER BY place ROWS 5 PRECEDING) AS moving_avg_5,
        avg(price) OVER (PARTITION BY coin_id ORDER BY place ROWS 20 PRECEDING) AS moving_avg_20
    FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY {order_by}) AS place FROM {table})
)"""


DAILY = daily_prices_cte("bronze_prices")

SIGNALS = f"""{moving_averages_cte("daily")},
sides AS (
    SELECT *, CASE WHEN abs(moving_avg_5 - moving_avg_20) > 1e-9 * moving_avg_20
        THEN sign(moving_avg_5 - moving_avg_20) END AS side
    FROM averaged
),
signals AS (
    SELECT *, CASE WHEN side = -lag(side IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY place)
        THEN if(side > 0, 'BUY', 'SELL') END AS signal
    FROM sides
)"""

GROWTHS = f"""{DAILY},
growths AS (
    SELECT d.*, d.price / p.price AS growth
    FROM daily d LEFT JOIN daily p ON p.coin_id = d.coin_id AND p.price_date = d.price_date - 1
)"""

# Append to a WITH RECURSIVE clause that defines ``coins`` and bidirectional ``links``.
COIN_COMPONENTS = """
reach(coin_id, other) AS (
    SELECT coin_id, coin_id FROM coins
    UNION
    SELECT coin_id, coin_b FROM reach JOIN links ON other = coin_a
)
SELECT coin_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
