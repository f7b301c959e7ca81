"""DuckDB reference queries that define the expected analytics results."""

from pricetide.operators.sql import (
    DAILY,
    COIN_COMPONENTS,
    GROWTHS,
    SIGNALS,
    TICKS,
    moving_averages_cte,
    daily_prices_cte,
)
from pricetide.plans.sql import MEMBERS
from pricetide.sources.sql import COIN_LIST_ENTRIES

_BY_DATE = "PARTITION BY coin_id ORDER BY price_date"
_BY_TIME = "PARTITION BY coin_id ORDER BY epoch_ms"

CROSSOVERS = f"""
WITH {DAILY}, {SIGNALS}
SELECT * EXCLUDE (place, side) FROM signals WHERE signal IS NOT NULL"""

LATEST_TREND = f"""
WITH {DAILY}, {SIGNALS},
spreads AS (SELECT *, if(side IS NULL, 0, moving_avg_5 - moving_avg_20) AS spread FROM sides),
latest AS (
    SELECT coin_id, price_date, moving_avg_5, moving_avg_20, spread,
        lag(spread) OVER ({_BY_DATE}) AS previous_spread
    FROM spreads QUALIFY price_date = max(price_date) OVER (PARTITION BY coin_id)
)
SELECT *, coalesce(abs(previous_spread) - abs(spread) > 1e-9 * moving_avg_20, false) AS narrowing,
    CASE WHEN narrowing AND spread <> 0 THEN if(spread > 0, 'SELL', 'BUY') END AS expected_signal
FROM latest"""

CHART_SERIES = f"""
WITH {DAILY}, {moving_averages_cte("daily")}
SELECT coin_id, price_date, (row_number() OVER ({_BY_DATE}))::INT AS point_no, price,
    moving_avg_5, moving_avg_20
FROM averaged WHERE price_date BETWEEN '2024-06-01' AND '2024-10-01'"""

CALENDAR_AVERAGES = f"""
WITH {DAILY}
SELECT *, avg(price) OVER five AS avg_5_days, (count(*) OVER five)::INT AS days_in_5,
    avg(price) OVER twenty AS avg_20_days, (count(*) OVER twenty)::INT AS days_in_20
FROM daily
WINDOW five AS ({_BY_DATE} RANGE INTERVAL 4 DAYS PRECEDING),
    twenty AS ({_BY_DATE} RANGE INTERVAL 19 DAYS PRECEDING)"""

EXPONENTIAL_AVERAGES = f"""
WITH {DAILY}
SELECT * EXCLUDE (history),
    list_reduce(history, lambda mean, p: 2 / 6 * p + (1 - 2 / 6) * mean) AS ema_5,
    list_reduce(history, lambda mean, p: 2 / 21 * p + (1 - 2 / 21) * mean) AS ema_20
FROM (SELECT *, list(price) OVER ({_BY_DATE}) AS history FROM daily)"""

RETURNS_AND_VOLATILITY = f"""
WITH {GROWTHS}
SELECT coin_id, price_date, price, growth - 1 AS daily_return,
    (count(growth) OVER recent)::INT AS return_count,
    stddev_samp(growth - 1) OVER recent AS volatility
FROM growths WINDOW recent AS ({_BY_DATE} RANGE INTERVAL 19 DAYS PRECEDING)"""

BANDS = f"""
WITH {DAILY}
SELECT * EXCLUDE (sigma), moving_avg_20 + 2 * sigma AS upper_band,
    moving_avg_20 - 2 * sigma AS lower_band,
    CASE
        WHEN price - upper_band > 1e-6 * moving_avg_20 THEN 'above'
        WHEN lower_band - price > 1e-6 * moving_avg_20 THEN 'below'
        ELSE 'inside' END AS band_state
FROM (
    SELECT *, avg(price) OVER frame AS moving_avg_20, stddev_pop(price) OVER frame AS sigma
    FROM daily WINDOW frame AS ({_BY_DATE} ROWS 20 PRECEDING)
)"""

MAX_DRAWDOWNS = f"""
WITH {DAILY},
troughs AS (
    SELECT coin_id, 1 - price / peak AS fall, if(fall > 0, price_date, NULL) AS trough_date, peak
    FROM (SELECT *, max(price) OVER ({_BY_DATE}) AS peak FROM daily)
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall DESC, price_date) = 1
)
SELECT coin_id, fall AS max_drawdown,
    min(price_date) FILTER (fall > 0 AND price = peak) AS peak_date, trough_date,
    min(price_date) FILTER (price_date > trough_date AND price >= peak) AS recovery_date
FROM troughs JOIN daily USING (coin_id) GROUP BY ALL"""

TRADES = f"""
WITH {DAILY}, {SIGNALS}
SELECT b.coin_id, b.price_date AS buy_date, b.price AS buy_price, s.price_date AS sell_date,
    coalesce(s.price, (SELECT max_by(price, price_date) FROM daily WHERE coin_id = b.coin_id))
        AS exit_price,
    coalesce(s.price, (SELECT max_by(price, price_date) FROM daily WHERE coin_id = b.coin_id))
        / b.price AS growth
FROM (FROM signals WHERE signal = 'BUY') b
ASOF LEFT JOIN (FROM signals WHERE signal = 'SELL') s
    ON b.coin_id = s.coin_id AND b.price_date < s.price_date"""


def _build_strategy_sql(short: int, long: int) -> str:
    return f"""
    SELECT *, {short} AS short_preceding, {long} AS long_preceding,
        avg(price) OVER ({_BY_DATE} ROWS {short} PRECEDING) AS short,
        avg(price) OVER ({_BY_DATE} ROWS {long} PRECEDING) AS long
    FROM daily"""


STRATEGY_SWEEP = f"""
WITH {DAILY},
sides AS (
    SELECT *, CASE WHEN abs(short - long) > 1e-9 * long THEN sign(short - long) END AS side
    FROM ({" UNION ALL ".join(_build_strategy_sql(s, n) for s in (3, 5, 10) for n in (20, 30, 50))})
),
turns AS (
    SELECT *, CASE WHEN side = -lag(side IGNORE NULLS) OVER w THEN side END AS turn FROM sides
    WINDOW w AS (PARTITION BY coin_id, short_preceding, long_preceding ORDER BY price_date)
),
held AS (
    SELECT *, if(lag(turn IGNORE NULLS) OVER w = 1, price / lag(price) OVER w, 1) AS day_growth
    FROM turns
    WINDOW w AS (PARTITION BY coin_id, short_preceding, long_preceding ORDER BY price_date)
)
SELECT coin_id, short_preceding, long_preceding, count(*) FILTER (turn = 1) AS trade_count,
    product(day_growth) AS strategy_growth,
    max_by(price, price_date) / min_by(price, price_date) AS hold_growth
FROM held GROUP BY ALL"""

EQUITY_CURVES = f"""
WITH {DAILY}, {SIGNALS},
accounts AS (
    SELECT *, count(*) FILTER (signal = 'BUY') OVER ({_BY_DATE}) > 0 AS has_bought FROM signals
)
SELECT coin_id, price_date, coalesce(last(signal IGNORE NULLS) OVER w = 'BUY', false) AS invested,
    product(CASE
        WHEN signal = 'BUY' THEN 0.999 / price
        WHEN signal = 'SELL' AND has_bought THEN 0.999 * price
        ELSE 1 END) OVER w * if(invested, price, 1) AS strategy_value,
    price / first(price) OVER w AS hold_value
FROM accounts WINDOW w AS ({_BY_DATE})"""

FORWARD_RETURNS = f"""
WITH {DAILY}, {SIGNALS}
SELECT signal, horizon_days, count(*) AS signal_count,
    count(*) FILTER (if(signal = 'BUY', growth > 1, growth < 1)) AS hit_count,
    avg(growth) AS mean_growth, median(growth) AS median_growth
FROM (
    SELECT signal, (d.price_date - s.price_date)::INT AS horizon_days, d.price / s.price AS growth
    FROM signals s JOIN daily d USING (coin_id)
    WHERE signal IS NOT NULL AND d.price_date - s.price_date IN (1, 5, 20)
)
GROUP BY ALL"""

UNIFIED_HISTORY = f"""
WITH {TICKS}, {DAILY}, {daily_prices_cte("warehouse_prices", "stored")},
sampled AS (SELECT coin_id, price_date, min_by(price, epoch_ms) AS price FROM ticks GROUP BY ALL)
SELECT coin_id, price_date, coalesce(p.price, b.price, w.price) AS price,
    CASE
        WHEN p.price IS NOT NULL THEN 'price_points'
        WHEN b.price IS NOT NULL THEN 'bronze_prices'
        ELSE 'warehouse_prices' END AS source_table,
    list_count([p.price, b.price, w.price])::INT AS source_count
FROM sampled p
FULL JOIN daily b USING (coin_id, price_date)
FULL JOIN stored w USING (coin_id, price_date)"""

BREADTH = f"""
WITH {DAILY}, {SIGNALS}
SELECT price_date, count(*) AS coin_count,
    count(*) FILTER (side = 1) AS rising_coins, count(*) FILTER (side = -1) AS falling_coins,
    count(*) FILTER (signal = 'BUY') AS buy_signals,
    count(*) FILTER (signal = 'SELL') AS sell_signals
FROM signals GROUP BY ALL"""

TOP_MOVERS = f"""
WITH {GROWTHS},
ranked AS (
    SELECT *, 'up' AS direction,
        row_number() OVER (PARTITION BY price_date ORDER BY growth DESC, coin_id) AS place
    FROM growths WHERE growth > 1
    UNION ALL
    SELECT *, 'down', row_number() OVER (PARTITION BY price_date ORDER BY growth, coin_id)
    FROM growths WHERE growth < 1
)
SELECT price_date, direction, place::INT AS place, coin_id, coin_name, price, growth
FROM ranked LEFT JOIN coin_catalog USING (coin_id) WHERE place <= 10"""

_SIMILAR_LINKS = f"""{GROWTHS},
moves AS (SELECT coin_id, price_date, ln(growth) AS move FROM growths WHERE growth <> 1),
coins AS (
    SELECT coin_id, sqrt(sum(move * move)) AS norm FROM moves GROUP BY ALL HAVING count(*) >= 20
),
units AS (SELECT coin_id, price_date, move / norm AS move FROM moves JOIN coins USING (coin_id)),
links AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, sum(a.move * b.move) AS similarity
    FROM units a JOIN units b USING (price_date) GROUP BY ALL HAVING similarity >= 0.9
)"""

ALL_SIMILAR_PAIRS = f"WITH {_SIMILAR_LINKS} SELECT * FROM links WHERE coin_a < coin_b"

COMOVING_GROUPS = f"WITH RECURSIVE {_SIMILAR_LINKS}, {COIN_COMPONENTS}"

FIRST_TICK_PER_DAY = f"""
WITH {TICKS}
SELECT coin_id, price_date, epoch_ms, price FROM ticks
QUALIFY epoch_ms = min(epoch_ms) OVER (PARTITION BY coin_id, price_date)"""

TICK_AVERAGES = f"""
WITH {TICKS}, {moving_averages_cte("ticks", "epoch_ms")}
SELECT * EXCLUDE (price_date, place) FROM averaged"""

TIME_WINDOW_AVERAGES = f"""
WITH {TICKS}
SELECT coin_id, epoch_ms, price,
    avg(price) OVER five AS avg_5_days, count(*) OVER five AS ticks_in_5,
    avg(price) OVER twenty AS avg_20_days, count(*) OVER twenty AS ticks_in_20
FROM ticks
WINDOW five AS ({_BY_TIME} RANGE 120 * 3600000 - 1 PRECEDING),
    twenty AS ({_BY_TIME} RANGE 480 * 3600000 - 1 PRECEDING)"""

CANDLES = f"""
WITH {TICKS}
SELECT coin_id, period_kind, date_trunc(period_kind, price_date)::DATE AS period_start,
    min_by(price, epoch_ms) AS open_price, max(price) AS high_price, min(price) AS low_price,
    max_by(price, epoch_ms) AS close_price, avg(price) AS mean_price, count(*) AS tick_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM ticks) GROUP BY ALL"""

HOURLY_GRID = f"""
WITH {TICKS},
hours AS (
    SELECT coin_id, unnest(generate_series(
        ceil(min(epoch_ms) / 3600000)::BIGINT * 3600000, max(epoch_ms), 3600000)) AS hour_ms
    FROM ticks GROUP BY coin_id
)
SELECT h.coin_id, hour_ms, epoch_ms AS tick_ms, price
FROM hours h ASOF JOIN ticks t ON h.coin_id = t.coin_id AND hour_ms >= epoch_ms
WHERE hour_ms - epoch_ms <= 48 * 3600000"""

PRICES_AT_DAY_START = f"""
WITH {TICKS},
matches AS (
    SELECT check_id, epoch_ms AS tick_ms, price
    FROM known_prices k
    ASOF JOIN ticks t ON k.coin_id = t.coin_id AND epoch_ms(k.price_date) >= t.epoch_ms
    WHERE epoch_ms(k.price_date) - t.epoch_ms <= 48 * 3600000
)
SELECT check_id, coin_id, price_date, tick_ms, price, quoted_price / price AS quote_ratio
FROM known_prices LEFT JOIN matches USING (check_id)"""

TIME_WEIGHTED_PRICES = f"""
WITH {TICKS},
standing AS (
    SELECT *, least(lead(epoch_ms, 1, epoch_ms) OVER ({_BY_TIME}), epoch_ms + 48 * 3600000) end_ms
    FROM ticks
),
parts AS (
    SELECT coin_id, day AS price_date, price,
        least(end_ms, epoch_ms(day + 1)) - greatest(epoch_ms, epoch_ms(day)) AS ms
    FROM (SELECT *, price_date + unnest([0, 1, 2]) AS day FROM standing)
)
SELECT coin_id, price_date, sum(ms)::BIGINT AS covered_ms,
    sum(price * ms) / sum(ms) AS weighted_price
FROM parts WHERE ms > 0 GROUP BY ALL"""

PRICES_IN_LEAD_COIN = f"""
WITH {TICKS}
SELECT t.coin_id, t.epoch_ms, t.price,
    if(t.epoch_ms - q.epoch_ms <= 2 * 3600000, q.epoch_ms, NULL) AS lead_ms,
    if(lead_ms IS NULL, NULL, q.price) AS lead_price, t.price / lead_price AS price_in_lead
FROM (FROM ticks WHERE coin_id <> 'quorlin') t
ASOF LEFT JOIN (FROM ticks WHERE coin_id = 'quorlin') q ON t.epoch_ms >= q.epoch_ms"""

DOWNSAMPLED_TICKS = f"""
WITH {TICKS},
sliced AS (
    SELECT coin_id, epoch_ms,
        (100 * (epoch_ms - min(epoch_ms) OVER coin)
            // (max(epoch_ms) OVER coin - min(epoch_ms) OVER coin + 1))::INT AS slice_no,
        price
    FROM ticks WINDOW coin AS (PARTITION BY coin_id)
)
SELECT * FROM sliced
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY coin_id, slice_no ORDER BY epoch_ms),
    row_number() OVER (PARTITION BY coin_id, slice_no ORDER BY epoch_ms DESC),
    row_number() OVER (PARTITION BY coin_id, slice_no ORDER BY price, epoch_ms),
    row_number() OVER (PARTITION BY coin_id, slice_no ORDER BY price DESC, epoch_ms))"""

WATCHLIST_DASHBOARD = f"""
WITH {MEMBERS}, {TICKS},
quotes AS (
    SELECT coin_id, latest_ms, max_by(price, epoch_ms) AS latest_price,
        max_by(price, epoch_ms) FILTER (epoch_ms <= latest_ms - 24 * 3600000) AS earlier_price
    FROM (SELECT *, max(epoch_ms) OVER (PARTITION BY coin_id) AS latest_ms FROM ticks)
    GROUP BY ALL
)
SELECT watchlist_id, coin_id, coin_name, latest_ms, latest_price,
    latest_price / earlier_price AS growth_24h,
    coalesce(latest_ms < (SELECT max(epoch_ms) FROM ticks) - 3 * 3600000, true) AS stale
FROM members LEFT JOIN coin_catalog USING (coin_id) LEFT JOIN quotes USING (coin_id)"""

WATCHLIST_INDEX = f"""
WITH {MEMBERS}, {GROWTHS}
SELECT *,
    100 * product(mean_growth) OVER (PARTITION BY watchlist_id ORDER BY price_date) AS index_level
FROM (
    SELECT watchlist_id, price_date, count(*)::INT AS coin_count, avg(growth) AS mean_growth
    FROM members JOIN growths USING (coin_id) WHERE growth IS NOT NULL GROUP BY ALL
)"""

WATCHLIST_CORRELATIONS = f"""
WITH {MEMBERS}, {GROWTHS},
returns AS (
    SELECT watchlist_id, coin_id, price_date, growth - 1 AS r
    FROM members JOIN growths USING (coin_id) WHERE growth IS NOT NULL
)
SELECT watchlist_id, a.coin_id AS coin_a, b.coin_id AS coin_b, count(*)::INT AS shared_days,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b USING (watchlist_id, price_date)
WHERE a.coin_id < b.coin_id GROUP BY ALL HAVING count(*) >= 20"""

NAME_HISTORY = f"""
WITH {COIN_LIST_ENTRIES},
snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM (SELECT DISTINCT snapshot_date FROM listings)
),
versions AS (
    SELECT coin_id, symbol, coin_name, min(snapshot_date) AS valid_from,
        max(snapshot_no) + 1 AS snapshot_no
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY coin_id, symbol, coin_name ORDER BY snapshot_no) AS stretch
        FROM listings JOIN snapshots USING (snapshot_date)
    )
    GROUP BY coin_id, symbol, coin_name, stretch
)
SELECT coin_id, valid_from, snapshot_date AS valid_to, symbol, coin_name
FROM versions LEFT JOIN snapshots USING (snapshot_no)"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {COIN_LIST_ENTRIES},
coins AS (SELECT DISTINCT coin_id FROM listings),
links AS (
    SELECT DISTINCT a.coin_id AS coin_a, b.coin_id AS coin_b
    FROM listings a JOIN listings b USING (symbol, coin_name)
    WHERE symbol <> '' AND coin_name <> ''
), {COIN_COMPONENTS}"""
