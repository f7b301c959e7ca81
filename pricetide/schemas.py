"""Schema definitions for the input datasets and the tables that the jobs maintain."""

PRICE_POINTS = "coin_id string, epoch_ms bigint, price double, fetched_at timestamp"
PRICE_RESPONSES = (
    "response_id bigint, run_id bigint, request_id bigint, coin_id string, from_s bigint, "
    "to_s bigint, fetched_at timestamp, http_status int, body string"
)
LOAD_RUNS = "run_id bigint, watchlist_id bigint, started_at timestamp, run_date string, coin_list string"
BACKFILL_REQUESTS = "request_id bigint, coin_id string, from_date string, to_date string, requested_at timestamp"
DATED_PRICES = "price_date date, price double, coin_id string"
CATALOG_PAGES = "page_id bigint, snapshot_date date, body string"
COIN_CATALOG = "coin_id string, symbol string, coin_name string"
KNOWN_PRICES = "check_id bigint, coin_id string, price_date date, quoted_price double"

LANDING = f"run_id bigint, started_at timestamp, epoch_ms bigint, {DATED_PRICES}, target string"
SILVER = f"{DATED_PRICES}, moving_avg_5 double, moving_avg_20 double"
DECODED_PRICES = (
    "response_id bigint, pair_no int, coin_id string, epoch_ms bigint, price_date date, "
    "price double"
)
STREAMED_TICKS = "coin_id string, epoch_ms bigint, price_date date, price double, fetched_at timestamp"
HOURLY_TICKS = (
    "coin_id string, epoch_ms bigint, price_date date, price double, run_id bigint"
)
CORRECTED_TICKS = f"{PRICE_POINTS}, change_type string"

DATASETS = {
    "price_points": PRICE_POINTS,
    "price_responses": PRICE_RESPONSES,
    "load_runs": LOAD_RUNS,
    "backfill_requests": BACKFILL_REQUESTS,
    "bronze_prices": DATED_PRICES,
    "landing_prices": DATED_PRICES,
    "warehouse_prices": DATED_PRICES,
    "catalog_pages": CATALOG_PAGES,
    "coin_catalog": COIN_CATALOG,
    "known_prices": KNOWN_PRICES,
}
