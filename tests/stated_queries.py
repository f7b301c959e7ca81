"""Map each deterministic query to its reference SQL."""

from pricetide.analytics import queries as analytics
from pricetide.analytics import sql as analytics_sql
from pricetide.jobs import queries as jobs
from pricetide.jobs import sql as jobs_sql
from pricetide.plans import queries as plans
from pricetide.plans import sql as plans_sql
from pricetide.quality import queries as quality
from pricetide.quality import sql as quality_sql
from pricetide.sources import queries as sources
from pricetide.sources import sql as sources_sql
from pricetide.streaming import queries as streaming
from pricetide.streaming import sql as streaming_sql

REFERENCE_SQL_BY_QUERY = {
    sources.coin_id_lookup: sources_sql.COIN_ID_LOOKUP,
    sources.response_decode: sources_sql.DECODED_PRICES,
    plans.backfill_request_plan: plans_sql.REVIEWED_REQUESTS,
    plans.request_coalescing: plans_sql.COALESCED_REQUESTS,
    plans.requested_range_extract: plans_sql.REQUESTED_POINTS,
    plans.gap_backfill_plan: plans_sql.MISSING_RANGES,
    plans.refetch_plan: plans_sql.UNANSWERED_RANGES,
    plans.run_schedule_gaps: plans_sql.SCHEDULE_GAPS,
    jobs.catalog_load: jobs_sql.NEWEST_CATALOG,
    jobs.catalog_upsert: jobs_sql.UPDATED_CATALOG,
    jobs.run_request_plan: jobs_sql.RUN_CALLS,
    jobs.response_rejects: jobs_sql.REJECTED_RESPONSES,
    jobs.history_table_overwrite: jobs_sql.RANGE_HISTORY,
    jobs.labelled_moving_avg: jobs_sql.LABELLED_HISTORY,
    jobs.bronze_backfill: jobs_sql.BACKFILLED_BRONZE,
    jobs.backfill_to_silver: jobs_sql.BACKFILLED_SILVER,
    jobs.bronze_compaction: jobs_sql.COMPACTED_BRONZE,
    jobs.silver_refresh: jobs_sql.SILVER,
    jobs.silver_incremental_refresh: jobs_sql.SILVER_CHANGES,
    jobs.landing_ingest: jobs_sql.LANDED_PRICES,
    jobs.warehouse_merge: jobs_sql.MERGED_WAREHOUSE,
    jobs.warehouse_moving_avg: jobs_sql.WAREHOUSE_AVERAGES,
    jobs.hourly_load_cycle: jobs_sql.WAREHOUSE_AFTER_RUNS,
    jobs.hourly_tick_load: jobs_sql.TICKS_AFTER_RUNS,
    jobs.hourly_load_restart: jobs_sql.RECOVERED_WAREHOUSE,
    jobs.price_correction_upsert: jobs_sql.CORRECTED_TICKS,
    jobs.coin_name_to_moving_avg: jobs_sql.LEAD_COIN_NAME_AVERAGES,
    jobs.hourly_load_to_silver: jobs_sql.SILVER_AFTER_RUNS,
    jobs.connector_warehouse_load: jobs_sql.ALL_STORES_MERGED,
    analytics.crossover_signals: analytics_sql.CROSSOVERS,
    analytics.latest_stance: analytics_sql.LATEST_TREND,
    analytics.chart_series: analytics_sql.CHART_SERIES,
    analytics.calendar_moving_avg: analytics_sql.CALENDAR_AVERAGES,
    analytics.exponential_moving_avg: analytics_sql.EXPONENTIAL_AVERAGES,
    analytics.returns_and_volatility: analytics_sql.RETURNS_AND_VOLATILITY,
    analytics.moving_avg_bands: analytics_sql.BANDS,
    analytics.max_drawdown: analytics_sql.MAX_DRAWDOWNS,
    analytics.crossover_trades: analytics_sql.TRADES,
    analytics.crossover_window_sweep: analytics_sql.STRATEGY_SWEEP,
    analytics.crossover_equity_curve: analytics_sql.EQUITY_CURVES,
    analytics.signal_forward_returns: analytics_sql.FORWARD_RETURNS,
    analytics.unified_daily_history: analytics_sql.UNIFIED_HISTORY,
    analytics.market_breadth: analytics_sql.BREADTH,
    analytics.daily_top_movers: analytics_sql.TOP_MOVERS,
    analytics.comovement_groups: analytics_sql.COMOVING_GROUPS,
    analytics.daily_sample: analytics_sql.FIRST_TICK_PER_DAY,
    analytics.tick_moving_avg: analytics_sql.TICK_AVERAGES,
    analytics.tick_time_moving_avg: analytics_sql.TIME_WINDOW_AVERAGES,
    analytics.price_candles: analytics_sql.CANDLES,
    analytics.hourly_forward_fill: analytics_sql.HOURLY_GRID,
    analytics.price_as_of: analytics_sql.PRICES_AT_DAY_START,
    analytics.time_weighted_daily_price: analytics_sql.TIME_WEIGHTED_PRICES,
    analytics.price_in_lead_coin: analytics_sql.PRICES_IN_LEAD_COIN,
    analytics.chart_downsample: analytics_sql.DOWNSAMPLED_TICKS,
    analytics.watchlist_dashboard: analytics_sql.WATCHLIST_DASHBOARD,
    analytics.watchlist_index: analytics_sql.WATCHLIST_INDEX,
    analytics.watchlist_correlations: analytics_sql.WATCHLIST_CORRELATIONS,
    analytics.catalog_history: analytics_sql.NAME_HISTORY,
    analytics.coin_identity_groups: analytics_sql.IDENTITY_GROUPS,
    quality.newest_points_preview: quality_sql.LATEST_ROWS,
    quality.price_revisions: quality_sql.REVISIONS,
    quality.hourly_coverage: quality_sql.HOURLY_COVERAGE,
    quality.flat_price_runs: quality_sql.STALE_QUOTES,
    quality.price_spike_screen: quality_sql.SPIKES,
    quality.run_audit: quality_sql.RUN_AUDIT,
    quality.fetch_overlap_report: quality_sql.FETCH_OVERLAP,
    quality.known_price_check: quality_sql.KNOWN_PRICE_STATUS,
    quality.stored_table_profile: quality_sql.TABLE_PROFILES,
    quality.merge_loss_audit: quality_sql.MERGE_LOSSES,
    quality.bronze_warehouse_reconcile: quality_sql.RECONCILIATION,
    quality.catalog_name_collisions: quality_sql.NAME_COLLISIONS,
    quality.watchlist_catalog_check: quality_sql.UNKNOWN_WATCHLIST_IDS,
    quality.catalog_snapshot_audit: quality_sql.SNAPSHOT_AUDIT,
    quality.request_bounds_audit: quality_sql.SHIFTED_BOUNDS,
    quality.silver_distortion_audit: quality_sql.AVERAGE_DISTORTION,
    streaming.stream_response_ingest: sources_sql.DECODED_PRICES,
    streaming.stream_tick_dedup: streaming_sql.FIRST_SEEN_TICKS,
    streaming.stream_warehouse_merge: streaming_sql.MERGED_WAREHOUSE,
    streaming.stream_latest_price: streaming_sql.LATEST_PRICES,
    streaming.stream_daily_candles: streaming_sql.DAILY_CANDLES,
    streaming.stream_sliding_avg: streaming_sql.SLIDING_AVERAGES,
    streaming.stream_crossover_alerts: streaming_sql.CROSSOVER_ALERTS,
    streaming.stream_feed_outages: streaming_sql.FEED_OUTAGES,
    streaming.stream_unanswered_requests: streaming_sql.UNANSWERED_REQUESTS,
}
