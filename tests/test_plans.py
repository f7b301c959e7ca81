"""Tests for physical plan properties that affect performance at scale."""

import contextlib
import io

import pytest
from pyspark.sql import DataFrame

from pricetide.analytics import queries as analytics
from pricetide.jobs.connector import create_in_memory_database
from pricetide.jobs.silver import _get_rows_for_recompute
from pricetide.operators.joins import lookup_join
from pricetide.operators.merge import DAY_KEY, filter_new_rows
from pricetide.plans import queries as plans
from pricetide.quality import queries as quality
from pricetide.schemas import DATED_PRICES
from pricetide.sources import queries as sources
from pricetide.sources.lake import Lake
from pricetide.workspace import materialize
from tests.support import assert_rows_equal, day, create_df


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def whole_plans(spark):
    """Return a session that does not truncate filters in explain output."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return session


@pytest.mark.parametrize(
    "query",
    [
        analytics.chart_series,
        analytics.crossover_signals,
        analytics.crossover_trades,
        analytics.crossover_window_sweep,
        analytics.latest_stance,
        analytics.max_drawdown,
        analytics.returns_and_volatility,
    ],
)
def test_daily_analytics_shuffle_once_to_aggregate_and_once_to_sort(
    spark, sample_dir, query
):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 2
    assert "GreaterThan(price,0.0)" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [sources.response_decode, quality.run_audit, quality.fetch_overlap_report]
)
def test_response_json_is_parsed_in_one_plan_node(spark, sample_dir, query):
    nodes = get_query_plan(query(spark, sample_dir)).splitlines()
    assert sum("from_json" in node for node in nodes) == 1


def test_tick_moving_avg_uses_one_shuffle_and_one_sort_without_skew(spark, sample_dir):
    plan = get_query_plan(analytics.tick_moving_avg(spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 1)


@pytest.mark.parametrize(
    "query", [plans.requested_range_extract, analytics.price_as_of]
)
def test_time_filters_are_pushed_down_to_feed_scan(whole_plans, sample_dir, query):
    plan = get_query_plan(query(whole_plans, sample_dir))
    assert "GreaterThanOrEqual(epoch_ms" in plan and "LessThanOrEqual(epoch_ms" in plan


@pytest.mark.parametrize("kind", ["partitioned folder", "plain folder", "database"])
def test_merge_reads_only_batch_date_ranges(whole_plans, kind):
    jdbc_options = {"url": create_in_memory_database(whole_plans), "dbtable": "prices"}
    table_configs = {
        "partitioned folder": {},
        "plain folder": {"partitioning": None},
        "database": {"format": "jdbc", "options": jdbc_options},
    }
    table = Lake.scratch(whole_plans).with_table("warehouse", **table_configs[kind])[
        "warehouse"
    ]
    df = create_df(
        whole_plans, DATED_PRICES, [(day(n), 1.0, "a") for n in range(1, 99)]
    )
    table.append(df)
    batch_df = df.filter(df.price_date.isin(day(3), day(5), day(90)))
    plan = get_query_plan(filter_new_rows(table, batch_df, DAY_KEY))
    assert "GreaterThanOrEqual(price_date,2024-06-03)" in plan
    assert table.read_around(batch_df, "price_date").count() == 4


def test_late_price_recompute_reads_one_coin_from_lookback_start(whole_plans):
    rows = [(day(2 * n), 1.0, coin) for n in range(100) for coin in "ab"]
    stored_df = materialize(create_df(whole_plans, DATED_PRICES, rows), "test")
    recompute_df = _get_rows_for_recompute(
        stored_df, create_df(whole_plans, DATED_PRICES, [(day(191), 2.0, "a")])
    )
    assert "EqualTo(coin_id,a)" in get_query_plan(recompute_df)
    assert_rows_equal(recompute_df, [(day(2 * n), 1.0, "a") for n in range(76, 100)])


def test_top_movers_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        analytics.daily_top_movers(spark, sample_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_skew_join_applies_with_aggregated_lookup(spread_out, how):
    spread_out.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    spread_out.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spread_out.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 1) key"
    )
    lookup_df = (
        spread_out.range(1_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )

    totals_df = lookup_join(skewed_df, lookup_df, ["key"], how).groupBy("key").sum()
    assert sorted(totals_df.select("key", "sum(id)").collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).groupBy("key").sum("id").collect()
    )
    totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df)
