"""Tests for the tables that jobs write, including crash recovery and reruns."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.jobs import (
    bronze,
    catalog,
    connector,
    corrections,
    history,
    hourly,
    silver,
)
from pricetide.operators.averages import with_daily_averages
from pricetide.sources.lake import unique_table_name
from pricetide.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    day,
    create_df,
    epoch_ms_at,
    collect_rows,
)

# Synthetic example of a truncated response body.
TRUNCATED_BODY = '{"prices":[[1717200000000,1.0],'


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def inject_write_failure(method_name: str, table: Table):
    """Patch a write method to raise `SimulatedCrash` for the given table only."""
    original_method = getattr(Table, method_name)

    def write_or_crash(self, *args):
        if self == table:
            raise SimulatedCrash
        original_method(self, *args)

    return mock.patch.object(Table, method_name, write_or_crash)


def make_response(
    response_id, coin_id, payload, run=None, request=None, hour=0, bounds=(0, 0)
) -> tuple:
    body = payload if isinstance(payload, str) else json.dumps({"prices": payload})
    return response_id, run, request, coin_id, *bounds, timestamp_at(hour), 200, body


@pytest.fixture
def hourly_runs(spark):
    """Return the first and last runs of June 3 and 4, with a coin's hourly prices since June 1.

    Also includes two invalid runs and one truncated response.
    """
    hours = [48, 71, 72, 95]
    runs = [
        (hour, 1, timestamp_at(hour), f"2024-6-{hour // 24 + 1}", "['a', 'b']")
        for hour in hours
    ]
    runs += [
        (1, 1, timestamp_at(0), "2024-06-31", "['a']"),
        (2, 1, timestamp_at(0), "2024-06-03", "[a]"),
    ]
    responses = [
        make_response(
            hour,
            "a",
            [
                [epoch_ms_at(tick_hour), 1.0 + tick_hour]
                for tick_hour in range(hour + 1)
            ],
            run=hour,
        )
        for hour in hours
    ]
    responses.append(make_response(0, "b", TRUNCATED_BODY, run=48))
    return create_df(spark, schemas.LOAD_RUNS, runs), create_df(
        spark, schemas.PRICE_RESPONSES, responses
    )


def count_rows_per_day(prices) -> list[int]:
    return [
        count for _, count in sorted(collect_rows(prices.groupBy("price_date").count()))
    ]


def test_batch_load_matches_sequential_loads(lake, hourly_runs):
    runs, responses = hourly_runs
    batch_rows = collect_rows(hourly.load_by_date(lake, runs, responses))
    assert count_rows_per_day(lake["warehouse"].read()) == [24, 24, 1, 1]

    lake["warehouse"].truncate()
    for run_id in (48, 71, 72, 95):
        sequential_df = hourly.load_by_date(
            lake, runs.filter(runs.run_id == run_id), responses
        )
    assert_rows_equal(sequential_df, batch_rows)


@pytest.mark.parametrize(
    ("load", "store", "expected"),
    [
        (hourly.load_by_date, "warehouse", [24, 24, 1, 1]),
        (hourly.load_by_time, "hourly_ticks", [24, 24, 24, 24]),
    ],
)
def test_load_recovers_from_crashes_before_and_after_merge(
    lake, hourly_runs, load, store, expected
):
    for failure in (
        inject_write_failure("append", lake[store]),
        inject_write_failure("truncate", lake["landing"]),
    ):
        with failure, pytest.raises(SimulatedCrash):
            load(lake, *hourly_runs)
        assert not lake["landing"].read().isEmpty()

    assert count_rows_per_day(load(lake, *hourly_runs)) == expected
    assert lake["landing"].read().isEmpty()
    invalid_runs = lake["invalid_runs"].read().select("run_id", "problem")
    assert_rows_equal(invalid_runs, [(1, "bad_date"), (2, "bad_coin_list")])
    quarantined = lake["rejected_responses"].read().select("body", "reason")
    assert_rows_equal(quarantined, [(TRUNCATED_BODY, "malformed")])


def test_landing_is_preserved_when_merge_fails(spark, lake):
    landing_rows = [(day(1), 1.0, "a")]
    lake.fill(landing=create_df(spark, schemas.DATED_PRICES, landing_rows))
    with inject_write_failure("append", lake["warehouse"]), pytest.raises(
        SimulatedCrash
    ):
        hourly.merge_landing(lake["landing"], lake["warehouse"])
    assert_rows_equal(
        hourly.merge_landing(lake["landing"], lake["warehouse"]), landing_rows
    )
    assert lake["landing"].read().isEmpty()
    assert lake["landing"].read().schema == StructType.fromDDL(schemas.LANDING)


def test_recovery_stores_and_quarantines_each_row_once(spark, lake):
    dated = [(day(1), 1.0, "a"), (day(1), None, "a")]
    undated = [(None, None, "a")]
    lake.fill(landing=create_df(spark, schemas.DATED_PRICES, (dated + undated) * 3))
    with inject_write_failure("truncate", lake["landing"]), pytest.raises(
        SimulatedCrash
    ):
        hourly.recover(lake)
    hourly.recover(lake)
    assert_rows_equal(lake["warehouse"].read(), dated)
    assert_rows_equal(lake["undated_prices"].read(), undated)
    assert lake["landing"].read().isEmpty()


@pytest.mark.parametrize(
    ("named", "recover_first"), [(False, True), (False, False), (True, True)]
)
def test_load_handles_three_column_landing_schema(
    spark, lake, hourly_runs, named, recover_first
):
    lake = lake.with_named("landing") if named else lake
    lake.fill(landing=create_df(spark, schemas.DATED_PRICES, [(day(9), 1.0, "a")] * 2))
    if recover_first:
        hourly.recover(lake)
    assert count_rows_per_day(hourly.load_by_date(lake, *hourly_runs)) == [
        24,
        24,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("next_step", ["recover", "daily load"])
def test_interrupted_tick_load_is_recovered_into_tick_table(
    lake, hourly_runs, next_step
):
    with inject_write_failure("append", lake["hourly_ticks"]), pytest.raises(
        SimulatedCrash
    ):
        hourly.load_by_time(lake, *hourly_runs)
    if next_step == "recover":
        hourly.recover(lake)
    else:
        hourly.load_by_date(lake, *(df.limit(0) for df in hourly_runs))
    assert count_rows_per_day(lake["hourly_ticks"].read()) == [24, 24, 24, 24]
    assert lake["warehouse"].read().isEmpty() and lake["landing"].read().isEmpty()


def test_load_to_silver_recovers_from_crash_at_each_stage(lake, hourly_runs):
    stages = {"warehouse": "append", "landing": "truncate", "silver": "overwrite"}
    for table_name, method_name in stages.items():
        with inject_write_failure(method_name, lake[table_name]), pytest.raises(
            SimulatedCrash
        ):
            hourly.load_to_silver(lake, *hourly_runs)
    result = hourly.load_to_silver(lake, *hourly_runs).select("price", "moving_avg_5")
    assert_rows_equal(result, [(1.0, 1.0), (25.0, 13.0), (49.0, 25.0), (73.0, 37.0)])


def test_jdbc_target_is_created_once_and_compares_ids_exactly(spark, lake):
    options = {"url": connector.create_in_memory_database(spark)}
    initial_rows = [
        (day(1), 5e-324, "a"),
        (day(1), 5e-324, "a"),
        (day(400), None, "é😀" * 20_000),
    ]
    new_rows = [(day(1), 0.1 + 0.2, coin_id) for coin_id in ("A", "a ", "")] + [
        (None, -1.0, "a")
    ]
    batches = [create_df(spark, schemas.DATED_PRICES, initial_rows)]
    assert_rows_equal(
        connector.load_warehouse(lake, "jdbc", options, "prices", batches), initial_rows
    )

    lake.fill(
        landing=create_df(spark, schemas.DATED_PRICES, [(day(1), 9.0, "a"), *new_rows])
    )
    assert_rows_equal(
        connector.load_warehouse(lake, "jdbc", options, "prices", batches),
        initial_rows + new_rows,
    )
    assert lake["landing"].read().isEmpty()


def test_hourly_load_merges_into_jdbc_target(spark, lake, hourly_runs):
    options = {"url": connector.create_in_memory_database(spark), "dbtable": "prices"}
    lake = lake.with_table("warehouse", format="jdbc", options=options)
    for _ in range(2):
        assert count_rows_per_day(hourly.load_by_date(lake, *hourly_runs)) == [
            24,
            24,
            1,
            1,
        ]


@pytest.fixture
def backfill(spark):
    requests = [
        (1, "a", "2024-6-1", "2024-6-2", timestamp_at(0)),
        (2, "a", "2024-6-2", "2024-6-1", timestamp_at(0)),
    ]
    pairs = [
        [epoch_ms_at(-1), 9.0],
        [epoch_ms_at(0), 1.0],
        [epoch_ms_at(1), 2.0],
        [epoch_ms_at(24), 3.0],
        [epoch_ms_at(24) + 1, 9.0],
    ]
    responses = [
        make_response(1, "a", TRUNCATED_BODY, request=1),
        make_response(2, "a", pairs, request=1),
    ]
    return (
        create_df(spark, schemas.BACKFILL_REQUESTS, requests),
        create_df(spark, schemas.PRICE_RESPONSES, responses),
    )


def test_append_backfill_duplicates_rows_until_bronze_is_compacted(lake, backfill):
    rows = [(day(1), 1.0, "a"), (day(1), 2.0, "a"), (day(2), 3.0, "a")]
    bronze.append_backfill(lake, *backfill)
    assert_rows_equal(bronze.append_backfill(lake, *backfill), rows * 2)
    assert_rows_equal(
        lake["invalid_requests"].read().select("request_id", "problem"),
        [(2, "reversed")],
    )
    assert_rows_equal(bronze.compact(lake["bronze"]), [(*row, 2) for row in rows])
    assert_rows_equal(lake["bronze"].read(), rows)


def test_backfill_to_silver_recovers_from_crash_between_stages(lake, backfill):
    with inject_write_failure("overwrite", lake["silver"]), pytest.raises(
        SimulatedCrash
    ):
        bronze.backfill_and_refresh(lake, *backfill)
    assert_rows_equal(
        bronze.backfill_and_refresh(lake, *backfill),
        [(day(1), 1.0, "a", 1.0, 1.0), (day(2), 3.0, "a", 2.0, 2.0)],
    )


def test_refresh_overwrites_stale_silver_table(spark, lake):
    lake.fill(bronze=create_df(spark, schemas.DATED_PRICES, [(day(1), 4.0, "a")]))
    target = Table(spark, name=unique_table_name("silver"), format="orc")
    target.overwrite(spark.range(3))
    assert_rows_equal(
        silver.refresh_silver(lake["bronze"], target), [(day(1), 4.0, "a", 4.0, 4.0)]
    )


def test_add_late_prices_matches_full_refresh(spark, lake):
    existing_rows = [
        (day(n), float(n), coin_id)
        for n in range(1, 100)
        if n != 25
        for coin_id in "ab"
    ]
    late_rows = [(day(25), 500.0, "a"), (day(1), 2.0, "c")]
    silver.refresh_daily_silver(
        create_df(spark, schemas.DATED_PRICES, existing_rows), lake["silver"]
    )

    late_prices = create_df(
        spark, schemas.DATED_PRICES, [*late_rows, (day(26), 0.5, "b")]
    )
    changes = silver.add_late_prices(late_prices, lake["silver"])
    assert_rows_equal(
        changes.groupBy("change_type").count(), [("inserted", 2), ("updated", 20)]
    )
    assert silver.add_late_prices(late_prices, lake["silver"]).isEmpty()
    expected_df = with_daily_averages(
        create_df(spark, schemas.DATED_PRICES, existing_rows + late_rows)
    )
    assert_rows_equal(lake["silver"].read(), collect_rows(expected_df))


def test_add_late_prices_rejects_silver_without_daily_grain(spark, lake):
    lake.fill(
        bronze=create_df(
            spark, schemas.DATED_PRICES, [(day(2), 1.0, "a"), (day(2), 3.0, "a")]
        )
    )
    original_rows = collect_rows(silver.refresh_silver(lake["bronze"], lake["silver"]))
    late_prices = create_df(spark, schemas.DATED_PRICES, [(day(1), 2.0, "a")])
    with pytest.raises(Exception, match="refresh it in full"):
        silver.add_late_prices(late_prices, lake["silver"])
    assert_rows_equal(lake["silver"].read(), original_rows)


def test_history_overwrites_named_table_with_latest_valid_responses(spark, lake):
    table_name = unique_table_name("history")
    bounds = (epoch_ms_at(0) // 1000, epoch_ms_at(48) // 1000)
    spark.range(3).write.saveAsTable(table_name)
    response_rows = [
        make_response(
            1,
            "a",
            [[epoch_ms_at(0), 2.0], [epoch_ms_at(0), None]],
            hour=2,
            bounds=bounds,
        ),
        make_response(2, "a", [[epoch_ms_at(0), 1.0]], hour=1, bounds=bounds),
        make_response(3, "a", TRUNCATED_BODY, hour=3, bounds=bounds),
        make_response(4, "b", [[epoch_ms_at(0), 5.0]]),
    ]
    for _ in range(2):
        responses = create_df(spark, schemas.PRICE_RESPONSES, response_rows)
        history.overwrite_history(lake, responses, day(1), day(3), table_name)
        assert_rows_equal(
            spark.table(table_name), [(day(1), 2.0, "a"), (day(1), None, "a")]
        )
    assert_rows_equal(lake["rejected_responses"].read().select("response_id"), [(3,)])


def test_computes_averages_by_name_and_reports_missing_coins(spark, lake, caplog):
    entries = [
        {"id": coin_id, "name": "Other" if coin_id == "d" else "Twin"}
        for coin_id in "abcd"
    ]
    pages = create_df(spark, schemas.CATALOG_PAGES, [(1, day(1), json.dumps(entries))])
    bounds = (epoch_ms_at(0) // 1000, epoch_ms_at(48) // 1000)
    table_name = unique_table_name("history")
    response_rows = [
        make_response(
            response_id,
            coin_id,
            [[epoch_ms_at(0), 1.0], [epoch_ms_at(24), 1.0 + 2 * response_id]],
            bounds=bounds,
        )
        for response_id, coin_id in enumerate("abd", 1)
    ]
    responses = create_df(spark, schemas.PRICE_RESPONSES, response_rows)

    def compute_averages(coin_name):
        return history.compute_averages_by_name(
            lake, pages, responses, coin_name, day(1), day(3), table_name
        )

    expected = [("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", 3.0)]
    assert_rows_equal(
        compute_averages("Twin").select("coin_id", "moving_avg"), expected
    )
    assert compute_averages("twin").isEmpty() and "no coin named 'twin'" in caplog.text
    assert_rows_equal(lake["unanswered_coins"].read(), [("c", day(1), day(3))])


def test_correction_rewrites_only_affected_partition(spark, lake):
    points = [("a", epoch_ms_at(hour), 1.0, timestamp_at(99)) for hour in (0, 24, 48)]
    corrections.initialize_store(lake, create_df(spark, schemas.PRICE_POINTS, points))
    original_files = set(Path(lake["corrected_ticks"].path).rglob("*.parquet"))
    responses = [
        make_response(
            1, "a", [[epoch_ms_at(0), 2.0], [epoch_ms_at(25), 2.0]], hour=100
        ),
        make_response(2, "a", [[epoch_ms_at(48), 2.0]], hour=98),
    ]
    corrections.apply_corrections(
        lake, create_df(spark, schemas.PRICE_RESPONSES, responses)
    )
    assert {file.parent.name for file in original_files if not file.exists()} == {
        "price_day=2024-06-01"
    }


def test_corrections_require_newer_fetch_and_are_idempotent(spark, lake):
    points = [("a", epoch_ms_at(hour), 1.0, timestamp_at(5)) for hour in (0, 1, 2, 999)]
    corrections.initialize_store(lake, create_df(spark, schemas.PRICE_POINTS, points))
    responses = [
        make_response(
            1,
            "a",
            [[epoch_ms_at(0), 2.0], [epoch_ms_at(2), 1.0], [epoch_ms_at(3), 4.0]],
            hour=6,
        ),
        make_response(2, "a", [[epoch_ms_at(1), 0.5]], hour=5),
    ]
    for _ in range(2):
        assert_rows_equal(
            corrections.apply_corrections(
                lake, create_df(spark, schemas.PRICE_RESPONSES, responses)
            ),
            [
                ("a", epoch_ms_at(0), 2.0, timestamp_at(6), "corrected"),
                ("a", epoch_ms_at(1), 1.0, timestamp_at(5), "same"),
                ("a", epoch_ms_at(2), 1.0, timestamp_at(6), "same"),
                ("a", epoch_ms_at(3), 4.0, timestamp_at(6), "inserted"),
                ("a", epoch_ms_at(999), 1.0, timestamp_at(5), "same"),
            ],
        )


def test_corrections_tolerate_timestamps_in_wrong_unit(spark, lake):
    timestamps = [epoch_ms_at(0) // 1000, epoch_ms_at(0) * 1000, -epoch_ms_at(0) * 1000]
    points = [
        ("a", ts, 1.0, timestamp_at(0)) for ts in [*timestamps, epoch_ms_at(0) * 10**6]
    ]
    corrections.initialize_store(lake, create_df(spark, schemas.PRICE_POINTS, points))
    newer_response = make_response(1, "a", [[ts, 2.0] for ts in timestamps], hour=1)
    store = corrections.apply_corrections(
        lake, create_df(spark, schemas.PRICE_RESPONSES, [newer_response])
    )
    assert_rows_equal(store.select("price"), [(2.0,), (2.0,), (2.0,), (1.0,)])


def test_update_catalog_upserts_snapshots_and_reports_malformed_pages(spark, lake):
    pages = [(1, day(1), '[{"id":"a"},{"id":"b","name":"B"},{"id":"c","name":"C"}]')]
    catalog.update_catalog(lake, create_df(spark, schemas.CATALOG_PAGES, pages))
    pages += [
        (2, day(8), '[{"id":"a"},{"id":"b","name":"b"},{"id":"d"}]'),
        (3, day(8), None),
    ]
    assert_rows_equal(
        catalog.update_catalog(
            lake, create_df(spark, schemas.CATALOG_PAGES, pages)
        ).drop("symbol"),
        [
            ("a", None, "same"),
            ("b", "b", "changed"),
            ("c", "C", "delisted"),
            ("d", None, "new"),
        ],
    )
    assert_rows_equal(lake["unreadable_pages"].read(), pages[2:])
