"""End-to-end CLI tests using a fake price service, host and API key."""

import dataclasses
import json
import re
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from pricetide import cli, schemas
from pricetide.config import Config
from pricetide.sources.lake import unique_table_name
from pricetide.sources.price_service import Reply
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    day,
    create_df,
    epoch_ms_at,
    write_datasets,
)


@pytest.fixture
def run(lake, tmp_path, monkeypatch):
    def fake_transport(url, headers, timeout_s):
        parts = urlsplit(url)
        if headers != {"x-key": "made-up"} or "/nothing/" in parts.path:
            return Reply(404, '{"error":"refused"}')
        if parts.path == "/coins/list":
            return Reply(200, '[{"id":"a","symbol":"x","name":"Coin A"}]')
        query = parse_qs(parts.query)
        timestamps = range(int(query["from"][0]), int(query["to"][0]) + 1, 43_200)
        return Reply(
            200,
            json.dumps({"prices": [[epoch_s * 1000, 2.0] for epoch_s in timestamps]}),
        )

    original_price_service = Config.price_service
    monkeypatch.setattr(
        Config,
        "price_service",
        lambda config: dataclasses.replace(
            original_price_service(config), transport=fake_transport
        ),
    )
    monkeypatch.setenv("TEST_PRICE_KEY", "made-up")
    config_path = tmp_path / "config.toml"
    config_path.write_text(f"""
        lake = "{lake.root}"
        [service]
        base_url = "https://prices.invalid"
        calls_per_second = 1000
        secret_headers = {{ x-key = "TEST_PRICE_KEY" }}
    """)
    return lambda *args: cli.main([*args, "--config", str(config_path)])


def test_run_query_validates_parameters_and_writes_output(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, bronze_prices=[(day(1), 1.0, "a"), (day(2), 3.0, "a")]
    )
    output_dir = str(tmp_path / "chart")
    args = ["run-query", "chart_series", "--data", data_dir, "--output", output_dir]
    with pytest.raises(SystemExit, match="no parameter"):
        cli.main([*args, "--set", "colour=red"])
    cli.main([*args, "--set", "from_date=2024-6-2"])
    assert_rows_equal(spark.read.parquet(output_dir), [("a", day(2), 1, 3.0, 2.0, 2.0)])


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.QUERIES) and all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^### `(\w+)`", guide, re.MULTILINE)) == sorted(
        cli.QUERIES
    )


def test_find_coin_looks_up_id_in_fetched_catalog(run, lake, capsys):
    run("update-catalog")
    run("find-coin", "Coin A")
    assert capsys.readouterr().out == "a\n"
    assert_rows_equal(lake["catalog"].read(), [("a", "x", "Coin A", "new")])


def test_date_range_is_loaded_into_silver_and_named_table(run, lake, spark):
    args = ("a", "nothing", "--from", "2024-6-1", "--to", "2024-6-2")
    table_name = unique_table_name("history")
    run("backfill", *args)
    assert_rows_equal(
        lake["silver"].read(), [(day(n), 2.0, "a", 2.0, 2.0) for n in (1, 2)]
    )
    run("load-history", *args, "--table", table_name)
    assert_rows_equal(spark.table(table_name), [(day(n), 2.0, "a") for n in (1, 1, 2)])


def test_hourly_load_and_refresh_populate_silver(run, lake):
    run("load-hour", "--run-date", "2024-06-03", "--coin-list", "['a', 'nothing']")
    run("refresh-silver", "--source", "warehouse")
    assert_rows_equal(
        lake["silver"].read(), [(day(n), 2.0, "a", 2.0, 2.0) for n in (1, 2, 3, 4)]
    )


def test_average_coin_prints_averages_and_rejects_unknown_name(run, capsys):
    args = (
        "--from",
        "2024-06-01",
        "--to",
        "2024-06-02",
        "--table",
        unique_table_name("history"),
    )
    run("update-catalog")
    run("average-coin", "Coin A", *args)
    assert re.search(
        r"a\|\s+Coin A\|2024-06-02\|\s+2.0\|\s+2.0\|", capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="No coin"):
        run("average-coin", "Coin B", *args)


def test_unmerged_landing_rows_are_recovered_and_added_to_silver(run, lake, spark):
    bronze_df, landing_df = (
        create_df(spark, schemas.DATED_PRICES, [(day(n), n, "a")] * 2) for n in (1, 3)
    )
    lake.fill(bronze=bronze_df, landing=landing_df)
    for command in ("compact-bronze", "refresh-silver", "recover", "extend-silver"):
        run(command)
    assert_rows_equal(
        lake["silver"].read(),
        [(day(1), 1.0, "a", 1.0, 1.0), (day(3), 3.0, "a", 2.0, 2.0)],
    )

    run(
        "load-hour",
        "--run-date",
        "2024-06-04",
        "--coin-list",
        "['a']",
        "--into",
        "silver",
    )
    prices = lake["silver"].read().select("price_date", "price")
    assert_rows_equal(
        prices, [(day(2), 2.0), (day(3), 3.0), (day(4), 2.0), (day(5), 2.0)]
    )


def test_load_hour_exits_on_invalid_run(run):
    with pytest.raises(SystemExit, match="invalid"):
        run(
            "load-hour",
            "--run-date",
            "today",
            "--coin-list",
            "['a']",
            "--into",
            "hourly_ticks",
        )


def test_run_stream_updates_lake_table(run, lake, spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    points = [
        ("a", epoch_ms_at(1), 2.0, timestamp_at(1)),
        ("a", epoch_ms_at(0), 1.0, timestamp_at(2)),
    ]
    create_df(spark, schemas.PRICE_POINTS, points).write.parquet(input_dir)
    run("run-stream", "latest-price", "--inbox", input_dir)
    assert_rows_equal(lake["current_prices"].read(), points[:1])


def test_watch_requests_reports_unanswered_requests_up_to_cutoff(
    run, lake, spark, tmp_path
):
    runs_dir = tmp_path / "runs"
    responses_dir = tmp_path / "responses"
    create_df(
        spark, schemas.LOAD_RUNS, [(1, 1, timestamp_at(0), "2024-06-01", "['a']")]
    ).write.parquet(str(runs_dir))
    responses_dir.mkdir()
    args = ("--runs", str(runs_dir), "--responses", str(responses_dir))
    run("watch-requests", *args, "--complete-until", "2024-06-01T01:00")
    result = spark.read.parquet(f"{lake.root}/streams/unanswered/result")
    assert_rows_equal(result.drop("part"), [(1, "a", timestamp_at(0), 0)])


def test_config_overrides_table_name_and_partitioning(spark):
    by_year = {"column": "year", "data_type": "int", "expression": "year(price_date)"}
    config = Config(
        "root", tables={"silver": {"name": "reports.silver", "partitioning": by_year}}
    )
    lake = config.open_lake(spark)
    assert (lake["silver"].name, lake["silver"].partitioning.column) == (
        "reports.silver",
        "year",
    )
    assert lake["bronze"].path == "root/bronze"


def test_missing_secret_error_names_environment_variable():
    service = {
        "base_url": "https://prices.invalid",
        "secret_headers": {"x-key": "NOT_SET_HERE"},
    }
    with pytest.raises(ValueError, match="NOT_SET_HERE"):
        Config("anywhere", service=service).price_service()
