"""Audits of the API requests made by the load jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.functions.times import HOUR_MS, time_bucket_index
from pricetide.operators.joins import lookup_join
from pricetide.plans.runs import validate_runs, build_run_requests
from pricetide.sources.responses import parse_responses


def audit_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the coins in each run whose fetch succeeded, failed or was never attempted."""
    outcomes = (
        parse_responses(responses.filter("run_id IS NOT NULL"))
        .groupBy("run_id", "coin_id")
        .agg(expr("bool_or(pairs IS NOT NULL) AS good"))
    )
    run_coins = validate_runs(runs).selectExpr(
        "run_id", "problem IS NULL AS valid", "explode_outer(coins) AS coin_id"
    )
    predicates = {
        "listed": "coin_id IS NOT NULL",
        "answered": "good",
        "failed": "NOT good",
        "unfetched": "coin_id IS NOT NULL AND good IS NULL",
    }
    return (
        run_coins.join(outcomes, ["run_id", "coin_id"], "left")
        .groupBy("run_id", "valid")
        .agg(
            *(
                expr(f"if(valid, int(count_if({p})), NULL) {name}")
                for name, p in predicates.items()
            )
        )
        .selectExpr(
            "run_id",
            """CASE
                WHEN NOT valid THEN 'invalid'
                WHEN answered = listed THEN 'complete'
                WHEN answered > 0 THEN 'partial'
                ELSE 'failed' END AS status""",
            *predicates,
        )
    )


def compute_fetch_overlap(responses: DataFrame) -> DataFrame:
    """Count responses, failures, fetched price pairs and new points per fetch hour."""
    parsed = parse_responses(responses).withColumn(
        "hour", time_bucket_index("unix_millis(fetched_at)", HOUR_MS)
    )
    # Prepend a null sentinel per response to count both responses and pairs from a single parse.
    exploded = parsed.selectExpr(
        "coin_id",
        "hour",
        "array_size(pairs) AS pair_count",
        "explode_outer(array_prepend(pairs, NULL)) AS pair",
    )
    partial_counts = exploded.groupBy(
        expr("pair.epoch_ms AS epoch_ms"),
        "coin_id",
        expr("if(pair IS NULL, hour, NULL) AS response_hour"),
    ).agg(
        expr("min(hour) AS hour"),
        expr("count_if(pair IS NULL) AS responses"),
        expr("count_if(pair_count IS NULL) AS bad"),
        expr("sum(if(pair IS NULL, coalesce(pair_count, 0), 0)) AS pairs"),
    )
    return partial_counts.groupBy(
        expr(f"timestamp_millis(hour * {HOUR_MS}) AS fetch_hour")
    ).agg(
        expr("sum(responses) AS response_count"),
        expr("sum(bad) AS bad_responses"),
        expr("sum(pairs) AS pair_count"),
        expr("count(epoch_ms) AS new_points"),
    )


def find_shifted_bounds(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Find requests whose bounds differ from their run's UTC midnights, e.g. due to local time.

    ``stray_pairs`` counts returned prices that fall outside the run's range and are not loaded.
    """
    planned = build_run_requests(runs).selectExpr(
        "run_id", "coin_id", "from_s AS planned_from_s", "to_s AS planned_to_s"
    )
    # Avoid a broadcast join: exploded coin lists are far larger than their file sizes suggest.
    requests = lookup_join(
        responses.drop("body"), planned.hint("merge"), ["run_id", "coin_id"]
    )
    shifted = requests.filter("from_s <> planned_from_s OR to_s <> planned_to_s")
    # Few requests have shifted bounds, so join and parse the response bodies after filtering.
    with_bodies = shifted.join(responses.select("response_id", "body"), "response_id")
    out_of_range = "(pair.epoch_ms BETWEEN planned_from_s * 1000 AND planned_to_s * 1000) IS NOT TRUE"
    return parse_responses(with_bodies).selectExpr(
        "response_id",
        "run_id",
        "coin_id",
        "from_s - planned_from_s AS from_shift_s",
        "to_s - planned_to_s AS to_shift_s",
        f"array_size(filter(pairs, pair -> {out_of_range})) AS stray_pairs",
    )
