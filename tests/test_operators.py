"""Compare distributed operators with brute-force results, using settings that force partitioning."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_if, spark_partition_id

from pricetide.analytics.watchlists import compute_correlations
from pricetide.operators.components import assign_coin_groups
from pricetide.operators.joins import lookup_join, salted_join
from pricetide.operators.median import exact_median
from pricetide.operators.series import hot_coins, apply_row_window, apply_tick_window
from pricetide.operators.similarity import (
    choose_lsh_params,
    assign_cells,
    find_spanning_edges,
    find_similar_pairs,
)
from pricetide.operators.time_frames import with_time_window_averages
from pricetide.schemas import DATED_PRICES, PRICE_POINTS
from tests.support import (
    DAY_MS,
    assert_rows_equal,
    timestamp_at,
    day,
    create_df,
    epoch_ms_at,
    collect_rows,
)

VECTORS_SCHEMA = "coin_id string, days array<int>, values array<double>"


def surroundings(window):
    return {"around": collect_list("price").over(window.rowsBetween(-4, 2))}


def test_hot_coin_tick_window_spans_sparse_and_missing_days(spread_out):
    rng = random.Random(1)
    hours = itertools.accumulate(rng.choices([1, 1, 1, 30, 100], k=150))
    hot_rows = [
        ("hot", epoch_ms_at(hour), float(i + 1)) for i, hour in enumerate(hours)
    ]
    other_rows = [("cold", 0, 9.0), (None, 0, 9.0)]
    ticks_df = create_df(
        spread_out,
        PRICE_POINTS,
        [(*row, timestamp_at(0)) for row in hot_rows + other_rows],
    )
    assert ticks_df.filter(hot_coins(ticks_df)).count() == len(hot_rows)

    prices = [price for *_, price in hot_rows]
    expected = [(*row, prices[max(i - 4, 0) : i + 3]) for i, row in enumerate(hot_rows)]
    expected += [(*row, [9.0]) for row in other_rows]
    assert_rows_equal(apply_tick_window(ticks_df, surroundings, 4, 2), expected)


def test_row_window_distributes_duplicate_rows_across_partitions(
    spread_out, monkeypatch
):
    monkeypatch.setattr("pricetide.operators.series._COPIES_PER_CHUNK", 10_000)
    prices = [1.0, 2.0, *[3.0] * 25_000, 4.0, 5.0]
    df = create_df(
        spread_out, DATED_PRICES, [(day(1), price, "hot") for price in prices]
    )
    result_df = apply_row_window(df, ["price_date", "price"], surroundings, 4, 2)

    assert_rows_equal(
        result_df.select("price", "around"),
        [(price, prices[max(i - 4, 0) : i + 3]) for i, price in enumerate(prices)],
    )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(F.size("around") > 0)
    )
    assert max(count for _, count in partition_sizes_df.collect()) < len(prices) / 4


def test_time_window_averages_keep_precision_after_large_spike(spark):
    rng = random.Random(2)
    timestamps = sorted(
        {
            epoch_ms_at(rng.randrange(0, 400, 3)) + rng.choice([-1, 0, 1])
            for _ in range(200)
        }
    )
    ticks = [
        (ts, 1e15 if n == 20 else rng.random() * 1e-6)
        for n, ts in enumerate(timestamps)
    ]
    expected = []
    for ts, price in ticks:
        window_prices = [
            other_price
            for other_ts, other_price in ticks
            if ts - 2 * DAY_MS < other_ts <= ts
        ]
        expected.append(
            ("a", ts, price, statistics.fmean(window_prices), len(window_prices))
        )
    df = create_df(
        spark,
        "coin_id string, epoch_ms bigint, price double",
        [r[:3] for r in expected],
    )
    assert_rows_equal(with_time_window_averages(df, [2]), expected)


def test_lookup_join_matches_int_and_bigint_keys(spark):
    df = create_df(spark, "note string, key int", [("a", 1), ("b", 2), ("c", None)])
    lookup_df = create_df(
        spark, "key bigint, value string", [(1, "one"), (2**40, "big"), (None, "none")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "left")
    assert_rows_equal(joined_df, [("a", 1, "one"), ("b", 2, None), ("c", None, None)])


def test_salted_join_distributes_hot_key_across_partitions(spark):
    rows = [("hot", n) for n in range(2_000)] + [("cold", 0), ("unmatched", 0)]
    payload_df = create_df(
        spark, "key string, value string", [("hot", "HOT"), ("cold", "COLD"), ("x", "")]
    )
    joined_df = salted_join(
        create_df(spark, "key string, number int", rows), payload_df, "key", 20
    )
    assert_rows_equal(joined_df, [(key, n, key.upper()) for key, n in rows[:-1]])
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_sizes_df.collect()) < len(rows) / 4


def test_exact_median(spread_out):
    rng = random.Random(3)
    groups = {
        "one": [5.0],
        "two": [1.0, 4.0],
        "even": [rng.random() for _ in range(400)],
        "odd": [rng.random() for _ in range(301)],
        "tied": [1.0] * 90 + [rng.uniform(0, 2) for _ in range(60)],
        "halves": [1.0] * 50 + [2.0] * 50,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_median(
        create_df(spread_out, "key string, value double", rows), ["key"], "value"
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def brute_force_components(coins, edges) -> list[tuple]:
    component_by_coin = {coin: {coin} for coin in coins}
    for src, dst in edges:
        merged = component_by_coin[src] | component_by_coin[dst]
        component_by_coin |= dict.fromkeys(merged, merged)
    return [
        (coin, min(component), len(component))
        for coin, component in component_by_coin.items()
    ]


def test_connected_components_handle_long_chains_and_hubs(spread_out):
    coins = [f"c{n}" for n in range(200)]
    random.Random(4).shuffle(coins)
    edges = [
        *itertools.pairwise(coins[:100]),
        *((coins[100], coin) for coin in coins[100:170]),
    ]
    edges += [(coins[180], coins[181]), (coins[181], coins[180])]
    groups_df = assign_coin_groups(
        create_df(spread_out, "coin_id string", zip(coins)),
        create_df(spread_out, "coin_a string, coin_b string", edges),
    )
    assert_rows_equal(groups_df, brute_force_components(coins, edges))


@pytest.fixture(scope="module")
def market() -> tuple[list[tuple], dict[tuple[str, str], float]]:
    """Return clustered series and the pairs with cosine similarity of at least 0.9.

    One large cluster holds identical series. In the others, similarities fall on both sides of 0.9.
    """
    rng = np.random.default_rng(5)
    series = []
    for size, noise in [(60, 0.0), *[(6, 0.33)] * 30]:
        start, end = sorted(rng.choice(np.arange(0, 121, 20), 2, replace=False))
        active_mask = (np.arange(120) >= start) & (np.arange(120) < end)
        series += list(
            (rng.normal(size=120) + noise * rng.normal(size=(size, 120))) * active_mask
        )
    vectors = {
        f"c{n}": values for n, values in zip(rng.permutation(len(series)), series)
    }
    cosines = {
        (a, b): float(
            vectors[a]
            @ vectors[b]
            / np.linalg.norm(vectors[a])
            / np.linalg.norm(vectors[b])
        )
        for a, b in itertools.combinations(sorted(vectors), 2)
    }
    rows = [
        (coin, np.flatnonzero(values), values[values != 0])
        for coin, values in vectors.items()
    ]
    return rows, {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.9}


def test_spanning_edges_preserve_connected_components(spread_out, market):
    rows, true_pairs = market
    edges = collect_rows(
        find_spanning_edges(
            create_df(spread_out, VECTORS_SCHEMA, rows), 0.9, block_cells=40 * 120
        )
    )
    coins = [row[0] for row in rows]
    assert brute_force_components(coins, edges) == brute_force_components(
        coins, true_pairs
    )
    assert len(edges) < len(true_pairs) / 3


def test_cell_assignment_prunes_candidates_without_losing_similar_pairs(spark, market):
    rows, true_pairs = market
    assignments_df = assign_cells(create_df(spark, VECTORS_SCHEMA, rows), 0.9).select(
        "coin_id", "cell", "resident"
    )
    candidate_pairs = {
        tuple(sorted([left[0], right[0]]))
        for left, right in itertools.combinations(collect_rows(assignments_df), 2)
        if left[1] == right[1] and (left[2] or right[2])
    }
    assert candidate_pairs >= true_pairs.keys()
    assert len(candidate_pairs) < 0.15 * len(rows) * (len(rows) - 1) / 2


def test_lsh_params_scale_sublinearly_with_coin_count():
    (base_bands, base_bits), (bands, bits) = (
        choose_lsh_params(n, 0.1, 0.9, 0.005) for n in (10**5, 10**8)
    )
    assert bits > base_bits and bands < 10 * base_bands
    assert choose_lsh_params(10**5, 0.5, 0.9, 0.005)[1] > base_bits
    assert choose_lsh_params(10**8, 1.0, 0.9, 0.005)[0] < base_bands


def test_lsh_has_high_recall_and_no_false_positives(spread_out, market):
    rows, true_pairs = market
    matches = collect_rows(
        find_similar_pairs(
            create_df(spread_out, VECTORS_SCHEMA, rows), 0.9, block_cells=25 * 120
        )
    )
    similarities = {(a, b): similarity for a, b, similarity in matches}
    assert len(similarities) == len(matches)
    assert similarities == pytest.approx(
        {pair: true_pairs[pair] for pair in similarities}
    )
    borderline = [pair for pair, cosine in true_pairs.items() if cosine < 0.95]
    assert len(borderline) > 100
    assert sum(pair in similarities for pair in borderline) >= 0.97 * len(borderline)


def test_large_watchlist_correlations_are_computed_in_blocks(spread_out):
    rng = np.random.default_rng(6)
    prices = {f"c{n}": rng.uniform(1, 2, 30) for n in range(12)} | {"flat": np.ones(30)}
    daily_rows = [
        (day(n), price, coin) for coin in prices for n, price in enumerate(prices[coin])
    ]
    members = [(1, coin) for coin in [*prices, "unpriced"]] + [(2, "c0"), (2, "c1")]

    def make_expected_row(watchlist_id: int, a: str, b: str) -> tuple:
        returns = [prices[coin][1:] / prices[coin][:-1] - 1 for coin in (a, b)]
        return (
            watchlist_id,
            a,
            b,
            29,
            None if b == "flat" else float(np.corrcoef(*returns)[0, 1]),
        )

    result_df = compute_correlations(
        create_df(spread_out, "watchlist_id bigint, coin_id string", members),
        create_df(spread_out, DATED_PRICES, daily_rows),
        block_members=4,
    )
    pairs = [
        make_expected_row(1, *pair)
        for pair in itertools.combinations(sorted(prices), 2)
    ]
    assert_rows_equal(result_df, [*pairs, make_expected_row(2, "c0", "c1")])
