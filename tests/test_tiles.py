"""Correctness and memory usage tests for tiled comparisons of thousands of series."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pricetide.operators.similarity import _iter_similar_pairs
from pricetide.operators.vectors import compare_in_tiles
from tests.support import assert_rows_equal, create_df

VECTORS_SCHEMA = (
    "coin_id string, days array<int>, values array<double>, market int, block_count int"
)


def make_vectors(spark, series: np.ndarray, block_count: int):
    """Build a vectors DataFrame with descending coin IDs, forcing each tile to reorder all rows."""
    rows = [
        (
            f"{len(series) - index:05}",
            np.flatnonzero(values),
            values[values != 0],
            1,
            block_count,
        )
        for index, values in enumerate(series)
    ]
    return create_df(spark, VECTORS_SCHEMA, rows)


@pytest.mark.parametrize("alike", [False, True])
def test_tile_comparison_memory_overhead_is_below_matrix_size(spark, alike):
    num_coins = 8_000
    series = np.random.default_rng(7).normal(10 * alike, size=(num_coins, 700))

    def profile_comparison(tile):
        tracemalloc.start()
        pair_count = sum(
            len(left_indices) for left_indices, _, _ in _iter_similar_pairs(tile, 0.9)
        )
        overhead_bytes = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes()
        tracemalloc.stop()
        yield {"pairs": [pair_count], "extra": [overhead_bytes]}

    vectors_df = make_vectors(spark, series, 1)
    schema = "pairs bigint, extra bigint"
    pair_count, overhead_bytes = compare_in_tiles(
        vectors_df, ["market"], profile_comparison, schema
    ).first()
    assert pair_count == alike * num_coins * (num_coins - 1) // 2
    assert overhead_bytes < series.nbytes


@pytest.mark.parametrize("blocks", [1, 2])
def test_large_tiles_find_all_similar_pairs_when_later_series_add_days(spark, blocks):
    rng, num_coins = np.random.default_rng(8), 2_600
    series = rng.normal(size=(500, 60))[rng.integers(500, size=num_coins)]
    series += 0.3 * rng.normal(size=series.shape)
    series[:700, ::7] = series[:1_800, 30] = series[:2_200, -3:] = 0
    unit_vectors = series / np.linalg.norm(series, axis=1, keepdims=True)
    cosines = np.tril(unit_vectors @ unit_vectors.T, -1)
    expected = [
        (
            f"{num_coins - i:05}",
            f"{num_coins - j:05}",
            cosines[i, j],
            sum(series[i] != 0),
        )
        for i, j in np.argwhere(cosines >= 0.9)
    ]

    def compare_tile(tile):
        for left_indices, right_indices, similarity in _iter_similar_pairs(tile, 0.9):
            yield {
                "coin_a": tile.coin_ids(left_indices),
                "coin_b": tile.coin_ids(right_indices),
                "similarity": similarity,
                "days_a": tile.present[left_indices].sum(axis=1),
            }

    schema = "coin_a string, coin_b string, similarity double, days_a bigint"
    pairs_df = compare_in_tiles(
        make_vectors(spark, series, blocks), ["market"], compare_tile, schema
    )
    assert len(expected) > 1_000
    assert_rows_equal(pairs_df, expected)
