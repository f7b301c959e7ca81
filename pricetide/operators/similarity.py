"""Cosine similarity search over coins' daily series.

Functions scan ``vectors`` more than once and require every series to have a non-zero value.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, xxhash64

from pricetide.operators.components import union_components
from pricetide.operators.joins import lookup_join
from pricetide.operators.vectors import (
    Tile,
    compare_blocks,
    compare_in_tiles,
    to_dense_matrix,
    slice_batches,
)
from pricetide.workspace import materialize, register_pickle_by_value

# Matrix elements (coins x days) per block. A two-block tile then takes about 100 MB.
BLOCK_CELLS = 6_000_000
# Target LSH bucket size, at which comparing a bucket costs about as much as shuffling it.
BUCKET_COINS = 2_000
# Maximum number of cell centers, and the size of the sample they are selected from.
MAX_CELLS = 512

_BUCKET_KEY = ("band", "bucket")
_BAND_BITS = range(3, 25)
_PRODUCT_ROWS = 256
_PRODUCT_COLUMNS = 1_024
_CATCH_ALL_CELL = MAX_CELLS
_ANGLE_TOLERANCE = 1e-6
_SKETCH_SEGMENTS = 16
# Well above the rounding error of a float32 dot product of unit vectors.
_SKETCH_TOLERANCE = 1e-3


class _SearchStats(NamedTuple):
    coins: int
    block_coins: int
    usual_cosine: float


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 0.005,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return ``coin_a, coin_b`` pairs that meet the threshold, with their exact ``similarity``.

    Uses locality-sensitive hashing (LSH) to compare only series that share a bucket. The false
    negative rate is ``miss_rate`` at the threshold, and lower for more similar pairs.
    """

    def verify_candidates(tile: Tile) -> Iterator[dict]:
        buckets = (
            pc.list_flatten(tile.rows["buckets"])
            .to_numpy()
            .reshape(len(tile.values), -1)
        )
        prior_buckets = buckets[:, : tile.rows["band"][0].as_py()]
        for left, right, similarity in _iter_similar_pairs(tile, threshold):
            # Deduplicate across bands: emit a pair only from the first band where it collides.
            is_new = (prior_buckets[left] != prior_buckets[right]).all(axis=1)
            yield {
                "coin_a": tile.coin_ids(left[is_new]),
                "coin_b": tile.coin_ids(right[is_new]),
                "similarity": similarity[is_new],
            }

    candidates = _get_bucket_candidates(
        vectors, _compute_search_stats(vectors, block_cells), threshold, miss_rate
    )
    schema = "coin_a string, coin_b string, similarity double"
    return compare_in_tiles(candidates, _BUCKET_KEY, verify_candidates, schema)


def find_spanning_edges(
    vectors: DataFrame, threshold: float, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return ``coin_a, coin_b`` edges that preserve the similarity graph's connected components.

    Identical series are linked directly and deduplicated before the search. Distinct series are
    compared in tiles within the cells from :func:`assign_cells`. Each tile emits at most one edge
    per coin, regardless of the number of similar pairs.
    """

    def build_edges(tile: Tile) -> Iterator[dict]:
        roots = np.arange(len(tile.values))
        for left, right, _ in _iter_similar_pairs(tile, threshold):
            roots = union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield {
            "coin_a": tile.coin_ids(roots[non_roots]),
            "coin_b": tile.coin_ids(non_roots),
        }

    distinct = vectors.groupBy("days", "values").agg(expr("min(coin_id) AS coin_id"))
    distinct = materialize(distinct, "distinct-series")
    duplicates = vectors.join(distinct, "coin_id", "left_anti").withColumnRenamed(
        "coin_id", "coin_b"
    )
    duplicate_edges = lookup_join(duplicates, distinct, ["days", "values"])

    num_days = distinct.select(explode("days")).distinct().count()
    block_size = max(block_cells // max(num_days, 1), 1)
    members = materialize(assign_cells(distinct, threshold), "cell-members")
    blocks = members.groupBy("cell").agg(
        expr(f"ceil(count_if(resident) / {block_size}) AS own"),
        expr(f"ceil(count_if(NOT resident) / {block_size}) AS visiting"),
    )
    # Resident blocks come first and pair with all blocks. Replica blocks pair only with those.
    blocks = lookup_join(members, blocks.filter("own > 0"), ["cell"]).selectExpr(
        *members.columns,
        "if(resident, 0, own) + pmod(xxhash64(coin_id), if(resident, own, visiting)) AS block",
        "if(resident, own + visiting, own) AS partners",
    )
    similarity_edges = compare_blocks(
        blocks, ["cell"], build_edges, "coin_a string, coin_b string"
    )
    return similarity_edges.union(duplicate_edges.select("coin_id", "coin_b"))


def assign_cells(vectors: DataFrame, threshold: float) -> DataFrame:
    """Assign each series to a primary ``cell`` and replicate it to cells that may hold matches.

    ``resident`` is true in the primary cell and false for replicas. Cell centers are sampled from
    the series, and a cell's residents are similar to its center. By the triangle inequality for
    angles, any match for a resident lies within twice the threshold angle of the center, so only
    those series are replicated, and only from higher-numbered cells. Series similar to no center
    go to a final catch-all cell. No exact bound can partition it, so its cost is quadratic in
    its size.
    """
    register_pickle_by_value()
    sample = vectors.orderBy(xxhash64("coin_id")).limit(MAX_CELLS).toArrow()
    center_days, centers, _ = to_dense_matrix(sample)
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    # Only dense cells are worth the overhead, so require a second similar series in the sample.
    is_similar = centers @ centers.T >= threshold
    centers = centers[
        (is_similar.sum(axis=1) > 1) & ~np.tril(is_similar, -1).any(axis=1)
    ]
    min_cosine = math.cos(min(2 * math.acos(threshold) + _ANGLE_TOLERANCE, math.pi))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids = np.append(np.arange(len(centers)), _CATCH_ALL_CELL)
        for batch in slice_batches(batches):
            days, values, _ = to_dense_matrix(batch)
            _, batch_cols, center_cols = np.intersect1d(
                days, center_days, return_indices=True
            )
            unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
            cosines = unit_vectors[:, batch_cols] @ centers[:, center_cols].T
            # Score the catch-all cell at the threshold so argmax picks it if no center is similar.
            cosines = np.column_stack([cosines, np.full(len(batch), threshold)])
            primary_cells = cell_ids[cosines.argmax(axis=1)]
            for cell_id, cell_cosines in zip(cell_ids, cosines.T):
                indices = np.flatnonzero(
                    (cell_cosines >= min_cosine) & (primary_cells >= cell_id)
                )
                members = batch.take(indices).append_column(
                    "cell", np.full(len(indices), cell_id)
                )
                yield members.append_column(
                    "resident", primary_cells[indices] == cell_id
                )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, cell bigint, resident boolean"
    )


def choose_lsh_params(
    num_coins: int, mean_cosine: float, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hyperplanes per band.

    Uses enough hyperplanes to keep buckets small when unrelated coins have similarity
    ``mean_cosine``, and enough bands to find pairs at the threshold.
    """

    def collision_prob(cosine: float) -> float:
        return 1 - math.acos(min(cosine, 1)) / math.pi

    feasible_bits = (
        bits
        for bits in _BAND_BITS
        if num_coins * collision_prob(mean_cosine) ** bits <= BUCKET_COINS
    )
    # Hashing cannot separate coins that are mostly similar; more hyperplanes would only add bands.
    bits = next(
        feasible_bits, _BAND_BITS[0] if mean_cosine > threshold**2 else _BAND_BITS[-1]
    )
    band_collision_prob = collision_prob(threshold) ** bits
    return (
        math.ceil(
            math.log(miss_rate) / math.log(max(1 - band_collision_prob, miss_rate))
        ),
        bits,
    )


def _get_bucket_candidates(
    vectors: DataFrame, stats: _SearchStats, threshold: float, miss_rate: float
) -> DataFrame:
    """Return one row per series and ``band``, excluding any ``bucket`` with a single series."""
    bands, bits = choose_lsh_params(
        stats.coins, stats.usual_cosine, threshold, miss_rate
    )
    hashed = materialize(_with_lsh_buckets(vectors, bands, bits), "buckets")
    members = hashed.selectExpr("*", "posexplode(buckets) AS (band, bucket)")
    shared_buckets = (
        members.groupBy(*_BUCKET_KEY)
        .count()
        .filter("count > 1")
        .selectExpr(*_BUCKET_KEY, f"ceil(count / {stats.block_coins}) AS block_count")
    )
    return lookup_join(members, shared_buckets, _BUCKET_KEY)


def _compute_search_stats(vectors: DataFrame, block_cells: int) -> _SearchStats:
    """Compute sizing statistics. Mean pairwise cosine is the mean unit vector's squared norm."""
    num_coins, num_days, mean_cosine = (
        vectors.withColumn(
            "norm", expr("sqrt(aggregate(values, 0D, (sum, x) -> sum + x * x))")
        )
        .selectExpr("norm", "posexplode(arrays_zip(days, values)) AS (place, cell)")
        .groupBy("cell.days")
        .agg(
            expr("count_if(place = 0) AS coins"),
            expr("sum(cell.values / norm) AS total"),
        )
        .selectExpr("sum(coins)", "count(*)", "sum(total * total) / pow(sum(coins), 2)")
        .first()
    )
    if not num_coins:
        return _SearchStats(0, 1, 0.0)
    return _SearchStats(num_coins, max(block_cells // num_days, 1), mean_cosine)


def _with_lsh_buckets(vectors: DataFrame, bands: int, bits: int) -> DataFrame:
    """Add ``buckets``, one random-hyperplane hash per band (Charikar, 2002)."""
    register_pickle_by_value()

    def generate_hyperplanes(day: int) -> np.ndarray:
        # Seed by day so that every task generates the same hyperplanes without a broadcast.
        return np.random.default_rng(day % 2**32).normal(size=bands * bits)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, values, _ = to_dense_matrix(batch)
            planes = np.hsplit(
                np.array([generate_hyperplanes(day) for day in days.tolist()]), bands
            )
            bit_values = 1 << np.arange(bits)
            buckets = np.column_stack(
                [(values @ band > 0) @ bit_values for band in planes]
            )
            yield batch.append_column(
                "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
            )

    return vectors.mapInArrow(
        hash_batches, f"{vectors.schema.toDDL()}, buckets array<bigint>"
    )


def _iter_similar_pairs(
    tile: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the tile's similar pairs in batches of (lower index, higher index, similarity).

    A cheap upper bound prunes nearly all series before exact dot products are computed. Both
    operands are chunked, so the size of each matrix product is independent of the tile size.
    """
    left_indices = np.flatnonzero(tile.in_first_block)
    right_indices = np.flatnonzero(tile.in_second_block)
    on_diagonal = np.array_equal(left_indices, right_indices)
    sketched_chunks = [
        (chunk, _upper_bound_sketches(_l2_normalize(tile.values[chunk])))
        for chunk in _iter_chunks(left_indices, _PRODUCT_ROWS)
    ]
    for right_chunk in _iter_chunks(right_indices, _PRODUCT_COLUMNS):
        right_normalized = _l2_normalize(tile.values[right_chunk])
        right_sketches = _upper_bound_sketches(right_normalized)
        for left_chunk, left_sketches in sketched_chunks:
            if on_diagonal and left_chunk[0] >= right_chunk[-1]:
                break
            is_candidate = (
                left_sketches @ right_sketches.T >= threshold - _SKETCH_TOLERANCE
            )
            right_mask = is_candidate.any(axis=0)
            left_candidates = left_chunk[is_candidate.any(axis=1)]
            right_candidates = right_chunk[right_mask]

            cosines = (
                _l2_normalize(tile.values[left_candidates])
                @ right_normalized[right_mask].T
            )
            is_similar = cosines >= threshold
            row, column = np.nonzero(
                is_similar & (left_candidates[:, None] < right_candidates)
                if on_diagonal
                else is_similar
            )
            left = left_candidates[row]
            right = right_candidates[column]
            similarity = np.minimum(cosines[row, column], 1)
            yield np.minimum(left, right), np.maximum(left, right), similarity


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _upper_bound_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Build low-dimensional sketches whose dot products upper-bound those of the full vectors.

    Every fourth day is kept. The remaining days are reduced to one L2 norm per segment, which by
    the Cauchy-Schwarz inequality can only increase a dot product.
    """
    keep_mask = np.arange(unit_vectors.shape[1]) % 4 == 0
    segments = np.array_split(unit_vectors[:, ~keep_mask], _SKETCH_SEGMENTS, axis=1)
    norms = (np.linalg.norm(segment, axis=1) for segment in segments)
    return np.column_stack([unit_vectors[:, keep_mask], *norms]).astype(np.float32)
