"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter,
and no step requires collecting a component or a node's neighbours in a single task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.operators.joins import lookup_join
from pricetide.workspace import ScratchSpace, register_pickle_by_value

_MAX_BUFFERED_BATCHES = 25


def assign_coin_groups(coins: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each distinct ``coin_id`` the ``group_id`` and ``group_size`` of its component.

    ``links`` has the columns ``coin_a`` and ``coin_b``. ``group_id`` is the group's minimum id.
    """
    components = find_connected_components(links.select("coin_a", "coin_b"))
    group_sizes = components.groupBy(expr("low AS group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    members = coins.join(
        components.selectExpr("high AS coin_id", "low"), "coin_id", "left"
    )
    members = members.selectExpr("coin_id", "coalesce(low, coin_id) AS group_id")
    return lookup_join(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return edges that map each linked id (``high``) to its component's minimum id (``low``).

    ``links`` must have two id columns of the same type. The minimum id has no row of its own.
    """
    register_pickle_by_value()
    scratch = ScratchSpace(links.sparkSession)
    edges = (
        links.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
    while True:
        edges = scratch.materialize(
            edges.mapInArrow(_contract_local_components, edges.schema), "links"
        )
        scratch.release(keep_newest=1)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Apply union-find to the given edges and return each node's root (minimum connected index)."""
    while True:
        roots_differ = roots[src] != roots[dst]
        if not roots_differ.any():
            return roots
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has no other neighbours."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(neighbour < node) AND count(*) > 1 AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    min_neighbours = min_neighbours.withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract partition-local edges into stars with the same connectivity to save iterations."""
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.concat_batches(buffered_batches)
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        high, low = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
        )
        roots = union_components(np.arange(len(nodes)), high, low)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(roots[non_roots])}
        )
