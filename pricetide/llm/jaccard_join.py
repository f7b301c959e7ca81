"""Exact Jaccard self-join of documents on word n-grams, grouped into connected components.

Candidates are found by prefix filtering. With n-grams sorted by ascending corpus frequency, two
similar sets must share one of their first few n-grams, their *prefix*. Most documents are pruned
immediately because their prefix n-grams are all unique. Documents that differ only in unique
n-grams are deduplicated into one *set* before the join.

Each prefix n-gram maps to a *bucket*, keyed by the lowest id of any set with that n-gram in its
prefix (the ``host`` column). Every set is assigned to the buckets of its prefix, which are few
regardless of prefix length, so all candidate pairs share a bucket. Bucket members are compared in
tries of bounded size, and only enough links to connect them are emitted. If a bucket is too large
for one trie, all its members are first probed against a pivot trie. Members connected by that pass
need not be compared with each other, so a large cluster of near-duplicates takes linear work.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pricetide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_group_starts,
    flatten_text_bytes,
    to_list_array,
    get_parent_indices,
    concat_ranges,
    hash_windows,
    get_window_starts,
)
from pricetide.llm.blocks import Block, Blocks
from pricetide.llm.columns import PassthroughColumns, Results
from pricetide.llm.set_trie import SetTrie, build_bit_matrix, meets_threshold
from pricetide.llm.tallies import CountMinSketch
from pricetide.llm.words import split_words
from pricetide.operators.components import find_connected_components, union_components
from pricetide.operators.joins import lookup_join
from pricetide.workspace import ScratchSpace, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
SETS_PER_TRIE = 1_000

# A set counts against a trie's capacity as one slot per this many shared n-grams.
_NGRAMS_PER_SLOT = 250
_RESULT_SCHEMA = (
    "n_shingles bigint, component_id bigint, component_size bigint, is_leader boolean"
)
_LINK_SCHEMA = "host bigint, set_id bigint, root bigint, n_links bigint"


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    count_links: bool = False,
    trie_sets: int = SETS_PER_TRIE,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard ``similarity`` threshold and cluster them.

    Shingles are ``shingle_words`` consecutive words of ``text``, with ASCII letters lowercased; a
    shorter text is one shingle. Shingles are compared by hash. ``trie_sets`` is the trie capacity
    and does not affect the result. These columns are added, replacing any of the same name:

    - ``n_shingles``: the number of distinct shingles in the document;
    - ``component_id``, ``component_size``: the lowest ``doc_id`` and the row count of the row's
      connected component, including the row itself;
    - ``is_leader``: true for exactly one row per component, which has that lowest id;
    - ``n_links``, with ``count_links``: the number of other similar rows. Counting compares every
      pair of distinct near-duplicates, so its cost is quadratic in their number.

    Returns one row per input row. A null text or one without words has no shingles and no links.
    Duplicate rows and rows that share an id are separate documents. Rows with null ids are linked
    normally, but ``component_id`` is null only if all ids in the component are null. Texts are
    never truncated, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need a word, and the similarity must be above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    result_schema = StructType.fromDDL(
        _RESULT_SCHEMA + ", n_links bigint" * count_links
    )
    passthrough = PassthroughColumns(docs, ["doc_id", "text"], result_schema.names)
    blocks = Blocks.write(passthrough.rows)

    with ScratchSpace(docs.sparkSession) as scratch:
        doc_shingles = scratch.materialize(
            _order_shingles_by_frequency(blocks, shingle_words, threshold), "shingles"
        )
        sets = scratch.materialize(_deduplicate_sets(doc_shingles), "shingle-sets")
        assignments = scratch.materialize(_assign_sets_to_buckets(sets), "visits")
        links = _find_similarity_links(
            sets, assignments, threshold, count_links, trie_sets, scratch
        )
        labels = materialize(
            _assign_components(doc_shingles, sets, links, threshold), "group-labels"
        )

    def align_labels(block: Block) -> Results:
        block_labels = block.notes.sort_by("row_id")
        return {
            name: block_labels[name].combine_chunks() for name in result_schema.names
        }

    return passthrough.restore(blocks.annotate(align_labels, result_schema, labels))


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(texts, fold_case=True)
    hashes = words.hashes()
    starts = get_window_starts(words.bounds, shingle_words)
    shingles = [hash_windows(hashes, shingle_words)[starts]]
    doc_indices = [get_parent_indices(words.bounds, starts)]
    for length in range(1, shingle_words):
        short_docs = np.flatnonzero(words.counts() == length)
        short_doc_hashes = hashes[
            concat_ranges(words.bounds[short_docs], np.full(len(short_docs), length))
        ]
        shingles.append(hash_windows(short_doc_hashes, length)[::length])
        doc_indices.append(short_docs)
    shingles, doc_indices = _sort_within_groups(
        np.concatenate(shingles), np.concatenate(doc_indices)
    )
    is_first = mark_group_starts(doc_indices, shingles)
    return shingles[is_first], lengths_to_offsets(
        np.bincount(doc_indices[is_first], minlength=len(texts))
    )


def _sort_within_groups(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    group_ids, ranks = np.divmod(
        np.sort(group_ids[order] << 32 | np.arange(len(order))), 1 << 32
    )
    return values[order[ranks]], group_ids


def _order_shingles_by_frequency(
    blocks: Blocks, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's set size and, for join candidates, its shared shingles, rarest first.

    The first shingle that two similar sets have in common is in the ``prefix`` of both, and among
    the first ``n_early`` shingles of the smaller set.
    """
    sketch = CountMinSketch(blocks, ceiling=255, blocks_per_shard=3)
    numerator = threshold.numerator
    denominator = threshold.denominator

    def extract_shingles(block: Block) -> np.ndarray:
        return _build_shingle_sets(block.rows["text"], shingle_words)[0][:, None]

    def rank_shingles(block: Block) -> Results:
        shingles, offsets = _build_shingle_sets(block.rows["text"], shingle_words)
        counts = sketch.look_up(shingles[:, None], block.notes)
        sizes = np.diff(offsets)
        doc_indices = get_parent_indices(offsets)
        n_shared = np.bincount(doc_indices[counts > 1], minlength=len(sizes))
        n_prefix = np.maximum(n_shared - (numerator * sizes - 1) // denominator, 0) * (
            sizes > 0
        )
        n_shared *= n_prefix > 0

        keep_mask = (counts > 1) & (n_prefix > 0)[doc_indices]
        ranked = counts[keep_mask].astype(np.uint64) << 56 | shingles[keep_mask] >> 8
        ranked = _sort_within_groups(ranked, doc_indices[keep_mask])[0]
        shared_offsets = lengths_to_offsets(n_shared)
        prefixes = ranked[concat_ranges(shared_offsets[:-1], n_prefix)].view(np.int64)
        return {
            "block": np.full(len(sizes), block.id),
            "row_id": block.row_ids(),
            "doc_id": block.rows["doc_id"].cast(pa.int64()),
            "n_shingles": sizes,
            "n_shared": n_shared,
            "n_early": n_shared
            - (2 * numerator * sizes - 1) // (numerator + denominator),
            "shared": to_binary_array(ranked, shared_offsets),
            "prefix": to_list_array(prefixes, lengths_to_offsets(n_prefix)),
        }

    schema = (
        "block bigint, row_id bigint, doc_id bigint, n_shingles bigint, n_shared bigint, "
        "n_early bigint, shared binary, prefix array<bigint>"
    )
    signature_expr = "if(n_shared > 0, concat(md5(shared), n_shingles), NULL)"
    doc_shingles = blocks.map(
        rank_shingles, schema, sketch.count(blocks, extract_shingles)
    )
    return doc_shingles.withColumn("signature", expr(signature_expr))


def _deduplicate_sets(doc_shingles: DataFrame) -> DataFrame:
    """Deduplicate documents that have the same set size and the same shared shingles."""
    representatives = (
        doc_shingles.filter("signature IS NOT NULL")
        .groupBy("signature")
        .agg(
            expr("count(*) AS copies"),
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_id)) AS leader"),
        )
        .selectExpr("leader.row_id AS set_id", "copies", "leader")
    )
    contents = doc_shingles.filter("signature IS NOT NULL").withColumnRenamed(
        "row_id", "set_id"
    )
    return contents.drop("block", "doc_id").join(representatives, "set_id")


def _assign_sets_to_buckets(sets: DataFrame) -> DataFrame:
    """Map each ``set_id`` to its buckets (``host``) and the trie slots it needs (``room``)."""
    prefixes = sets.selectExpr(
        "set_id",
        "n_early",
        f"ceil(n_shared / {_NGRAMS_PER_SLOT}) AS room",
        "posexplode(prefix) AS (place, shingle)",
    )
    shingle_buckets = (
        prefixes.groupBy("shingle")
        .agg(
            expr("min(set_id) AS host"),
            expr("count(*) > 1 AND any(place < n_early) AS met"),
        )
        .filter("met")
    )
    return (
        lookup_join(prefixes, shingle_buckets, ["shingle"])
        .select("host", "set_id", "room")
        .distinct()
    )


def _find_similarity_links(
    sets: DataFrame,
    assignments: DataFrame,
    threshold: Fraction,
    count_links: bool,
    trie_sets: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges from each linked ``set_id`` to a ``root``, with partial ``n_links`` counts."""
    contents = sets.select("set_id", "n_shingles", "copies", "shared")
    if count_links:
        set_buckets = assignments.groupBy("set_id").agg(
            collect_list("host").alias("hosts")
        )
        tiles = _build_unresolved_tiles(
            assignments.withColumn("settled", lit(False)), trie_sets
        )
        all_links = _search(tiles, contents.join(set_buckets, "set_id"), threshold)
        return scratch.materialize(all_links, "links")

    contents = contents.withColumn("hosts", expr("cast(array() AS array<bigint>)"))
    tiles = _build_pivot_tiles(assignments, trie_sets)
    pivot_links = scratch.materialize(_search(tiles, contents, threshold), "links")
    # Mark the members of each bucket's largest component so far as resolved (``settled``).
    largest_components = pivot_links.groupBy("host", "root").count().groupBy("host")
    largest_components = largest_components.agg(
        expr("max(struct(count, root)).root AS root")
    )
    resolved = (
        lookup_join(pivot_links, largest_components, ["host", "root"])
        .select("host", "set_id")
        .distinct()
    )
    assignments = assignments.join(
        resolved.withColumn("settled", lit(True)), ["host", "set_id"], "left"
    )
    tiles = _build_unresolved_tiles(assignments.fillna({"settled": False}), trie_sets)
    return pivot_links.unionByName(
        scratch.materialize(_search(tiles, contents, threshold), "links")
    )


def _build_pivot_tiles(assignments: DataFrame, trie_sets: int) -> DataFrame:
    """Hash-partition oversized buckets and build tiles comparing each partition with the first."""
    partition_counts = assignments.groupBy("host").agg(
        expr(f"ceil(sum(room) / {trie_sets}) AS parts")
    )
    return (
        lookup_join(assignments, partition_counts.filter("parts > 1"), ["host"])
        .withColumn("part", expr("pmod(xxhash64(set_id), parts)"))
        .selectExpr(
            "host",
            "set_id",
            "explode(if(part = 0, sequence(1, parts - 1), array(part))) AS tile",
            "part = 0 AS stored",
            "true AS probing",
        )
    )


def _build_unresolved_tiles(assignments: DataFrame, trie_sets: int) -> DataFrame:
    """Build tiles that compare each pair of sets in a bucket once, unless both are ``settled``."""
    partition_counts = assignments.groupBy("host").agg(
        expr(f"ceil(sum(if(settled, 0, room)) / {trie_sets}) AS open"),
        expr(f"ceil(sum(if(settled, room, 0)) / {trie_sets}) AS closed"),
    )
    partition_expr = "if(settled, open + pmod(xxhash64(set_id), closed), pmod(xxhash64(set_id), open))"
    return (
        lookup_join(assignments, partition_counts.filter("open > 0"), ["host"])
        .withColumn("part", expr(partition_expr))
        .withColumn(
            "other", expr("explode(sequence(0, open + if(settled, 0, closed) - 1))")
        )
        .selectExpr(
            "host",
            "set_id",
            "least(part, other) * (open + closed) + greatest(part, other) AS tile",
            "part <= other AS stored",
            "part >= other AS probing",
        )
    )


def _search(tiles: DataFrame, contents: DataFrame, threshold: Fraction) -> DataFrame:
    """For each tile, build a trie of the ``stored`` sets and query it with the ``probing`` sets."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("stored", "descending"), ("set_id", "ascending")])
        bucket_id = tile["host"][0].as_py()
        doc_counts = tile["copies"].to_numpy()
        shared_bytes, offsets = flatten_text_bytes(tile["shared"])
        shingle_bits = build_bit_matrix(shared_bytes.view(np.uint64), offsets // 8)
        trie = SetTrie(
            shingle_bits, tile["n_shingles"].to_numpy(), np.flatnonzero(tile["stored"])
        )
        # Two sets may share several buckets, so count their link only in the lowest one.
        lower_buckets = build_bit_matrix(
            pc.list_flatten(tile["hosts"]).to_numpy(),
            lengths_to_offsets(pc.list_value_length(tile["hosts"]).to_numpy()),
        )
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for leaf, matches in trie.matches(np.flatnonzero(tile["probing"]), threshold):
            matches = matches[
                ~(lower_buckets[matches] & lower_buckets[leaf]).any(axis=1)
            ]
            n_links[matches] += doc_counts[leaf]
            n_links[leaf] += doc_counts[matches].sum()
            roots = union_components(roots, np.full(len(matches), leaf), matches)
        set_ids = tile["set_id"].to_numpy()
        linked = np.flatnonzero(n_links)
        columns = [
            np.full(len(linked), bucket_id),
            set_ids[linked],
            set_ids[roots[linked]],
            n_links[linked],
        ]
        return pa.table(columns, ["host", "set_id", "root", "n_links"])

    return (
        tiles.join(contents, "set_id")
        .withColumn("hosts", expr("filter(hosts, other -> other < host)"))
        .groupBy("host", "tile")
        .applyInArrow(search_tile, _LINK_SCHEMA)
    )


def _assign_components(
    doc_shingles: DataFrame, sets: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the connected components of the sets and propagate the labels to their documents."""
    set_roots = find_connected_components(links.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    # Documents in the same set overlap only in its shared shingles, so they may miss the threshold.
    copies_are_similar = meets_threshold(
        col("n_shared"), 2 * col("n_shingles"), threshold
    )
    intra_set_links = when(copies_are_similar, col("copies") - 1).otherwise(0)
    linked_sets = (
        sets.join(set_roots, "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "signature",
            "copies",
            "leader",
            coalesce("root", "set_id").alias("root"),
            (zeroifnull("n_links") + intra_set_links).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    components = linked_sets.groupBy("root").agg(
        expr("min(leader) AS leader"), expr("sum(copies) AS component_size")
    )
    linked_sets = lookup_join(linked_sets.drop("leader"), components, ["root"])
    # Replace null signatures with unique, non-matching join keys to avoid skew.
    keyed_docs = doc_shingles.selectExpr(
        "block",
        "row_id",
        "doc_id",
        "n_shingles",
        "nvl(signature, string(row_id)) AS signature",
    )
    return lookup_join(keyed_docs, linked_sets, ["signature"], "left").selectExpr(
        "block",
        "row_id",
        "n_shingles",
        "nvl(leader.doc_id, doc_id) AS component_id",
        "nvl(component_size, 1) AS component_size",
        "nvl(leader.row_id = row_id, true) AS is_leader",
        "nvl(n_links, 0) AS n_links",
    )
