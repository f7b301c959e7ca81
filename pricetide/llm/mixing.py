"""Mix sources to target weights, interleaved so the proportions stay stable throughout training.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. The training schedule is a sequence of slots, one per
block. Slot ``i`` maps to the point ``i`` times the golden ratio, modulo 1, and is assigned to the
source whose share of the unit interval contains that point. The points form a low-discrepancy
sequence, so any contiguous range of slots matches each source's share to within a few blocks. A
source's n-th slot holds its n-th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from pricetide.llm.words import WORD_PATTERN
from pricetide.operators.joins import lookup_join
from pricetide.workspace import ScratchSpace, materialize

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_COPIES_PER_BATCH = 10_000


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    weight_index = (col("source_rank") % len(weights)).cast("int")
    return get(lit([float(weight) for weight in weights]), weight_index)


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Column:
    """Look up weights by source name, using ``default_weight`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default_weight))


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. Planning shuffles only ids and sizes; :meth:`texts` joins in the text."""

    _docs: DataFrame
    _rows: DataFrame
    _sources: DataFrame
    _pieces: DataFrame

    def documents(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target`` and words ``taken`` per input row."""
        sampled_counts = self._pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        doc_targets = lookup_join(self._rows, self._sources, ["source_key"])
        return doc_targets.join(sampled_counts, "row_id", "left").selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
        )

    def schedule(self) -> DataFrame:
        """Return one row per document segment in each block.

        ``slot`` and ``position`` define the training order. A segment is ``n_words`` words of
        ``doc_id`` starting at ``first_word``, in the given ``epoch`` of ``source``. All indices
        are zero-based.
        """
        return self._pieces.join(self._rows, "row_id").select(
            "slot", "position", "doc_id", "source", "epoch", "first_word", "n_words"
        )

    def texts(self) -> DataFrame:
        """Return the schedule with each segment's ``text``, preserving whitespace between words."""
        doc_segments = self._pieces.groupBy("row_id").agg(
            expr(
                "collect_list(struct(slot, position, epoch, first_word, n_words)) AS parts"
            )
        )
        words_with_whitespace = regexp_extract_all(
            "text", lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
        )
        slice_expr = """inline(transform(parts, part -> struct(
            part, array_join(slice(words, int(part.first_word) + 1, int(part.n_words)), '') AS text
        )))"""
        return (
            self._with_text(doc_segments.join(self._rows, "row_id"))
            .select("doc_id", "source", "parts", words_with_whitespace.alias("words"))
            .select("doc_id", "source", expr(slice_expr).alias("part", "text"))
            .select("doc_id", "source", "part.*", "text")
            .select(*self.schedule().columns, "text")
        )

    def _with_text(self, df: DataFrame) -> DataFrame:
        """Join each row to its text by digest, deduplicating texts only for duplicate rows."""
        texts = self._docs.select(_row_digest(), "text")
        unique_docs = lookup_join(texts, df.filter("NOT repeated"), ["digest"])
        duplicate_digests = self._rows.filter("copy = 1").select("digest")
        if duplicate_digests.isEmpty():
            return unique_docs
        deduplicated_texts = lookup_join(
            texts, duplicate_digests, ["digest"], "left_semi"
        ).distinct()
        return unique_docs.unionByName(
            lookup_join(df.filter("repeated"), deduplicated_texts, ["digest"])
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id, source, text``) with ``share`` times their word count.

    ``weight`` is evaluated on a table with each ``source``, its ``source_size`` in words and its
    zero-based ``source_rank``, in code point order with the null source last. The word budget is
    allocated by weight, capped at ``max_epochs`` times each source's size, and the excess is
    redistributed to the other sources in the same way. Each source contributes its target rounded
    to a whole word, so only its last block can be partial, and only the last document in that block
    can be truncated. The plan depends on the rows and the seed, not on row order or partitioning.
    No task holds all the sources, so there can be as many sources as documents.

    Null and empty texts have no words and are never sampled. A null source is treated as its own
    source. Sources with a null, zero or negative weight contribute nothing. Duplicate rows and rows
    with null ids are ordinary documents. Long documents span several blocks. Other columns are
    ignored, and empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The share cannot be negative, and epochs and blocks start at 1."
        )
    doc_sizes = materialize(_compute_document_sizes(docs), "document-sizes")
    with ScratchSpace(docs.sparkSession) as scratch:
        sources = _compute_source_weights(doc_sizes, weight, max_epochs, scratch)
        sources = materialize(
            _with_targets(sources, share, block_words), "source-targets"
        )
    segments = _plan_block_segments(doc_sizes, sources, block_words, seed)
    return MixPlan(
        docs,
        doc_sizes,
        sources,
        segments.join(_assign_slots(sources), ["source_key", "block"]),
    )


def compute_golden_stride(n_slots: int) -> int:
    """Return a stride coprime with ``n_slots`` and close to ``n_slots`` divided by the golden ratio.

    Stepping through ``0 .. n_slots - 1`` by this stride is a discrete golden-ratio sequence that
    visits each point once, so every source gets exactly its number of slots. Small
    continued-fraction terms keep the discrepancy low.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    nearest = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(nearest - 32, 1), nearest + 33), key=lambda s: abs(s - nearest)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _row_digest() -> Column:
    return expr("unhex(md5(to_json(struct(doc_id, source, md5(text))))) AS digest")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Count words per document, numbering duplicates by ``copy`` so they shuffle independently."""
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    doc_sizes = docs.select("doc_id", "source", _row_digest(), word_count.alias("size"))
    copies_expr = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_BATCH}, count) - 1)"
    )
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .withColumn(
            "first_copy", expr(f"explode(sequence(0, count - 1, {_COPIES_PER_BATCH}))")
        )
        .selectExpr(
            *doc_sizes.columns,
            "count > 1 AS repeated",
            f"explode({copies_expr}) AS copy",
        )
        .withColumn("source_key", expr("nvl(concat(':', source), '')"))
        .withColumn("row_id", monotonically_increasing_id())
    )


def _compute_source_weights(
    doc_sizes: DataFrame, weight: Column, max_epochs: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute each source's ``weight``, word cap (``most``) and range partition id (``shelf``)."""
    sources = (
        doc_sizes.groupBy("source_key", "source")
        .agg(expr("sum(size) AS source_size"), expr("ceil(sqrt(count(*))) AS piles"))
        .repartitionByRange(asc_nulls_last("source"))
        .withColumn("shelf", spark_partition_id())
    )
    # Range boundaries are sampled, so materialize to keep partition ids stable across reads.
    sources = scratch.materialize(sources, "source-sizes")
    weighted_sources = (
        _with_prefix_sum(sources, "source_rank", lit(1))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("most", expr(f"if(weight > 0, {max_epochs} * source_size, 0)"))
    )
    return scratch.materialize(weighted_sources, "source-weights")


def _with_targets(sources: DataFrame, share: float, block_words: int) -> DataFrame:
    """Add each source's ``target`` word count and the range of grid points for its ``blocks``."""
    uncapped_target = col("weight") * _solve_words_per_weight(sources, share)
    sources = (
        sources.withColumn("target", least(col("most").cast("double"), uncapped_target))
        .withColumn("quota", expr("bigint(round(target))"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
    )
    return _with_prefix_sum(sources, "first_point", col("blocks")).select(
        "source_key", "source_size", "piles", "target", "quota", "blocks", "first_point"
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight after redistributing the excess of capped sources.

    Each iteration is one step of Newton's method on a concave function, so it converges quickly.
    """
    estimate = 0.0
    while True:
        is_capped = f"most <= weight * {estimate}D"
        # Sum as decimals so the result does not depend on aggregation order.
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, most, 0))",
            f"double(sum(cast(if({is_capped}, 0, weight) AS decimal(38, 20))))",
        ).first()
        if (
            not uncapped_weight
            or (next_estimate := (share * total_words - capped_words) / uncapped_weight)
            <= estimate
        ):
            return estimate
        estimate = next_estimate


def _with_prefix_sum(sources: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` in source order, computed per range partition."""
    partition_sums = sources.groupBy("shelf").agg(F.sum(value).alias(name))
    partition_sums = partition_sums.withColumn(
        name, expr(f"sum({name}) OVER (ORDER BY shelf) - {name}")
    )
    running_sum = F.sum(value).over(
        Window.partitionBy("shelf").orderBy(asc_nulls_last("source"))
    )
    return sources.join(partition_sums, "shelf").withColumn(
        name, col(name) + running_sum - value
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a source and a ``block`` of that source to each ``slot`` of the schedule."""
    n_slots, n_sources = sources.selectExpr("nvl(sum(blocks), 0)", "count(*)").first()
    n_points = max(n_slots, 1)
    bucket_size = math.isqrt(n_slots) + 1
    # Match points to sources with a binned range join. Each cell covers about one source.
    cell_width = min(bucket_size, n_slots // max(n_sources, 1) + 1)
    point_expr = f"bigint(cast(id AS decimal(19, 0)) * {compute_golden_stride(n_points)} % {n_points})"
    slots = sources.sparkSession.range(n_slots).selectExpr(
        "id AS slot",
        f"id DIV {bucket_size} AS pile",
        f"{point_expr} AS point",
        f"{point_expr} DIV {cell_width} AS cell",
    )
    cells_expr = f"sequence(first_point DIV {cell_width}, (first_point + blocks - 1) DIV {cell_width})"
    source_ranges = sources.filter("blocks > 0").selectExpr(
        "source_key", "first_point", "blocks", f"explode({cells_expr}) AS cell"
    )
    assigned_slots = slots.join(source_ranges, "cell").filter(
        "point - first_point BETWEEN 0 AND blocks - 1"
    )
    ranked_slots = _with_offsets(
        assigned_slots.selectExpr("source_key", "pile", "slot", "1L AS size"), ["slot"]
    )
    return ranked_slots.selectExpr("source_key", "offset AS block", "slot")


def _plan_block_segments(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Compute the document segments that make up each ``block`` of each source."""
    doc_epochs = (
        lookup_join(
            doc_sizes.filter("size > 0"), sources.filter("quota > 0"), ["source_key"]
        )
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) DIV source_size))"))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "digest", "copy"))
        .withColumn("pile", expr("epoch * piles + pmod(draw, piles)"))
        .select(
            "source_key", "pile", "draw", "doc_id", "row_id", "epoch", "size", "quota"
        )
    )
    blocks_expr = (
        f"explode(sequence(offset DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    return (
        _with_offsets(doc_epochs, ["draw", "doc_id", "row_id"])
        .filter("offset < quota")
        .withColumn("end", expr("least(offset + size, quota)"))
        .withColumn("block", expr(blocks_expr))
        .withColumn("start", expr(f"greatest(offset, block * {block_words})"))
        .selectExpr(
            "source_key",
            "block",
            f"start % {block_words} AS position",
            "row_id",
            "epoch",
            "start - offset AS first_word",
            f"least(end, (block + 1) * {block_words}) - start AS n_words",
        )
    )


def _with_offsets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each source.

    Rows are ordered by bucket (``pile``), then by ``order_by``. A source has about as many buckets
    as a bucket has rows, so window partitions grow only with the square root of its row count.
    """
    bucket_keys = ["source_key", "pile"]
    offset_expr = "sum(size) OVER (PARTITION BY source_key ORDER BY pile) - size"
    buckets = df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.selectExpr(*bucket_keys, f"{offset_expr} AS offset")
    local_offset = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy(*order_by)
    ) - col("size")
    return df.join(buckets, bucket_keys).withColumn(
        "offset", col("offset") + local_offset
    )
