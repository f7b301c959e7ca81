"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Matching is done at the word level. A shift table maps the block of words at the end of a window to
the distance the window can advance without missing a match. When the shift is zero, the block's
hash selects a bucket of candidate patterns, which are verified word by word. The search is
vectorized: many windows scan a batch of texts at once, each over its own stripe. See Wu and
Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from pricetide.llm.arrays import (
    SPANS_TYPE,
    Spans,
    lengths_to_offsets,
    to_list_array,
    get_parent_indices,
    concat_ranges,
    mix_hashes,
)
from pricetide.llm.columns import Results, annotate
from pricetide.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from pricetide.workspace import ScratchSpace, BroadcastValue

WINDOW_WORDS = 10
# The search tables are about ten times the size of the benchmark text they index.
SHARD_BYTES = 16_000_000

_BLOCK_WORDS = 2
_STRIPE_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag every word in ``text`` that is part of a match with a benchmark n-gram.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each n-gram of ``window_words`` words is a
    pattern, and a shorter item forms a single pattern. Text is split on non-alphanumeric ASCII
    characters, and ASCII letters are lowercased. Documents are never shuffled. The benchmark is
    broadcast in shards of about ``shard_bytes`` of text, with one pass per shard. The following
    columns are added, replacing any of the same name:

    - ``n_words``, ``n_hit``: the total and flagged word counts;
    - ``hit_spans``: the flagged spans, as zero-based, end-exclusive word offsets;
    - ``item_ids``: the distinct IDs of the matching benchmark items, in ascending order.

    Returns one row per input row, and duplicates get identical results. Null and empty texts have
    no words, in both documents and benchmark. An item with a null ID flags words but is omitted
    from ``item_ids``. Texts are never truncated. An empty benchmark flags nothing, and empty
    ``docs`` produce an empty result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    items_df = benchmark.select("item_id", "text").filter("text <> ''").distinct()
    total_bytes = items_df.select(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    ids_type = f"array<{items_df.schema['item_id'].dataType.simpleString()}>"
    result_ddl = (
        f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids {ids_type}"
    )

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        broadcast_index = BroadcastValue(
            spark, _BenchmarkIndex(shard_df.toArrow(), window_words)
        )
        input_cols = ["text", "hit_spans", "item_ids"]
        return annotate(
            df,
            lambda chunk: broadcast_index.value.add_hits(chunk),
            result_ddl,
            input_cols,
        )

    empty_hits = {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast(ids_type),
    }
    flagged_df = search_shard(docs.withColumns(empty_hits), 0)
    scratch = ScratchSpace(spark)
    for shard in range(1, n_shards):
        flagged_df = search_shard(
            scratch.materialize(flagged_df, "benchmark-hits"), shard
        )
        scratch.release(keep_newest=1)
    distinct_ids = array_compact(array_distinct("item_ids"))
    return flagged_df.withColumn("item_ids", array_sort(distinct_ids))


def _split(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, fold_case=True)


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, length):
        combined = mix_hashes(combined, offset) + hashes[starts + offset]
    return combined


class _Candidates(NamedTuple):
    starts: np.ndarray
    patterns: np.ndarray


class _ShiftTable:
    """Wu-Manber tables built from the first ``span`` words of each given pattern."""

    def __init__(
        self, hashes: np.ndarray, starts: np.ndarray, patterns: np.ndarray, span: int
    ):
        self._span = span
        self._block = min(span, _BLOCK_WORDS)
        self._bits = min(len(patterns).bit_length() + 4, 32)
        max_shift = span - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix_slots(hashes, starts - shift)] = shift
        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = patterns[order].astype(np.int32)

    def _suffix_slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the shift table slot for the last block of each window."""
        block_hashes = _hash_runs(
            hashes, starts + self._span - self._block, self._block
        )
        return block_hashes >> 64 - self._bits

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return composite keys of the bucket and a window hash for lookups within the bucket."""
        window_hashes = _hash_runs(hashes, starts, self._span) >> 32
        return self._suffix_slots(hashes, starts) << 32 | window_hashes

    def candidates(self, hashes: np.ndarray) -> _Candidates:
        """Return candidate (start position, pattern) pairs, with no false negatives."""
        n_windows = max(len(hashes) - self._span + 1, 0)
        cursors = np.arange(0, n_windows, _STRIPE_WORDS)
        limits = np.minimum(cursors + _STRIPE_WORDS, n_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix_slots(hashes, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        starts = np.concatenate(candidate_starts)
        keys = self._bucket_keys(hashes, starts)
        offsets = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - offsets
        return _Candidates(
            starts.repeat(counts), self._patterns[concat_ranges(offsets, counts)]
        )


class _BenchmarkIndex:
    """Search index of distinct benchmark n-grams and the items that contain each one."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _split(items["text"])
        ngram_lengths = np.minimum(words.counts(), window_words)
        ngram_counts = (words.counts() - ngram_lengths + 1) * (ngram_lengths > 0)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        lengths = ngram_lengths.repeat(ngram_counts)
        ngram_codes = np.full((len(starts), window_words), -1, np.int32)
        for offset in range(window_words):
            ngram_codes[offset < lengths, offset] = words.codes[
                starts[offset < lengths] + offset
            ]
        ngrams = ngram_codes.view(f"V{window_words * ngram_codes.itemsize}").ravel()
        _, first_indices, patterns = np.unique(
            ngrams, return_index=True, return_inverse=True
        )
        # N-grams overlap, so store each pattern as an offset into the items' words, not as a copy.
        self._vocabulary = words.vocabulary
        self._codes = words.codes.astype(np.int32)
        self._starts = starts[first_indices].astype(np.int32)
        self._lengths = lengths[first_indices].astype(np.int32)
        self._item_ids = items["item_id"].combine_chunks()
        self._holders = get_parent_indices(words.bounds, starts)[
            np.argsort(patterns)
        ].astype(np.int32)
        self._holder_bounds = lengths_to_offsets(np.bincount(patterns))

        # The shortest pattern caps every shift, so build one table per group of similar lengths.
        hashes = words.hashes()
        magnitudes = np.log2(self._lengths).astype(int)
        length_groups = (
            np.flatnonzero(magnitudes == magnitude)
            for magnitude in np.unique(magnitudes)
        )
        self._tables = [
            _ShiftTable(
                hashes, self._starts[group], group, int(self._lengths[group].min())
            )
            for group in length_groups
        ]

    def add_hits(self, chunk: pa.RecordBatch) -> Results:
        """Search a chunk of documents and merge the matches with its existing hits."""
        words = _split(chunk["text"])
        starts, patterns = self._occurrences(words)
        prior_spans = chunk["hit_spans"].flatten()
        doc_offsets = words.bounds[_get_list_parent_indices(chunk["hit_spans"])]
        hits = Spans.covering(
            np.append(starts, doc_offsets + prior_spans.field("start").to_numpy()),
            np.append(
                starts + self._lengths[patterns],
                doc_offsets + prior_spans.field("end").to_numpy(),
            ),
            words.bounds,
        )
        doc_indices, item_indices = self._items_found(
            get_parent_indices(words.bounds, starts), patterns
        )
        doc_indices = np.append(
            doc_indices, _get_list_parent_indices(chunk["item_ids"])
        )
        ids = pa.concat_arrays(
            [self._item_ids.take(item_indices), chunk["item_ids"].flatten()]
        )
        id_offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(chunk)))
        return {
            "n_words": words.counts(),
            "n_hit": hits.sizes(),
            "hit_spans": hits.to_arrow(),
            "item_ids": to_list_array(ids.take(np.argsort(doc_indices)), id_offsets),
        }

    def _occurrences(self, words: Words) -> _Candidates:
        hashes = words.hashes()
        empty = np.zeros(0, np.int64)
        candidates = [
            _Candidates(empty, empty),
            *(t.candidates(hashes) for t in self._tables),
        ]
        starts, patterns = map(np.concatenate, zip(*candidates))
        lengths = self._lengths[patterns]
        is_match = (
            starts + lengths
            <= words.bounds[get_parent_indices(words.bounds, starts) + 1]
        )
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero(is_match & (offset < lengths))
            actual = words.vocabulary.take(words.codes[starts[active] + offset])
            expected = self._vocabulary.take(
                self._codes[self._starts[patterns[active]] + offset]
            )
            is_match[active] = pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        return _Candidates(starts[is_match], patterns[is_match])

    def _items_found(
        self, doc_indices: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (document, item) index pairs that share a matched pattern."""
        doc_indices, patterns = np.divmod(
            np.unique(doc_indices << 32 | patterns), 1 << 32
        )
        offsets = self._holder_bounds[patterns]
        counts = self._holder_bounds[patterns + 1] - offsets
        item_indices = self._holders[concat_ranges(offsets, counts)]
        return np.divmod(
            np.unique(doc_indices.repeat(counts) << 32 | item_indices), 1 << 32
        )


def _get_list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return get_parent_indices(lengths_to_offsets(lists.value_lengths().to_numpy()))
