"""Tests for passage-level and byte-level deduplication against brute-force window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.blocks import Blocks
from pricetide.llm.repeated_bytes import remove_repeated_bytes
from pricetide.llm.repeated_passages import remove_repeated_passages
from pricetide.llm.suffix_array import build_suffix_array
from pricetide.llm.tallies import CountMinSketch, ExactCounter
from pricetide.llm.words import split_words
from tests.llm.corpora import (
    collect_sorted_by_id,
    compute_repeat_masks,
    documents,
    generate_overlapping_texts,
    generate_text,
    mask_to_spans,
    words_of,
)
from tests.support import create_df, collect_rows


@pytest.mark.parametrize("width", [1, 6, 35])
def test_passage_dedup_matches_brute_force(tiny_blocks, width):
    texts = generate_overlapping_texts(width)
    words = [tuple(words_of(text)) for text in texts]
    result = collect_sorted_by_id(
        remove_repeated_passages(documents(tiny_blocks, texts), width)
    )
    for row, doc_words, mask in zip(
        result, words, compute_repeat_masks(words, width), strict=True
    ):
        assert (row["n_words"], row["n_removed"]) == (len(doc_words), sum(mask))
        assert row["removed_spans"] == mask_to_spans(mask)
        assert words_of(row["kept_text"]) == [
            w for w, masked in zip(doc_words, mask) if not masked
        ]


def test_passage_dedup_preserves_layout(spark):
    texts = ["Title\n\na b c\nEnd.\n", "  a  b\tc", None]
    result = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts), 3))
    assert [row["kept_text"] for row in result] == ["Title\n\nEnd.\n", "  ", ""]


@pytest.mark.parametrize(
    ("width", "batch_bytes"), [(200, 10**6), (200, 900), (21, 60), (8, 99)]
)
def test_byte_dedup_matches_brute_force_across_batch_sizes(
    tiny_blocks, width, batch_bytes
):
    long_text = generate_text(random.Random(1), 20_000)
    texts = [*generate_overlapping_texts(width), long_text, long_text[56_000:70_000]]
    data = [(text or "").encode() for text in texts]
    tiny_blocks.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    result = collect_sorted_by_id(
        remove_repeated_bytes(documents(tiny_blocks, texts), width, batch_bytes)
    )
    for row, doc_bytes, mask in zip(
        result, data, compute_repeat_masks(data, width), strict=True
    ):
        assert (row["n_bytes"], row["n_removed"]) == (len(doc_bytes), sum(mask))
        assert row["removed_spans"] == mask_to_spans(mask)
        assert row["kept_bytes"] == bytes(
            b for b, masked in zip(doc_bytes, mask) if not masked
        )


def test_windows_do_not_cross_document_boundaries(spark):
    texts = ["a b c d", "e f g h", "c d e f", "c de f g"]
    for result in (
        remove_repeated_passages(documents(spark, texts), 4),
        remove_repeated_bytes(documents(spark, texts), 8),
    ):
        assert [row["n_removed"] for row in collect_sorted_by_id(result)] == [
            0,
            0,
            0,
            0,
        ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark, remove):
    duplicate_text = "a b c d e f g h"
    unique_text = "s t u v w x y z"
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, duplicate_text),
        (None, unique_text.upper()),
    ]
    result = remove(create_df(spark, "doc_id bigint, text string", rows), 8)
    actual = result.selectExpr("doc_id", "text", "n_removed > 0")
    assert Counter(collect_rows(actual)) == Counter(
        (*row, row[1] == duplicate_text) for row in rows
    )


_BYTE_CHUNK_STRATEGY = st.binary(max_size=9) | st.text("ab").map(str.encode)


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(st.lists(st.tuples(_BYTE_CHUNK_STRATEGY, st.integers(1, 30))))
def test_suffix_array_sorts_all_suffixes(chunks):
    data = b"".join(chunk * n_repeats for chunk, n_repeats in chunks)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize("backlog_rows", [3, 1_000_000])
@pytest.mark.parametrize("kind", [CountMinSketch, ExactCounter])
def test_counters_never_undercount(tiny_blocks, kind, backlog_rows):
    rng = random.Random(2)
    texts = [generate_text(rng, 100, vocabulary=3000) for _ in range(40)] + [
        "hot " * 400
    ] * 30
    blocks = Blocks.write(documents(tiny_blocks, texts))
    counter = kind(blocks, ceiling=3, blocks_per_shard=9, backlog_rows=backlog_rows)

    def compute_keys(block):
        words = split_words(block.rows["text"])
        # Force collisions in the first half of each key so ExactCounter must compare the second half.
        first_half = (
            words.hashes() >> 56 << 56 if kind is ExactCounter else words.hashes()
        )
        return np.column_stack([first_half, words.hashes(1)])

    def look_up_counts(block):
        words = split_words(block.rows["text"])
        totals = counter.look_up(compute_keys(block), block.notes)
        return {"word": words.vocabulary.take(words.codes), "total": totals}

    totals = collect_rows(
        blocks.map(
            look_up_counts,
            "word string, total int",
            counter.count(blocks, compute_keys),
        )
    )
    true_counts = Counter(word for text in texts for word in text.split())
    overcounts = np.array([total - min(true_counts[word], 3) for word, total in totals])
    assert len(overcounts) == true_counts.total() and overcounts.min() == 0
    assert np.mean(overcounts > 0) <= (0.01 if kind is CountMinSketch else 0)
