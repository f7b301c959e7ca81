"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from pricetide.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    mask_to_spans,
)
from tests.support import assert_rows_equal, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text: str | None, items: list[tuple], width: int) -> dict:
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = split_normalized_words(item_text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + width], set()).add(
                item_id
            )
    words = split_normalized_words(text)
    matched_ids = set()
    hit_mask = [False] * len(words)
    for length in range(1, width + 1):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in item_ids_by_ngram:
                hit_mask[start : start + length] = [True] * length
                matched_ids |= item_ids_by_ngram[words[start : start + length]]
    counts = {"n_words": len(words), "n_hit": sum(hit_mask)}
    return {
        **counts,
        "hit_spans": mask_to_spans(hit_mask),
        "item_ids": sorted(matched_ids - {None}),
    }


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(10, 4_000_000), (10, 900), (3, 4_000_000)]
)
def test_hits_match_brute_force(spark, width, shard_bytes):
    rng = random.Random(width)
    passages = [
        generate_text(rng, length)
        for length in (1, 2, 3, 4, 7, 9, 10, 11, 30, 30, 60, 200)
    ]
    items = [*enumerate([*passages, passages[8], "ha " * 12, *EDGE_CASE_TEXTS])]
    items += [(None, "no id"), (3, "x y")]
    texts = [
        *(
            f"{generate_text(rng, rng.randrange(9))}, {passage.upper()}!"
            for passage in passages
        ),
        *(
            f"{passage} {generate_text(rng, 3)}".replace(" ", "-_")
            for passage in passages
        ),
        *(
            " ".join(passages[-1].split()[start : start + 9])
            for start in range(0, 27, 9)
        ),
        f"{generate_text(rng, 30_000)} {passages[-1]}",
        *["ha " * 400, "No id", "X; y", *EDGE_CASE_TEXTS],
    ]
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    result = find_contamination(documents(spark, texts), benchmark, width, shard_bytes)
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        assert row == {
            "doc_id": row["doc_id"],
            "text": text,
            **brute_force_contamination(text, items, width),
        }


@pytest.mark.parametrize("items", [[], [(1, None), (2, "?!")]])
def test_benchmark_without_words_produces_no_hits(spark, items):
    result = find_contamination(
        documents(spark, ["a b c", None]), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_rows_equal(
        result.select("n_words", "n_hit", "item_ids"), [(3, 0, []), (0, 0, [])]
    )
