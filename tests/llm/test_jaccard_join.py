"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricetide.llm import jaccard_join
from pricetide.llm.arrays import lengths_to_offsets
from pricetide.llm.jaccard_join import jaccard_groups
from pricetide.llm.set_trie import SetTrie, build_bit_matrix
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_overlapping_texts,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple(word.encode().lower() for word in words_of(text))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
    }


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(texts: list, width: int, threshold: Fraction) -> list[dict]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    labels, n_links = list(range(len(shingle_sets))), Counter()
    for left, right in combinations(range(len(shingle_sets)), 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], threshold):
            n_links.update([left, right])
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return [
        {
            "doc_id": doc_id,
            "text": texts[doc_id],
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": label,
            "component_size": labels.count(label),
            "is_leader": label == doc_id,
            "n_links": n_links[doc_id],
        }
        for doc_id, label in enumerate(labels)
    ]


def generate_clustered_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    base_text = generate_text(rng, 90)
    prefix = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    return [
        *generate_overlapping_texts(seed),
        *(apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(70)),
        *(
            f"{prefix} {generate_text(rng, rng.randrange(7, 13), 10**6)}"
            for _ in range(25)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *["a b", "A  B", "a b c", "ONE", "É", "é", None, ""],
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "trie_sets", "count_links"),
    [
        (5, 0.75, 1000, True),
        (5, 0.75, 8, False),
        (2, 0.6, 16, True),
        (1, 1.0, 8, False),
    ],
)
def test_groups_match_brute_force(
    tiny_blocks, width, similarity, trie_sets, count_links
):
    texts = generate_clustered_texts(width + trie_sets)
    docs = documents(tiny_blocks, texts)
    result = jaccard_groups(docs, width, similarity, count_links, trie_sets)
    expected = brute_force_components(texts, width, Fraction(str(similarity)))
    assert collect_sorted_by_id(result) == [
        {name: row[name] for name in result.columns} for row in expected
    ]
    assert ("n_links" in result.columns) == count_links


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c", "a b c d", "p q r s t", "p q r s t u v"]
    result = collect_sorted_by_id(
        jaccard_groups(documents(spark, texts), shingle_words=1)
    )
    assert [row["component_id"] for row in result] == [0, 0, 2, 3]


def test_each_group_has_one_leader_with_duplicate_and_null_ids(spark):
    rows = [(7, "x y"), (7, "x y"), (None, "x y"), (7, "z"), (None, "v"), (None, "v")]
    result = jaccard_groups(create_df(spark, "doc_id bigint, text string", rows))
    leaders = result.filter("is_leader").select(
        "doc_id", "text", "component_id", "component_size"
    )
    assert_rows_equal(leaders, [(7, "x y", 7, 3), (7, "z", 7, 1), (None, "v", None, 2)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    base_text = generate_text(rng, 200, 10**6)
    original_search = jaccard_join._search
    tile_row_counts = []

    def search_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_search(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    near_duplicates = documents(
        spark, [apply_random_edits(rng, base_text, 2) for _ in range(1500)]
    )
    result = jaccard_groups(near_duplicates, trie_sets=20)
    assert collect_rows(result.select("component_id", "component_size").distinct()) == [
        (0, 1500)
    ]
    assert sum(tile_row_counts) < 15 * 1500


@pytest.mark.parametrize("seed", range(20))
def test_trie_finds_each_similar_pair_once(seed):
    rng = random.Random(seed)
    threshold = Fraction(3, 4)
    base_sets = [rng.sample(range(3000), rng.randrange(1, 900)) for _ in range(4)]
    sample_rates = [0.87, 1] * 20
    sets = [
        {x for x in rng.choice(base_sets) if rng.random() < rate} | {0}
        for rate in sample_rates
    ]
    elements = np.array([element for members in sets for element in sorted(members)])
    sizes = np.array([len(members) for members in sets])
    trie = SetTrie(
        build_bit_matrix(elements, lengths_to_offsets(sizes)), sizes, np.arange(25)
    )
    matched_pairs = [
        tuple(sorted([leaf, probe]))
        for leaf, probes in trie.matches(np.arange(len(sets)), threshold)
        for probe in probes
    ]
    candidate_pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if a < 25]
    assert sorted(matched_pairs) == [
        (a, b)
        for a, b in candidate_pairs
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
