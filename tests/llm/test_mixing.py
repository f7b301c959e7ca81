"""Tests that source mixing meets its targets, fills blocks and interleaves sources evenly."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from pricetide.llm.mixing import (
    round_robin_weights,
    compute_golden_stride,
    mix_sources,
    weights_by_source,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import assert_rows_equal, create_df, collect_rows

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def generate_skewed_sources() -> list[tuple]:
    rng = random.Random(6)
    sources = ["web"] * 150 + ["Books"] * 30 + ["é", "", "code"] * 8 + [None] * 20
    texts = [
        *(generate_text(rng, rng.randrange(1, 90)) for _ in sources[7:]),
        *EDGE_CASE_TEXTS,
    ]
    return list(
        zip(
            range(len(sources)),
            sources,
            [generate_text(rng, 3000), *texts],
            strict=True,
        )
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 150, "é": 400, None: 1440}
    docs = create_df(
        spark, DOCS_SCHEMA, [(1, source, "w " * size) for source, size in sizes.items()]
    )
    weights = weights_by_source({"B": 5, "a": 2, "é": 1, None: 5})
    # "B" is capped immediately, "a" only after receiving B's excess. That leaves 1,520 words.
    expected = [
        ("B", 30, 30),
        ("a", 450, 450),
        ("é", 1520 / 6, 253),
        (None, 7600 / 6, 1267),
    ]
    for weight in (weights, round_robin_weights(5, 2, 1)):
        result = (
            mix_sources(docs, weight).documents().select("source", "target", "taken")
        )
        assert_rows_equal(result, expected)


def test_targets_match_sequential_redistribution_across_partitions(spread_out):
    rng = random.Random(3)
    names = [*sorted(f"{rng.choice('aBé😀')}{i}" for i in range(400)), None]
    sizes = {name: int(rng.paretovariate(0.9)) - 1 for name in names}
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        name = min(weights, key=lambda name: sizes[name] / weights[name])
        targets[name] = min(3.0 * sizes[name], words_per_weight * weights.pop(name))

    docs = create_df(
        spread_out,
        DOCS_SCHEMA,
        [(1, name, "w " * size) for name, size in sizes.items()],
    )
    mix = mix_sources(docs, round_robin_weights(5, 2, 1), block_words=16)
    assert_rows_equal(mix.documents().select("source", "target"), targets.items())
    slots = sorted(
        slot for (slot,) in collect_rows(mix.schedule().select("slot").distinct())
    )
    assert slots == list(range(len(slots)))


def test_oversized_mix_caps_every_source_at_max_epochs(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "a", "x y"), (2, "b", "z")])
    result = mix_sources(docs, round_robin_weights(0.1, 0.7), share=50).documents()
    assert_rows_equal(
        result.select("source", "target", "taken"), [("a", 6.0, 6), ("b", 3.0, 3)]
    )


def test_blocks_are_full_evenly_interleaved_and_match_source_text(spread_out):
    rows = generate_skewed_sources()
    mix = mix_sources(
        create_df(spread_out, DOCS_SCHEMA, rows),
        round_robin_weights(5, 2, 1),
        block_words=32,
    )
    segments = mix.texts().orderBy("slot", "position").toArrow().to_pylist()
    words_per_slot = Counter()
    source_by_slot = {}
    words_per_doc = Counter()
    epoch_by_source = Counter()
    for segment in segments:
        words = words_of(rows[segment["doc_id"]][2])
        assert (
            words_of(segment["text"])
            == words[segment["first_word"] :][: segment["n_words"]]
        )
        assert segment["position"] == words_per_slot[segment["slot"]]
        assert (
            segment["epoch"] * len(words) + segment["first_word"]
            == words_per_doc[segment["doc_id"]]
        )
        assert segment["source"] == source_by_slot.setdefault(
            segment["slot"], segment["source"]
        )
        assert segment["epoch"] >= epoch_by_source[segment["source"]]
        epoch_by_source[segment["source"]] = segment["epoch"]
        words_per_slot[segment["slot"]] += segment["n_words"]
        words_per_doc[segment["doc_id"]] += segment["n_words"]

    assert list(source_by_slot) == list(range(len(source_by_slot)))
    for source, count in Counter(source_by_slot.values()).items():
        slots = [
            slot
            for slot, slot_source in source_by_slot.items()
            if slot_source == source
        ]
        assert all(words_per_slot[slot] == 32 for slot in slots[:-1])
        assert all(
            abs(rank - slot * count / len(source_by_slot)) < 3
            for rank, slot in enumerate(slots)
        )
    report = mix.documents().toArrow().to_pylist()
    assert all(
        row["taken"] == words_per_doc[row["doc_id"]] <= 3 * row["size"]
        for row in report
    )
    for source, target in {(row["source"], row["target"]) for row in report}:
        assert (
            abs(sum(row["taken"] for row in report if row["source"] == source) - target)
            <= 0.5
        )


def test_schedule_depends_on_seed_but_not_row_order(spark):
    def collect_schedule(rows, n_partitions, seed):
        docs = create_df(spark, DOCS_SCHEMA, rows).repartition(n_partitions)
        return sorted(
            collect_rows(
                mix_sources(docs, round_robin_weights(2, 1), seed=seed).schedule()
            )
        )

    rows = generate_skewed_sources()
    assert (
        collect_schedule(rows[::-1], 5, seed=0)
        == collect_schedule(rows, 1, seed=0)
        != collect_schedule(rows, 1, seed=1)
    )


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [(1, "a", "x y")] * 2 + [
        (None, "a", "z"),
        (2, "b", "p q r s t"),
        (3, "c", None),
    ]
    result = mix_sources(
        create_df(spark, DOCS_SCHEMA, rows), weights_by_source({"a": 1, "c": 1})
    ).documents()
    expected = [(1, 10.0, 4), (1, 10.0, 4), (None, 10.0, 2), (2, 0.0, 0), (3, 0.0, 0)]
    assert_rows_equal(result.select("doc_id", "target", "taken"), expected)


def test_each_duplicate_text_or_row_is_emitted_once(spread_out):
    rows = (
        [(1, "a", "x y")] * 3
        + [(2, "a", "x y"), (1, "a", "z")]
        + [(None, None, "x y")] * 2
    )
    mix = mix_sources(create_df(spread_out, DOCS_SCHEMA, rows), col("source_size"))
    assert_rows_equal(mix.texts().select("doc_id", "source", "text"), rows)


@pytest.mark.parametrize("slots", [1, 2, 3, 10, 210, 1024, 30_030])
def test_golden_stride_visits_every_slot(slots):
    stride = compute_golden_stride(slots)
    assert {slot * stride % slots for slot in range(slots)} == set(range(slots))
