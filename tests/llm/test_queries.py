"""Integration tests for the corpus queries and pipeline on the sample datasets."""

import base64
import hashlib
import os
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricetide.llm import queries, sql
from pricetide.llm.__main__ import main
from pricetide.workspace import materialize
from tests.llm.corpora import (
    collect_sorted_by_id,
    compute_repeat_masks,
    mask_to_spans,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows, run_sql

INJECTED_TOKEN_PATTERN = re.compile(r'token\W+"[0-9a-f]{40}"', re.IGNORECASE)


def read_column_by_id(data_dir: str, dataset: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{dataset}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.PASSAGE_DEDUPLICATION),
        (queries.near_duplicate_groups, sql.SIMILARITY_COMPONENTS),
        (queries.benchmark_overlap, sql.BENCHMARK_HITS),
    ],
    ids=lambda value: getattr(value, "__name__", "statement"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir):
    texts = {
        k: text.encode()
        for k, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    expected = []
    for (doc_id, data), mask in zip(
        texts.items(), compute_repeat_masks([*texts.values()], 200)
    ):
        deduplicated_hash = hashlib.sha256(
            bytes(byte for byte, masked in zip(data, mask) if not masked)
        )
        expected.append(
            (
                doc_id,
                len(data),
                sum(mask),
                len(mask_to_spans(mask)),
                deduplicated_hash.hexdigest(),
            )
        )
    assert_rows_equal(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    scores = collect_sorted_by_id(queries.quality_scores(spark, sample_dir))
    held_out = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scores
    )
    confusion_matrix = Counter(
        (labels[k], held_out[k]) for k in held_out.keys() & labels.keys()
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )

    flipped_labels = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": [*labels], "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path))) == scores


def test_fertility_rules_agree_with_quality_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = collect_sorted_by_id(
        queries.fertility_verdicts(spark, sample_dir).filter("NOT base_failed")
    )
    confusion_matrix = Counter((labels.get(row["doc_id"]), row["kept"]) for row in rows)
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


def test_secret_scan_finds_exactly_the_injected_tokens(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = [
        (doc_id, len(INJECTED_TOKEN_PATTERN.findall(text)))
        for doc_id, text in texts.items()
    ]
    assert any(count for _, count in expected)
    assert_rows_equal(
        queries.secret_findings(spark, sample_dir).select("doc_id", "n_secrets"),
        expected,
    )


def test_archived_pages_round_trip(spark, sample_dir):
    pages = {
        k: html.encode()
        for k, html in read_column_by_id(sample_dir, "pages", "html").items()
    }
    expected = [
        (
            page_id,
            len(data),
            base64.b32encode(hashlib.sha1(data).digest()).decode(),
            True,
        )
        for page_id, data in pages.items()
    ]
    records = queries.archived_pages(spark, sample_dir)
    assert_rows_equal(records.drop("record_type", "refers_to"), expected)


def test_cli_writes_page_texts(spark, sample_dir, tmp_path):
    main(["page_texts", "--data", sample_dir, "--output", str(tmp_path / "texts")])
    pages = read_column_by_id(sample_dir, "pages", "html")
    for row in pq.read_table(tmp_path / "texts").to_pylist():
        paragraphs = re.findall(r"<p>([^<&]+)</p>", pages.pop(row["page_id"]))
        assert {" ".join(words_of(text)) for text in paragraphs} <= set(
            row["text"].split("\n\n")
        )
        assert row["text"].startswith("- ") and "track(" not in row["text"]
    assert not pages


def test_queries_run_without_library_installed_on_executors(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from pricetide.llm.__main__ import QUERIES
from pricetide.session import build_session
settings = {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.sql.shuffle.partitions": "2"}}
spark = build_session("local[2]", settings)
for name in QUERIES.keys() - {{"secret_findings", "source_mix"}}:
    assert len(QUERIES[name](spark, {str(Path(sample_dir).with_name("sf0.001"))!r}).toArrow())
"""
    env = {**os.environ, "PYTHONPATH": ""}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    def query_doc_ids(texts: dict, statement: str, condition: str) -> set:
        table = pa.table({"doc_id": [*texts], "text": [*texts.values()]})
        pq.write_table(table, tmp_path / "documents.parquet")
        result = run_sql(
            f"SELECT doc_id FROM ({statement}) WHERE {condition}", str(tmp_path)
        )
        return set(result["doc_id"].to_pylist())

    (tmp_path / "benchmark.parquet").symlink_to(f"{sample_dir}/benchmark.parquet")
    docs = queries.read_dataset(spark, sample_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        stage_outputs.append(dict(collect_rows(docs.select("doc_id", "text"))))
    filtered, deduplicated, decontaminated, redacted = stage_outputs

    fertility_results = queries.fertility_verdicts(spark, sample_dir)
    assert_rows_equal(fertility_results.filter("kept").select("doc_id"), zip(filtered))
    assert (
        filtered.keys() > deduplicated.keys() > decontaminated.keys() == redacted.keys()
    )
    assert deduplicated.keys() == query_doc_ids(
        filtered, sql.SIMILARITY_COMPONENTS, "is_leader"
    )
    assert decontaminated.keys() == query_doc_ids(
        deduplicated, sql.BENCHMARK_HITS, "NOT contaminated"
    )
    for doc_id, text in decontaminated.items():
        assert (redacted[doc_id] != text) == bool(INJECTED_TOKEN_PATTERN.search(text))
    assert docs.filter("n_chars <> length(text)").isEmpty()

    segments = corpus_pipeline.run(spark, sample_dir).toArrow().to_pylist()
    assert all(segment["text"] in redacted[segment["doc_id"]] for segment in segments)
    total_words = sum(len(words_of(text)) for text in redacted.values())
    assert sum(segment["n_words"] for segment in segments) == pytest.approx(
        total_words, abs=10
    )
