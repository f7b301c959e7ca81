"""Tests that all transforms and pipeline stages handle empty input, nulls and column name conflicts."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pricetide.llm.decontamination import find_contamination
from pricetide.llm.fertility import apply_fertility_rules
from pricetide.llm.html_text import extract_visible_text
from pricetide.llm.jaccard_join import jaccard_groups
from pricetide.llm.mixing import round_robin_weights, mix_sources
from pricetide.llm.quality_classifier import fit_quality_model
from pricetide.llm.repeated_bytes import remove_repeated_bytes
from pricetide.llm.repeated_passages import remove_repeated_passages
from pricetide.llm.secret_scan import fit_secret_scanner
from pricetide.llm.starter_findings import generate_starter_findings
from pricetide.llm.warc_reader import list_packages, read_records, list_record_ranges
from pricetide.llm.warc_writer import write_packages
from pricetide.workspace import working_folder
from tests.support import assert_rows_equal, create_df, collect_rows

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "page_id bigint, url string, html string"
)
TEXT = (
    "The harbour town wakes slowly in winter. Fishermen mend their nets by the sea wall, while the "
    "baker carries warm loaves across the square and children hurry off to school."
)
EDGE_CASE_ROWS = [
    (1, TEXT, "en", "web", len(TEXT), 1, "http://a.example", "<p>a"),
    (1, TEXT, "en", "web", len(TEXT), 1, "http://a.example", "<p>a"),
    (None, " ".join(reversed(TEXT.split())), None, None, None, None, None, "<p>b"),
    (2, "", "", "", 0, 2, "", ""),
    (None,) * 8,
]
# Output and intermediate column names, including case variants, plus names that need quoting.
CONFLICTING_COLUMNS = """
    N_Words n_removed kept KEPT_TEXT score component_id is_leader n_hit item_ids findings n_secrets
    size taken block payload row_id shard label draw metadata_hashes _values _other_0 count a.b `q`
""".split()


def archived(pages):
    archive_dir = working_folder(pages.sparkSession, "archives")
    write_packages(pages, archive_dir)
    records = read_records(
        list_record_ranges(list_packages(pages.sparkSession, archive_dir))
    )
    return records.select("page_id", "payload", "record_type")


def scored(docs):
    return fit_quality_model(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label")
    ).score(docs)


def scanned(docs):
    return fit_secret_scanner(
        generate_starter_findings(docs.sparkSession, 2), trees=2
    ).scan(docs)


def mixed(docs):
    return mix_sources(docs, round_robin_weights(1)).documents()


ANNOTATING_TRANSFORMS = {
    "passages": lambda docs: remove_repeated_passages(docs, 5),
    "bytes": lambda docs: remove_repeated_bytes(docs, 50),
    "groups": jaccard_groups,
    "benchmark": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id item_id", "text")
    ),
    "fertility": lambda docs: apply_fertility_rules(docs, language_column="lang"),
    "quality": scored,
    "secrets": scanned,
    "html": extract_visible_text,
}
RESHAPING_TRANSFORMS = {"mix": mixed, "archives": archived}


def add_conflicting_columns(docs):
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", [*ANNOTATING_TRANSFORMS, *RESHAPING_TRANSFORMS])
def test_transforms_handle_edge_cases(spark, name):
    transform = (ANNOTATING_TRANSFORMS | RESHAPING_TRANSFORMS)[name]
    docs = create_df(spark, SCHEMA, EDGE_CASE_ROWS)
    baseline = transform(docs)
    with_conflicts = transform(add_conflicting_columns(docs)).toArrow()
    expected = collect_rows(baseline)
    assert len(expected) == len(EDGE_CASE_ROWS)
    assert sorted(
        map(str, collect_rows(with_conflicts.select(baseline.columns)))
    ) == sorted(map(str, expected))
    passthrough_columns = [
        c
        for c in CONFLICTING_COLUMNS
        if c.lower() not in baseline.columns and name in ANNOTATING_TRANSFORMS
    ]
    assert sorted(with_conflicts.column_names) == sorted(
        baseline.columns + passthrough_columns
    )
    assert all(
        set(with_conflicts[column].to_pylist()) == {"extra"}
        for column in passthrough_columns
    )

    empty_result = transform(create_df(spark, SCHEMA, []))
    assert empty_result.dtypes == baseline.dtypes and empty_result.count() == 0


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (corpus_pipeline.drop_low_quality, 3),
        (corpus_pipeline.drop_near_duplicates, 4),
        (corpus_pipeline.drop_contaminated, 5),
        (corpus_pipeline.redact_secrets, 5),
        (corpus_pipeline.mix_to_weights, 3),
    ],
)
def test_stages_handle_edge_cases(spark, sample_dir, stage, n_rows):
    docs = add_conflicting_columns(create_df(spark, SCHEMA, EDGE_CASE_ROWS))
    result = stage(spark, docs, sample_dir)
    rows = collect_rows(result)
    assert len(rows) == n_rows
    if stage is not corpus_pipeline.mix_to_weights:
        assert result.dtypes == docs.dtypes
        assert set(rows) <= set(collect_rows(docs))
    assert_rows_equal(stage(spark, docs.limit(0), sample_dir), [])
