"""Queries that run the corpus operators on a data directory with their production settings.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Where an operator returns full texts, its query reports their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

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

SOURCE_WEIGHTS = (5, 2, 1)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and summarise each document's remaining text."""
    normalised_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarise each document's remaining bytes."""
    return remove_repeated_bytes(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard_groups(_read_document_texts(spark, data_dir)).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: the words covered and items matched."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    return find_contamination(
        _read_document_texts(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and token metrics and flag whether they indicate usable prose."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return apply_fertility_rules(docs, language_column="lang").drop("text", "lang")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs = read_dataset(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars"
    )
    is_held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    labels = read_dataset(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out), metadata=["n_chars"])
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored candidate credentials and the number classified as secrets."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text", "source")
    scanned = fit_secret_scanner(generate_starter_findings(spark)).scan(
        docs, path_column="source"
    )
    return scanned.selectExpr(
        "doc_id",
        "size(findings) AS n_candidates",
        "n_secrets",
        "findings",
        "sha2(redacted_text, 256) AS redacted_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 5, 2, 1."""
    docs = read_dataset(spark, data_dir, "documents")
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS)).documents()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = read_dataset(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_visible_text(pages).drop("html")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP-packaged WARC archives and read back each page's record."""
    archive_dir = working_folder(spark, "archives")
    write_packages(read_dataset(spark, data_dir, "pages"), archive_dir)
    return read_records(
        list_record_ranges(list_packages(spark, archive_dir))
    ).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
