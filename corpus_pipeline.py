"""Five-stage pipeline that turns raw documents into a scheduled training mix.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but
the last preserve the input columns. The first stage drops null and empty texts, the second removes
duplicate rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pricetide.llm.columns import PassthroughColumns
from pricetide.llm.decontamination import find_contamination
from pricetide.llm.fertility import apply_fertility_rules
from pricetide.llm.jaccard_join import jaccard_groups
from pricetide.llm.mixing import round_robin_weights, mix_sources
from pricetide.llm.queries import SOURCE_WEIGHTS, read_dataset
from pricetide.llm.secret_scan import fit_secret_scanner
from pricetide.llm.starter_findings import generate_starter_findings
from pricetide.workspace import ScratchSpace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by tokenizer fertility, also dropping null, empty and very short texts."""
    passthrough = PassthroughColumns(docs, ["text", "lang"])
    return passthrough.restore(
        apply_fertility_rules(passthrough.rows, language_column="lang").filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, and all texts with no words."""
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    return passthrough.restore(jaccard_groups(passthrough.rows).filter("is_leader"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark passage. Null and empty texts are kept."""
    passthrough = PassthroughColumns(docs, ["text"])
    flagged = find_contamination(
        passthrough.rows, read_dataset(spark, sf_dir, "benchmark")
    )
    return passthrough.restore(flagged.filter("n_hit = 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Documents without secrets are unchanged."""
    passthrough = PassthroughColumns(docs, ["text", "source", "n_chars"])
    scanned = fit_secret_scanner(generate_starter_findings(spark)).scan(
        passthrough.rows, path_column="source"
    )
    n_chars = expr("if(n_secrets > 0, length(redacted_text), n_chars)")
    return passthrough.restore(
        scanned.withColumns({"text": col("redacted_text"), "n_chars": n_chars})
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training segments keyed by ``slot`` and ``position``, skipping texts with no words."""
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS)).texts()


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = read_dataset(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for name, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
        scratch.release(keep_newest=1)
    return docs
