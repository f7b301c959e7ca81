"""Score document quality with a factorisation machine trained on labelled examples.

The features are hashed words, text structure statistics and optional metadata columns. The model
also learns feature interactions, so a high symbol ratio can be normal in one kind of text and
indicate low quality in another.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, broadcast, col, lit, xxhash64
from pyspark.sql.types import NumericType

from pricetide.llm.arrays import (
    lengths_to_offsets,
    flatten_text_bytes,
    to_list_array,
    get_parent_indices,
    runs,
)
from pricetide.llm.columns import PassthroughColumns, Results, annotate
from pricetide.llm.factorisation_machine import FactorisationMachine, SparseRows
from pricetide.llm.words import Words, split_words
from pricetide.workspace import BroadcastValue

MAX_EXAMPLES = 10_000
FEATURE_BITS = 16

# The structure statistics include the fraction of a text's bytes in each of these classes.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&<>=_~^@+/\\{}[]",
    b"|",
    b"\n",
    b" \t",
    bytes(range(128, 256)),
)
_NUM_BINS = 16
_NUM_STRUCTURE_FEATURES = 512


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1, in one pass without a shuffle.

        Returns one row per input row, and duplicates get equal scores. Null text is scored as empty
        text, and null metadata is treated as a distinct value. Texts are never truncated.
        """
        broadcast_model = BroadcastValue(docs.sparkSession, self.machine)
        passthrough = PassthroughColumns(docs, ["text", *self.metadata], ["score"])
        scored = annotate(
            _with_metadata_hashes(passthrough.rows, self.metadata),
            lambda batch: {
                "score": broadcast_model.value.probabilities(_extract_features(batch))
            },
            "score double",
            ["text", "metadata_hashes"],
        )
        return passthrough.restore(scored)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    rank: int = 4,
    epochs: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. This bounds both
    the broadcast labels and the features collected to the driver for training. Null and unmatched
    labels are ignored, and duplicate labels count once. With no examples, every score is 0.5. The
    model does not depend on row order.
    """
    metadata = tuple(name.lower() for name in metadata)
    sample_key = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna().distinct()
    sampled_labels = valid_labels.orderBy(sample_key, "label").limit(max_examples)
    texts = _with_metadata_hashes(docs, metadata).select(
        "doc_id", "text", "metadata_hashes"
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "draw", xxhash64(sample_key, "label", "text", "metadata_hashes")
    )

    def extract_feature_lists(batch: pa.RecordBatch) -> Results:
        features, values, offsets = _extract_features(batch)
        return {
            "features": to_list_array(features, offsets),
            "values": to_list_array(values, offsets),
        }

    feature_schema = "features array<int>, values array<float>"
    examples = annotate(
        examples, extract_feature_lists, feature_schema, ["text", "metadata_hashes"]
    )
    examples = examples.select("draw", "label", "features", "values")
    train_table = examples.orderBy("draw").limit(max_examples).toArrow()
    feature_matrix = SparseRows(
        pc.list_flatten(train_table["features"]).to_numpy(),
        pc.list_flatten(train_table["values"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(train_table["features"]).to_numpy()),
    )
    n_features = _NUM_STRUCTURE_FEATURES + (1 << FEATURE_BITS)
    targets = train_table["label"].to_numpy()
    model = FactorisationMachine.fit(
        feature_matrix, targets, n_features, rank, epochs, seed
    )
    return QualityModel(model, metadata)


def _with_metadata_hashes(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Hash each metadata value with its column name, binning numeric values by power of two."""
    hashes = []
    for field in docs.select(*metadata).schema:
        value = col(field.name)
        if isinstance(field.dataType, NumericType):
            value = F.round(asinh(value) / np.log(2))
        hashes.append(xxhash64(lit(field.name), value))
    return docs.withColumn("metadata_hashes", array(*hashes).cast("array<bigint>"))


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse features. Word weights are sqrt(term frequency), so they have unit L2 norm."""
    words = split_words(batch["text"])
    row_indices = np.arange(len(batch))
    doc_term_keys = np.sort(
        get_parent_indices(words.bounds) << 32 | _to_feature_indices(words.hashes())
    )
    run_starts, counts = runs(doc_term_keys)
    doc_indices, word_features = np.divmod(doc_term_keys[run_starts], 1 << 32)
    term_frequencies = counts / words.counts()[doc_indices]

    statistics = _compute_structure_stats(
        batch["text"], words, doc_indices, term_frequencies
    )
    # Encode each statistic as a continuous feature plus a one-hot feature for its bin.
    base_indices = np.arange(statistics.shape[1]) * (1 + _NUM_BINS)
    bins = (
        base_indices + 1 + np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(int)
    )
    metadata = _to_feature_indices(
        batch["metadata_hashes"].flatten().to_numpy().view(np.uint64)
    )
    one_hot_features = np.hstack([bins, metadata.reshape(len(row_indices), -1)])
    dense_features = np.hstack(
        [np.broadcast_to(base_indices, bins.shape), one_hot_features]
    )
    dense_values = np.hstack([statistics, np.ones(one_hot_features.shape)])

    feature_rows = np.append(row_indices.repeat(dense_features.shape[1]), doc_indices)
    order = np.argsort(feature_rows, kind="stable")
    return SparseRows(
        np.append(dense_features, word_features)[order].astype(np.int32),
        np.append(dense_values, np.sqrt(term_frequencies))[order].astype(np.float32),
        lengths_to_offsets(np.bincount(feature_rows)),
    )


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return _NUM_STRUCTURE_FEATURES + (hashes >> 64 - FEATURE_BITS).astype(np.int64)


def _compute_structure_stats(
    texts: pa.Array, words: Words, doc_indices: np.ndarray, term_frequencies: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics in [0, 1]. Square roots spread out the mostly small ratios."""
    text_bytes, offsets = flatten_text_bytes(texts)
    histograms = np.bincount(
        get_parent_indices(offsets) * 256 + text_bytes, minlength=256 * len(texts)
    )
    histograms = histograms.reshape(-1, 256) / np.maximum(np.diff(offsets), 1)[:, None]
    max_term_frequency = np.zeros(len(texts))
    np.maximum.at(max_term_frequency, doc_indices, term_frequencies)
    return np.column_stack(
        [
            *(
                np.sqrt(histograms[:, list(byte_class)].sum(axis=1))
                for byte_class in _BYTE_CLASSES
            ),
            np.sqrt(max_term_frequency),
            np.bincount(doc_indices, minlength=len(texts))
            / np.maximum(words.counts(), 1),
            np.minimum(np.log2(1 + words.counts()) / _NUM_BINS, 1),
        ]
    )
