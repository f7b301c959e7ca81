"""Text quality filters based on the fertility of a public tokeniser.

Prose produces few, varied tokens. Encoded data and all-caps text need many tokens per character,
broken encodings need byte fallback tokens, and spam repeats the same tokens. Normal values depend
on how well the vocabulary covers a script, so thresholds are set per script or language.
"""

from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from pricetide.llm.arrays import (
    Spans,
    lengths_to_offsets,
    mark_group_starts,
    flatten_text_bytes,
    get_parent_indices,
    concat_ranges,
    runs,
    mix_hashes,
    hash_windows,
    get_window_starts,
)
from pricetide.llm.columns import Results, annotate
from pricetide.llm.vocabularies import Vocabulary, load_vocabulary
from pricetide.llm.words import WHITE_SPACE, Words, split_words
from pricetide.workspace import BroadcastValue

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MAX_BANDS = 200


class Band(NamedTuple):
    """Metric thresholds that a text must meet to be kept.

    ``min_variety`` is the minimum normalized token entropy: the entropy divided by its value if
    all tokens were distinct. The token count is capped at 256 for this, since the entropy of
    prose plateaus.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_variety: float = 0.7
    max_symbols_per_token: float = 0.15


# Thresholds for the default vocabulary, keyed by script name or language code.
DEFAULT_BANDS = {
    "Latin": Band(1.5, 6.5, 0.1),
    "Cyrillic": Band(1.2, 5.0, 0.15),
    "Greek": Band(0.7, 3.0, 0.2, 0.5),
    "Hebrew": Band(0.7, 3.0, 0.2, 0.45),
    "Arabic": Band(0.7, 3.0, 0.2, 0.45),
    "Indic": Band(0.3, 3.0, 1.0, 0.35),
    "Thai": Band(0.3, 3.0, 1.0, 0.35),
    "Hangul": Band(0.4, 2.0, 0.6, 0.55),
    "Han": Band(0.5, 2.0, 0.6, 0.6),
    "Other": Band(0.2, 6.5, 1.0, 0.35),
    "vi": Band(1.0, 4.0, 0.2, 0.6),
}

# Code point ranges for each script. Han includes kana, and Thai includes Lao.
_SCRIPT_RANGES = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Other": [(0x530, 0x58F), (0x780, 0x8FF), (0xF00, 0x1DFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xEFF)],
    "Han": [(0x3040, 0x9FFF)],
    "Hangul": [(0xAC00, 0xD7FF)],
}
_SCRIPTS = [None, *_SCRIPT_RANGES]
_NORMALIZED_ENTROPY_EXPR = "try_divide(token_entropy, log2(least(n_tokens, 256)))"
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, n_tokens bigint, chars_per_token double, fallback_share double,
    token_entropy double
"""


def apply_fertility_rules(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    bands: Mapping[str, Band] = DEFAULT_BANDS,
    language_column: str | None = None,
) -> DataFrame:
    """Compute metrics on each full ``text`` and flag rows to keep, in one pass without a shuffle.

    A text is checked against its language's band if its ``language_column`` value is in ``bands``,
    and otherwise against the band of its dominant script. Texts with no matching band are
    rejected, as are texts without letters. The following columns are added, replacing any of the
    same name:

    - ``n_words``, ``word_chars``, ``n_symbols``: the number of words (split on ASCII whitespace),
      of code points in those words, and of code points that are in :data:`SYMBOLS`;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 8-grams that repeat within the text;
    - ``script``, ``n_tokens``, ``chars_per_token``, ``fallback_share``, ``token_entropy`` (bits);
    - ``base_failed``: the text has under 20 words, or over 30% of them are in repeated 8-grams;
    - ``kept``: the text passes the base rules and is within its band.

    Returns one row per input row, and duplicates get identical results. A null or empty text has
    all-zero metrics and a null script, and is rejected. A null language falls back to the script's
    band. Empty input produces an empty result.
    """
    vocabulary = BroadcastValue(docs.sparkSession, load_vocabulary(vocabulary_path))
    metrics_df = annotate(
        docs,
        lambda chunk: _compute_text_metrics(chunk["text"], vocabulary.value),
        _METRICS_SCHEMA,
    )

    keys = [language_column, "script"] if language_column else ["script"]
    band_checks = (
        when(col(key) == name, _is_within_band(band))
        for key in keys
        for name, band in bands.items()
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    should_keep = ~base_failed & coalesce(*band_checks, lit(False))
    return metrics_df.withColumns({"base_failed": base_failed, "kept": should_keep})


def calibrate_bands(
    metrics_df: DataFrame, key: str = "script", iqr_multiplier: float = 3.0
) -> dict[str, Band]:
    """Calibrate bands for another vocabulary or corpus from :func:`apply_fertility_rules` output.

    Texts that pass the base rules are grouped by ``key``. Each band extends ``iqr_multiplier``
    interquartile ranges (IQRs) beyond its group's quartiles. Only the :data:`MAX_BANDS` largest
    groups get a band.
    """
    # A minimum IQR per metric prevents zero-width bands when all texts have the same value.
    min_iqrs = {
        "chars_per_token": 0.1,
        "fallback_share": 0.01,
        _NORMALIZED_ENTROPY_EXPR: 0.01,
    }
    quartile_exprs = (
        percentile_approx(expr(metric), [0.25, 0.75]) for metric in min_iqrs
    )
    quartiles_df = (
        metrics_df.filter(~col("base_failed") & isnotnull(key))
        .groupBy(key)
        .agg(array(*quartile_exprs), count("*").alias("texts"))
        .orderBy(desc("texts"), key)
    )
    bands = {}
    for name, quartiles, _ in quartiles_df.take(MAX_BANDS):
        q1, q3 = np.transpose(quartiles)
        margins = iqr_multiplier * np.maximum(q3 - q1, list(min_iqrs.values()))
        lower_bounds = (q1 - margins).tolist()
        upper_bounds = (q3 + margins).tolist()
        bands[name] = Band(
            lower_bounds[0], upper_bounds[0], upper_bounds[1], lower_bounds[2]
        )
    return bands


def _is_within_band(band: Band) -> Column:
    return expr(
        f"""chars_per_token BETWEEN {band.min_chars_per_token} AND {band.max_chars_per_token}
        AND fallback_share <= {band.max_fallback_share}
        AND {_NORMALIZED_ENTROPY_EXPR} >= {band.min_variety}
        AND n_symbols <= {band.max_symbols_per_token} * n_tokens"""
    )


def _compute_text_metrics(texts: pa.Array, vocabulary: Vocabulary) -> Results:
    words = split_words(texts)
    word_bytes, offsets = flatten_text_bytes(words.vocabulary)
    char_counts = _count_flags_per_segment(word_bytes & 0xC0 != 0x80, offsets)
    word_chars = words.totals(char_counts)
    return {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": words.totals(
            _count_flags_per_segment(np.isin(word_bytes, list(SYMBOLS)), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_scripts(words, char_counts),
        **_compute_token_metrics(words, word_chars, vocabulary),
    }


def _count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(flags)[offsets])


def _compute_token_metrics(
    words: Words, word_chars: np.ndarray, vocabulary: Vocabulary
) -> Results:
    """Compute token metrics for each text.

    Tokens never span whitespace, so each distinct word is tokenised only once.
    """
    encoded = vocabulary.encode(
        [word.decode(errors="replace") for word in words.spellings()]
    )
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    word_tokens = np.fromiter(chain.from_iterable(encoded), np.int64)
    offsets = lengths_to_offsets(lengths)
    n_tokens = words.totals(lengths)
    n_fallback = words.totals(
        _count_flags_per_segment(vocabulary.is_fallback[word_tokens], offsets)
    )

    tokens = word_tokens[concat_ranges(offsets[words.codes], lengths[words.codes])]
    doc_token_keys = np.sort(
        get_parent_indices(lengths_to_offsets(n_tokens)) << 32 | tokens
    )
    run_starts, counts = runs(doc_token_keys)
    doc_indices = doc_token_keys[run_starts] >> 32
    probs = counts / n_tokens[doc_indices]
    return {
        "n_tokens": n_tokens,
        "chars_per_token": word_chars / np.maximum(n_tokens, 1),
        "fallback_share": n_fallback / np.maximum(n_tokens, 1),
        "token_entropy": np.bincount(
            doc_indices, -probs * np.log2(probs), len(n_tokens)
        ).astype(float),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, separators=b"\n")
    line_bytes, offsets = flatten_text_bytes(lines.vocabulary)
    is_non_whitespace = ~np.isin(np.arange(256), list(WHITE_SPACE))
    is_non_blank = np.logical_or.reduceat(is_non_whitespace[line_bytes], offsets[:-1])[
        lines.codes
    ]
    doc_line_keys = np.sort(
        (get_parent_indices(lines.bounds) << 32 | lines.codes)[is_non_blank]
    )
    return np.bincount(
        doc_line_keys[~mark_group_starts(doc_line_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = get_window_starts(words.bounds, REPEAT_WORDS)
    doc_word_keys = (get_parent_indices(words.bounds) << 32 | words.codes).astype(
        np.uint64
    )
    ngram_hashes = hash_windows(mix_hashes(mix_hashes(doc_word_keys)), REPEAT_WORDS)[
        starts
    ]
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[inverse] > 1]
    return Spans.covering(
        repeated_starts, repeated_starts + REPEAT_WORDS, words.bounds
    ).sizes()


def _detect_dominant_scripts(words: Words, char_counts: np.ndarray) -> pa.StringArray:
    """Return the script whose words account for the most characters in each text."""
    word_bytes, offsets = flatten_text_bytes(words.vocabulary)
    # The first two UTF-8 bytes of a character are enough to identify its script.
    script_lookup = np.zeros(1 << 16, np.uint8)
    for script_id, script_ranges in enumerate(_SCRIPT_RANGES.values(), 1):
        for first, last in script_ranges:
            lower = chr(first).encode() + b"\x00"
            upper = chr(last).encode() + b"\xff"
            script_lookup[int.from_bytes(lower[:2]) : int.from_bytes(upper[:2]) + 1] = (
                script_id
            )
    byte_pairs = word_bytes.astype(np.uint16) << 8 | np.roll(word_bytes, -1)
    script_ids = np.maximum.reduceat(script_lookup[byte_pairs], offsets[:-1])

    doc_script_keys = (
        get_parent_indices(words.bounds) * len(_SCRIPTS) + script_ids[words.codes]
    )
    weights = (char_counts * (script_ids > 0))[words.codes]
    totals = np.bincount(doc_script_keys, weights, len(words.counts()) * len(_SCRIPTS))
    return pa.array(_SCRIPTS).take(totals.reshape(-1, len(_SCRIPTS)).argmax(axis=1))
