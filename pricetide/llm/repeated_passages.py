"""Passage deduplication over word windows, with a count-min sketch as a prefilter.

Most windows in a corpus are unique. The first pass adds all of them to a sharded count-min sketch,
at four bytes each. The sketch can only overestimate, so a window with a count of one is guaranteed
to be unique. The second pass groups only the remaining candidates by a 128-bit fingerprint.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pricetide.llm.arrays import (
    SPANS_TYPE,
    Spans,
    flatten_text_bytes,
    get_parent_indices,
    hash_windows,
    get_window_starts,
)
from pricetide.llm.blocks import Block, Blocks
from pricetide.llm.columns import PassthroughColumns, Results
from pricetide.llm.tallies import CountMinSketch, ExactCounter
from pricetide.llm.words import Words, split_words
from pricetide.workspace import materialize

WINDOW_WORDS = 35

_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word of ``text`` covered by a window that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those within one document, and duplicates are detected on the original input. Adds or overwrites
    these columns:

    - ``n_words``, ``n_removed``: the number of input words and removed words;
    - ``removed_spans``: the removed ranges, as zero-based, end-exclusive word offsets;
    - ``kept_text``: the text without the removed words and their trailing whitespace.

    Returns one row per input row. Null text is treated as empty, and text shorter than a window is
    unchanged. Rows with the same text are duplicates regardless of their ids. Text is never
    truncated, and an empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = PassthroughColumns(docs, ["text"], result_schema.names)
    blocks = Blocks.write(passthrough.rows)
    sketch = CountMinSketch(blocks, ceiling=2, blocks_per_shard=3)
    exact_counter = ExactCounter(blocks, ceiling=2, blocks_per_shard=3)

    def compute_fingerprints(words: Words, starts: np.ndarray, seed: int) -> np.ndarray:
        return hash_windows(words.hashes(seed), window_words)[starts, None]

    def hash_all_windows(block: Block) -> np.ndarray:
        words = split_words(block.rows["text"])
        return compute_fingerprints(
            words, get_window_starts(words.bounds, window_words), 0
        )

    def find_candidates(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split_words(block.rows["text"])
        starts = get_window_starts(words.bounds, window_words)
        sketch_keys = compute_fingerprints(words, starts, 0)
        is_candidate = sketch.look_up(sketch_keys, block.notes) > 1
        starts = starts[is_candidate]
        return (
            words,
            starts,
            np.hstack(
                [sketch_keys[is_candidate], compute_fingerprints(words, starts, 1)]
            ),
        )

    def remove_duplicates(block: Block) -> Results:
        words, starts, keys = find_candidates(block)
        repeated_starts = starts[exact_counter.look_up(keys, block.notes) > 1]
        removed_spans = Spans.covering(
            repeated_starts, repeated_starts + window_words, words.bounds
        )
        return {
            "n_words": words.counts(),
            "n_removed": removed_spans.sizes(),
            "removed_spans": removed_spans.to_arrow(),
            "kept_text": _remove_word_spans(block.rows["text"], words, removed_spans),
        }

    estimates_df = materialize(
        sketch.count(blocks, hash_all_windows), "window-estimates"
    )
    counts_df = exact_counter.count(
        blocks, lambda block: find_candidates(block)[2], estimates_df
    )
    return passthrough.restore(
        blocks.annotate(
            remove_duplicates, result_schema, estimates_df.unionByName(counts_df)
        )
    )


def _remove_word_spans(
    texts: pa.Array, words: Words, word_spans: Spans
) -> pa.StringArray:
    data, bounds = flatten_text_bytes(texts)
    text_ends = bounds[get_parent_indices(words.bounds, word_spans.starts) + 1]
    next_word_starts = np.append(words.starts, len(data))[word_spans.ends]
    byte_spans = Spans(
        words.starts[word_spans.starts], np.minimum(next_word_starts, text_ends), bounds
    )
    return byte_spans.cut_from(data).view(pa.string())
