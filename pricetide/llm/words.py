"""Vectorised word splitting for batches of text, avoiding a Python object per occurrence."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from pricetide.llm.arrays import to_binary_array, flatten_text_bytes, get_parent_indices

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Regex matching words delimited by WHITE_SPACE, for use in Spark and SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    ``starts`` and ``ends`` are byte offsets in the batch, ``bounds`` delimits each text's range of
    words, and ``codes`` are indices into ``vocabulary``, the batch's distinct words.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.BinaryArray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> np.ndarray:
        """Return the distinct words as ``bytes`` objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, stable across batches."""
        hashes = [xxhash.xxh3_64_intdigest(word, seed) for word in self.spellings()]
        return np.array(hashes, np.uint64)[self.codes]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights in each text, given one weight per vocabulary entry."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights[self.codes])])[self.bounds]
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    fold_case: bool = False,
) -> Words:
    """Split texts on separator bytes. Null texts have no words, and case folding is ASCII-only."""
    data, text_offsets = flatten_text_bytes(texts)
    # Pad every text with separators so that word boundaries alternate between start and end.
    padded = np.insert(data, text_offsets, separators[0]).tobytes()
    if fold_case:
        padded = padded.lower()
    is_word_byte = np.frombuffer(
        padded.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    segments = to_binary_array(
        np.frombuffer(padded, np.uint8), np.append(boundaries, len(padded))
    )
    encoded = segments.take(np.arange(0, len(boundaries), 2)).dictionary_encode()

    bounds = np.searchsorted(
        boundaries[::2], text_offsets + np.arange(len(text_offsets))
    )
    padding_counts = get_parent_indices(bounds) + 1
    starts = boundaries[::2] - padding_counts
    ends = boundaries[1::2] - padding_counts
    return Words(starts, ends, bounds, encoded.indices.to_numpy(), encoded.dictionary)
