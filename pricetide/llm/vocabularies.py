"""Public tokeniser vocabularies, loaded once and shipped to executors as bytes."""

import base64
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64_000_000

# Pre-tokenisation regex expected by byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SentencePieceVocabulary:
    """A SentencePiece model with byte fallback for unknown characters."""

    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of fallbacks for out-of-vocabulary characters."""
        model = self._model
        return np.array(
            [model.is_byte(i) or model.is_unknown(i) for i in range(len(model))]
        )

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Encode each word to token ids as if it were preceded by a space."""
        return self._model.encode(words, num_threads=1)


class TiktokenVocabulary:
    """A byte-level BPE rank file. Tokens with partial UTF-8 characters count as fallbacks."""

    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._content.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of fallbacks for out-of-vocabulary characters."""
        is_partial = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            is_partial[rank] = token.decode(errors="ignore").encode() != token
        return is_partial

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Encode each word to token ids as if it were preceded by a space."""
        return [self._encoding.encode_ordinary(" " + word) for word in words]


Vocabulary = SentencePieceVocabulary | TiktokenVocabulary


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``.model`` or ``.tiktoken`` file. Defaults to the 32k model in ``TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give a vocabulary file, or name its folder in {TOKENIZER_DIR_ENV_VAR}."
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    class_by_suffix = {
        ".model": SentencePieceVocabulary,
        ".tiktoken": TiktokenVocabulary,
    }
    if file.suffix not in class_by_suffix:
        raise ValueError(f"{file} is neither a SentencePiece model nor a rank file.")
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary.")
    return class_by_suffix[file.suffix](file.read_bytes())
