"""Small synthetic test corpora that include the edge cases found in real data."""

import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.words import WORD_PATTERN
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Één twee\x0bdrie\x1cvier vijf 😀",
    "\x00 \x00",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def compute_repeat_masks(sequences: Sequence[Sequence], width: int) -> list[list[bool]]:
    counts = Counter(
        s[i : i + width] for s in sequences for i in range(len(s) - width + 1)
    )
    masks = []
    for sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - width + 1):
            if counts[sequence[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
        masks.append(mask)
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(run)
        for masked, run in groupby(range(len(mask)), mask.__getitem__)
        if masked
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def generate_text(rng: random.Random, length: int, vocabulary: int = 500) -> str:
    syllables = ["an", "ber", "ció", "do", "el", "fü", "the", "ing", "ou", "st"]
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_overlapping_texts(seed: int) -> list[str | None]:
    """Generate unique texts, exact and near duplicates, shared passages, periodic texts and edge cases."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randrange(20, 160)) for _ in range(12)]
    passage = generate_text(rng, 60)
    texts = [
        *originals,
        *originals[:2],
        *(
            apply_random_edits(rng, rng.choice(originals[2:6]), rng.randrange(1, 7))
            for _ in range(20)
        ),
        *(
            f"{generate_text(rng, size)}\n{passage}\t{generate_text(rng, 40 - size)}"
            for size in range(40)
        ),
        f"{originals[7]} {generate_text(rng, 5)} {originals[7]}",
        "ha " * 900,
        "z" * 201,
        "y" * 200,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[id_column])
