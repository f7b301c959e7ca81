"""Tests for word and token metrics and the fertility bands that filter out low-quality text."""

import base64
import math
import os
import random
from collections import Counter

import pytest

from pricetide.llm.fertility import (
    DEFAULT_BANDS,
    Band,
    apply_fertility_rules,
    calibrate_bands,
)
from pricetide.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, load_vocabulary
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df

# These sentences, and the low-quality texts derived from them, are synthetic test data.
SAMPLE_TEXTS = {
    "Latin": "The harbour town wakes slowly in winter. Fishermen mend their nets by the sea wall, "
    "while the baker carries warm loaves across the square and children hurry off to school.",
    "Cyrillic": "Зимой портовый город просыпается медленно. Рыбаки чинят сети у набережной, "
    "пекарь несёт тёплый хлеб через площадь, а дети спешат в школу по узким улицам.",
    "Greek": "Τον χειμώνα το λιμάνι ξυπνά αργά. Οι ψαράδες μπαλώνουν τα δίχτυα τους, ο φούρναρης "
    "φέρνει ζεστό ψωμί στην πλατεία και τα παιδιά τρέχουν γρήγορα στο σχολείο.",
    "Hangul": "겨울에는 항구 도시가 천천히 깨어난다. 어부들은 방파제 옆에서 그물을 고치고, 빵집 주인은 "
    "따뜻한 빵을 들고 광장을 건너며, 아이들은 좁은 골목을 지나 학교로 서둘러 간다.",
}


def compute_expected_counts(text: str | None, vocabulary) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    token_counts = Counter(
        token for word_tokens in vocabulary.encode(words) for token in word_tokens
    )
    total = max(token_counts.total(), 1)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_tokens": token_counts.total(),
        "chars_per_token": len("".join(words)) / total,
        "fallback_share": sum(
            n for t, n in token_counts.items() if vocabulary.is_fallback[t]
        )
        / total,
        "token_entropy": -sum(
            n / total * math.log2(n / total) for n in token_counts.values()
        ),
    }


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"])
def test_metrics_match_reference_implementation(spread_out, file):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file)
    multiline_text = "a #1\n \na #1\n \na #1\r\n<b>\n\n<b>"
    texts = [
        *generate_overlapping_texts(4),
        *SAMPLE_TEXTS.values(),
        multiline_text,
        generate_text(random.Random(1), 50_000),
    ]
    vocabulary = load_vocabulary(path)
    for row in collect_sorted_by_id(
        apply_fertility_rules(documents(spread_out, texts), path)
    ):
        expected = compute_expected_counts(row["text"], vocabulary)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_keeps_prose_within_its_script_band(spark):
    result = apply_fertility_rules(documents(spark, list(SAMPLE_TEXTS.values())))
    assert_rows_equal(
        result.select("script", "kept"), [(script, True) for script in SAMPLE_TEXTS]
    )


def test_bands_reject_low_quality_text(spark):
    rng = random.Random(5)
    words = SAMPLE_TEXTS["Latin"].split()
    low_quality_texts = [
        " ".join(base64.b64encode(rng.randbytes(12)).decode() for _ in range(40)),
        " ".join(word + chr(0xE000 + rng.randrange(999)) for word in words),
        " ".join(
            rng.choice(["buy", "cheap", "pills", "now", "online"]) for _ in range(150)
        ),
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " ".join(str(rng.random()) for _ in range(30)),
    ]
    result = apply_fertility_rules(documents(spark, low_quality_texts))
    assert_rows_equal(
        result.select("base_failed", "kept"), [(False, False)] * len(low_quality_texts)
    )


def test_base_rules_at_boundary_values(spark):
    words = [f"w{i}" for i in range(85)]
    texts = [words[:19], words[:20], words + words[:15], words[:84] + words[:15], []]
    result = collect_sorted_by_id(
        apply_fertility_rules(documents(spark, [*map(" ".join, texts), None]))
    )
    assert [row["base_failed"] for row in result] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert not any(row["kept"] for row in result if row["base_failed"])


def test_language_band_overrides_script_band(spark):
    rows = [(SAMPLE_TEXTS["Latin"], language) for language in ("en", "xx", None)]
    docs = create_df(spark, "text string, lang string", rows)
    result = apply_fertility_rules(
        docs, None, {**DEFAULT_BANDS, "xx": Band(1, 2, 0)}, "lang"
    )
    assert_rows_equal(
        result.select("lang", "kept"), [("en", True), ("xx", False), (None, True)]
    )


def test_calibrated_bands_reject_outliers_per_language(spark):
    rng = random.Random(6)
    english_words = SAMPLE_TEXTS["Latin"].split()
    inliers = [(" ".join(rng.sample(english_words, 28)), "en") for _ in range(30)]
    inliers += [(generate_text(rng, 60), "xx") for _ in range(30)]
    mislabelled = [(SAMPLE_TEXTS["Latin"], "xx"), (generate_text(rng, 60), "en")]
    docs = create_df(
        spark, "text string, lang string", [*inliers, *mislabelled, (None, None)]
    )
    bands = calibrate_bands(apply_fertility_rules(docs), "lang")
    assert_rows_equal(
        apply_fertility_rules(docs, None, bands, "lang").filter("kept")[docs.columns],
        inliers,
    )
