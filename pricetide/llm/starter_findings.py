"""Synthetic training data to bootstrap the secret scanner until a team has labelled its own.

Real leaked secrets cannot be shipped with a library, so these findings are generated: random
strings in the formats of keys and common false positives, placed in typical contexts. None of them
is or was a working credential.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    initcap,
    left,
    lit,
    pmod,
    printf,
    regexp_replace,
    repeat,
    right,
    sha2,
    substring_index,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from pricetide.llm.secret_scan import DICTIONARY, KEY_PREFIXES

# Templates for the text around a value, by context type. A "|" marks the value's position.
_CONTEXT_TEMPLATES = {
    "credential": [
        'api_key = "|"',
        "password: '|'",
        'token = "|" and',
        '"client_secret": "|",',
        "export ACCESS_KEY=|\n",
        "Authorization: Bearer |\n",
        "log in with the token | and",
        "my password is | so",
        "?user=7&apiKey=|&page=2",
        "DB_PASSWORD=|\n",
        "postgres://app:|@db.example/main",
        "-----BEGIN PRIVATE KEY-----|\n-----END PRIVATE KEY-----",
    ],
    "harmless": [
        "fixed in commit | by",
        'checksum = "|"',
        "sha256: |\n",
        '"etag": "|",',
        'integrity="|">',
        "your order | has",
        "uuid = '|'",
        "has the hash |.",
        'public_key = "|"',
        "-----BEGIN PUBLIC KEY-----|\n-----END PUBLIC KEY-----",
    ],
    "neutral": [
        "as was said of | in the",
        "see | for more",
        "\n|\n",
        "(|), which",
        "|",
    ],
    "assigned": ['name = "|"', 'class="|">', "title: '|'", '"id": "|",', "mode=|&x=1"],
    "illustration": [
        'example_key = "|"',
        "fakeToken = '|'",
        'password = "|"  # only a dummy',
    ],
}
# Value formats labelled as secrets in each context. All other combinations are negative examples.
_DISTINCTIVE_FORMATS = {"prefixed", "capitals", "signed"}
_RANDOM_FORMATS = {
    "hex",
    "short hex",
    "mixed",
    "base64",
    "lines",
    "password",
    "passcode",
    "uuid",
}
_SECRET_FORMATS_BY_CONTEXT = {
    "credential": _DISTINCTIVE_FORMATS | _RANDOM_FORMATS,
    "neutral": _DISTINCTIVE_FORMATS,
    "assigned": _DISTINCTIVE_FORMATS,
}
_PLACEHOLDER_TEMPLATES = ["$%s", "${%s}", "{{%s}}", "<%s>", "%%%s%%"]
_PATHS = [
    "",
    "web",
    "forum/post",
    "src/main.py",
    "deploy/.env",
    "app/config.yaml",
    "notes.txt",
]
_SAMPLE_PATHS = ["tests/test_login.py", "docs/tutorial.md", "examples/client.js"]


def generate_starter_findings(
    spark: SparkSession, rows_per_case: int = 100
) -> DataFrame:
    """Generate ``rows_per_case`` findings for each combination of value format and context.

    Returns the columns ``value, before, after, path, label``.
    """
    generators = _build_value_generators()
    cases = list(product(generators, _CONTEXT_TEMPLATES))
    case_index = (col("id") % len(cases)).cast("int")
    df = spark.range(len(cases) * rows_per_case, numPartitions=1).select(
        "id",
        get(lit([fmt for fmt, _ in cases]), case_index).alias("shape"),
        get(lit([ctx for _, ctx in cases]), case_index).alias("setting"),
        get(
            lit([fmt in _SECRET_FORMATS_BY_CONTEXT.get(ctx, ()) for fmt, ctx in cases]),
            case_index,
        ).alias("secret"),
        (_hash_int("sample file", 8) == 0).alias("in_sample_file"),
    )
    value = coalesce(
        *(when(col("shape") == fmt, expr) for fmt, expr in generators.items())
    )
    template_exprs = (
        when(col("setting") == ctx, _hash_choice("frame", options))
        for ctx, options in _CONTEXT_TEMPLATES.items()
    )
    template = coalesce(*template_exprs)
    path = when(col("in_sample_file"), _hash_choice("path", _SAMPLE_PATHS))
    # Passwords in tests and tutorials are dummy values, but a full key there is still a leak.
    is_dummy_password = col("in_sample_file") & col("shape").isin(
        "password", "passcode"
    )
    return df.select(
        value.alias("value"),
        substring_index(template, "|", 1).alias("before"),
        substring_index(template, "|", -1).alias("after"),
        path.otherwise(_hash_choice("path", _PATHS)).alias("path"),
        (col("secret") & ~is_dummy_password).cast("int").alias("label"),
    )


def _build_value_generators() -> dict[str, Column]:
    hexadecimal = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(hexadecimal)), r"\s", "")
    alnum = translate(base64, "+/=", "")
    digits = translate(hexadecimal, "abcdef", "")
    words = [_hash_choice(f"word {i}", DICTIONARY) for i in range(4)]

    def take_prefix(characters: Column, min_length: int, max_length: int) -> Column:
        return left(
            characters, min_length + _hash_int("length", max_length - min_length + 1)
        )

    def concat(*parts: Column | str) -> Column:
        return F.concat(*(lit(part) for part in parts))

    mask = repeat(_hash_choice("mask", "xX0*"), 8 + _hash_int("length", 32))
    uuid_pattern = "^(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    phrase = call_function(
        "concat_ws", _hash_choice("separator", ["_", "-", "/", ""]), *words
    )
    return {
        "hex": left(hexadecimal, _hash_choice("length", [32, 40, 64])),
        "short hex": take_prefix(hexadecimal, 12, 31),
        "mixed": take_prefix(alnum, 16, 30),
        "lines": repeat(concat("\n", left(base64, lit(64))), 1 + _hash_int("lines", 8)),
        "base64": concat(
            take_prefix(base64, 22, 86), _hash_choice("padding", ["=", "=="])
        ),
        "prefixed": concat(
            _hash_choice("prefix", KEY_PREFIXES), take_prefix(alnum, 28, 48)
        ),
        "capitals": concat("AKIA", upper(take_prefix(alnum, 16, 16))),
        "signed": concat(
            "eyJ", take_prefix(alnum, 17, 33), ".eyJ", alnum, ".", right(alnum, lit(43))
        ),
        "password": concat(
            take_prefix(alnum, 7, 12),
            _hash_choice("mark", "!#$%&*@"),
            take_prefix(digits, 0, 2),
        ),
        "passcode": concat(
            take_prefix(alnum, 7, 13), left(digits, 1 + _hash_int("digits", 3))
        ),
        "uuid": regexp_replace(hexadecimal, uuid_pattern, "$1-$2-$3-$4-$5"),
        "number": take_prefix(digits, 16, 24),
        "masked": mask,
        "masked key": concat(_hash_choice("prefix", KEY_PREFIXES), mask),
        "phrase": phrase,
        "word": concat(words[0], words[1], _hash_choice("mark", ["", "", ".", "!"])),
        "variable": printf(
            _hash_choice("syntax", _PLACEHOLDER_TEMPLATES),
            upper(concat_ws("_", *words[:2])),
        ),
        "call": concat(
            words[0], ".", words[1], _hash_choice("arguments", ["", "(", "()", "[0]"])
        ),
        "constant": upper(phrase),
        "identifier": concat(
            words[0], *map(initcap, words[1:]), take_prefix(digits, 0, 2)
        ),
        "shouted word": upper(take_prefix(translate(alnum, "0123456789", ""), 16, 30)),
    }


def _hash_int(salt: str, modulus: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(modulus)).cast("int")


def _hash_choice(salt: str, options: Sequence) -> Column:
    return get(lit(list(options)), _hash_int(salt, len(options)))
