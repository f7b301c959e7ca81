"""Detection and redaction of leaked credentials, with a random forest to filter false positives.

A broad regex extracts candidates: long unbroken tokens, assigned values, URL passwords and key file
bodies. Most of those are checksums, identifiers, certificates or placeholders. A random forest
trained on labelled findings separates them from secrets using length, character transitions,
dictionary coverage, the document path and the surrounding words. The forest is compiled to a single
SQL expression, so a scan is a projection that runs entirely in the JVM with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    get,
    inline,
    inline_outer,
    isnotnull,
    left,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricetide.llm.columns import PassthroughColumns
from pricetide.workspace import cached

MAX_EXAMPLES = 50_000
REDACTION = "[SECRET]"

# Words that are common in placeholders and identifiers, but not in random keys.
DICTIONARY = tuple(
    """access account admin api app application auth base build cache change class client code
    config connection content create custom data database default demo dev dummy enter environment
    error event example factory fake field file first get handler header here host http image index
    input insert item key list local login main manager message model module name new null number
    object option output page pass password path placeholder private production project public
    read redacted replace request resource response result sample secret server service session set
    setting size source string system table temp test text the this time token type update user
    value version view word xxx your""".split()
)
# Keywords that indicate a secret, a benign value or a placeholder, respectively.
SECRET_KEYWORDS = (
    """accesskey apikey auth authorization authtoken bearer credential key pass
    passphrase passwd password pgpassword pwd secret secretkey token""".split()
)
BENIGN_KEYWORDS = (
    "checksum commit digest etag hash integrity md5 order public sha uuid".split()
)
PLACEHOLDER_KEYWORDS = (
    "demo dummy example fake fixture mock placeholder sample test tutorial".split()
)
# Prefixes of common API key and token formats.
KEY_PREFIXES = (
    "AIza AKIA ASIA eyJ ghp_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split()
)

_URL_LOGIN = r"://[^\s:/@]{0,32}:"
# Key files have escaped line breaks when embedded in JSON, and are indented in YAML.
_LINE_BREAK = r"(?:\r?\n *+|\\n)"
_CANDIDATE_PATTERNS = {
    "quoted value": r"""(?<=[=:]["']|[=:] ["'])[^\s"']{8,}+(?=["'])""",
    "key file": rf"""(?<=[A-Z]-----)(?={_LINE_BREAK}++[a-zA-Z0-9+/]{{16}})
        (?:{_LINE_BREAK}++[a-zA-Z0-9+/=]++(?=[\r\n\\"'-]|\z))++""",
    "password of a URL": rf"(?<=:)(?<={_URL_LOGIN})[^\s/@]{{4,}}+(?=@)",
    "bare password": r"""(?<=[=:]|[=:] )(?<=(?i:pass|passphrase|passwd|password|pwd) ?[=:] ?)
        (?:[^\s"',;&]|&(?!\w++=)){8,}+""",
    "signed token": r"(?<![+/-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "long token": r"(?<![+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++={0,2}",
}
# Candidates never start mid-word. Checking that first skips the alternatives at most positions.
_CANDIDATE_REGEX = re.sub(
    r"\n *", "", rf"(?<!\w)(?:{'|'.join(_CANDIDATE_PATTERNS.values())})"
)
_CHARACTER_RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_CONTEXT_CHARS = 40
_OFFSET_STRIDE = 256


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest, stored as one SQL expression per tree over the ``features`` array."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def scan(
        self, docs: DataFrame, path_column: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Score every candidate in ``text`` and redact those scoring at least ``threshold``.

        The score is the fraction of trees that predict a secret. Adds or overwrites these columns:

        - ``findings``: each candidate's ``start`` and ``end``, as zero-based, end-exclusive
          character offsets, and its ``score``. The candidate's value is not included;
        - ``n_secrets``: the number of candidates that reach the threshold;
        - ``redacted_text``: the text with those candidates replaced by :data:`REDACTION`.

        Returns one row per input row, and duplicate rows get identical results. Null and empty
        texts have no findings and are unchanged. A null path is treated as empty. Text is never
        truncated, and an empty input returns an empty DataFrame.
        """
        input_columns = ["text", path_column.lower()] if path_column else ["text"]
        passthrough = PassthroughColumns(
            docs, input_columns, ["findings", "n_secrets", "redacted_text"]
        )
        df = _with_candidates(passthrough.rows, path_column)
        features = transform(
            "_candidates", lambda candidate: _build_features(candidate, self.dictionary)
        )
        score_sql = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        df = _with_non_inlined_columns(
            df.withColumn("_features", features),
            _scores=expr(f"transform(_features, features -> {score_sql})"),
        )

        def redact_candidate(gap: Column, i: Column) -> Column:
            is_secret = get("_scores", i) >= threshold
            return concat_ws(
                "", gap, when(is_secret, REDACTION).otherwise(get("_values", i))
            )

        def build_finding(end: Column, i: Column) -> Column:
            start = end - F.length(get("_values", i))
            score = get("_scores", i)
            return struct(start.alias("start"), end.alias("end"), score.alias("score"))

        result_columns = {
            "findings": transform("_ends", build_finding),
            "n_secrets": size(F.filter("_scores", lambda score: score >= threshold)),
            "redacted_text": array_join(transform("_gaps", redact_candidate), ""),
        }
        return passthrough.restore(_with_end_offsets(df).withColumns(result_columns))


def extract_candidates_for_labeling(
    docs: DataFrame, path_column: str | None = None
) -> DataFrame:
    """Return one ``doc_id, value, before, after, path`` row per candidate, ready for labelling."""
    input_df = docs.select("doc_id", "text", *filter(None, [path_column]))
    return _with_candidates(input_df, path_column).select(
        "doc_id", inline("_candidates")
    )


def fit_secret_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on ``value, before, after, path`` rows, with ``label`` 1 for real secrets.

    Samples at most ``max_examples`` findings by hash. Rows without a value or a label are ignored,
    and other nulls are treated as empty strings. Both classes must be present.
    """
    fields = [
        nvl(name, lit("")).alias(name) for name in ("value", "before", "after", "path")
    ]
    examples_df = (
        findings.filter("value <> '' AND label IS NOT NULL")
        .select(struct(*fields).alias("found"), col("label").cast("double"))
        .orderBy(xxhash64(lit(seed), "found", "label"))
        .limit(max_examples)
    )
    features = array_to_vector(_build_features(col("found"), dictionary)).alias(
        "features"
    )
    # A node becomes a leaf if no sampled feature gives a useful split, so sample half the features.
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    with cached(examples_df.select(features, "label")) as training_df:
        if tuple(training_df.select(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError(
                "Learning needs findings labelled 0 and findings labelled 1."
            )
        model = classifier.fit(training_df)
    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretScanner(tuple(map(_tree_to_sql, tree_lines)), tuple(dictionary))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of ``toDebugString`` output to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature_index}] <= {threshold}D, {left_sql}, {right_sql})"


def _with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, which keeps Spark from inlining them into later lambdas.

    Inlined expressions would be recomputed for every array element.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline_outer(F.array(struct(*aliased_columns))))


def _with_candidates(df: DataFrame, path_column: str | None) -> DataFrame:
    """Add the matched ``_values``, the ``_gaps`` around them, and ``_candidates`` with context."""
    values = regexp_extract_all(nvl("text", lit("")), lit(_CANDIDATE_REGEX), 0)
    gaps = when(size("_values") > 0, split("text", _CANDIDATE_REGEX))
    gaps = gaps.when(isnotnull("text"), F.array("text"))
    df = _with_non_inlined_columns(
        _with_non_inlined_columns(df, _values=values), _gaps=gaps
    )
    path = nvl(path_column, lit("")) if path_column else lit("")

    def build_candidate(value: Column, i: Column) -> Column:
        # A long variable name is a candidate too, and must still count as the next one's context.
        before = concat_ws("", get("_values", i - 1), get("_gaps", i))
        after = concat_ws("", get("_gaps", i + 1), get("_values", i + 1))
        return struct(
            value.alias("value"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(after, lit(_CONTEXT_CHARS)).alias("after"),
            path.alias("path"),
        )

    return df.withColumn("_candidates", transform("_values", build_candidate))


def _with_end_offsets(df: DataFrame) -> DataFrame:
    """Add candidate end offsets as ``_ends``, using a two-level prefix sum for efficiency."""

    def slice_sum_sql(array: str, offset: str, count: str) -> str:
        return f"aggregate(slice({array}, int({offset}) + 1, int({count})), 0, (a, b) -> a + b)"

    stride = _OFFSET_STRIDE
    steps = "transform(_values, (value, i) -> length(_gaps[i]) + length(value))"
    stride_sum = slice_sum_sql("_steps", f"i * {stride}", f"{stride}")
    stride_sums = (
        f"transform(sequence(0, size(_steps) DIV {stride}), i -> {stride_sum})"
    )
    base_offset = slice_sum_sql("_strides", "0", f"i DIV {stride}")
    local_offset = slice_sum_sql("_steps", f"i - i % {stride}", f"i % {stride} + 1")
    df = _with_non_inlined_columns(
        _with_non_inlined_columns(df, _steps=expr(steps)), _strides=expr(stride_sums)
    )
    return df.withColumn(
        "_ends", expr(f"transform(_steps, (step, i) -> {base_offset} + {local_offset})")
    )


def _build_features(candidate: Column, dictionary: Sequence[str]) -> Column:
    value = candidate["value"]
    length = F.length(candidate["value"])

    def match_fraction(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def build_alternation(words: Sequence[str]) -> str:
        return f"(?i:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"

    def build_word_pattern(words: Sequence[str]) -> str:
        # Match inside snake_case and camelCase identifiers, but not inside a longer word.
        boundary = r"(?:(?<![a-zA-Z])|(?![a-zA-Z])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"
        return f"{boundary}{build_alternation(words)}[sS]?{boundary}"

    def is_preceded_by(words: Sequence[str]) -> Column:
        return candidate["before"].rlike(
            rf"{build_word_pattern(words)}\w*+(?: is)?\W*+$"
        )

    placeholder_pattern = build_word_pattern(PLACEHOLDER_KEYWORDS)
    features = [
        length,
        (regexp_count(value, lit(_CHARACTER_RUN)) - 1) / length,
        match_fraction(r"(.)(?=\1)"),
        match_fraction("[0-9]"),
        match_fraction("[A-Z]"),
        match_fraction("[0-9a-fA-F]"),
        match_fraction("[^0-9a-zA-Z]"),
        match_fraction(build_alternation(dictionary)),
        value.rlike("[a-zA-Z]") & value.rlike("[0-9]"),
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        candidate["path"].rlike(placeholder_pattern),
        candidate["path"].rlike(r"(?i)\benv\b|conf|credential|secret|setting"),
        value.rlike(r"^[$%<{]|[)\]>}]$"),
        is_preceded_by(SECRET_KEYWORDS)
        | candidate["before"].rlike(f"(?:{_URL_LOGIN}|KEY BLOCK-----)$"),
        is_preceded_by(BENIGN_KEYWORDS)
        | candidate["before"].rlike("PUBLIC KEY(?: BLOCK)?-----$"),
        candidate["before"].rlike(r"""[=:]\s*["']?$"""),
        candidate["before"].rlike(rf"{placeholder_pattern}\w*+\W*+$")
        | candidate["after"].rlike(rf"^\W*\s(?:#|//)[\w ]*{placeholder_pattern}"),
    ]
    return F.array(*(feature.cast("double") for feature in features))
