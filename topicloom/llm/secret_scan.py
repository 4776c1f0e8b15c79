"""Detect and redact credentials using only built-in Spark functions.

A high-recall regex extracts *candidates*. A random forest trained on labelled findings then separates
secrets from checksums, identifiers, placeholders and long words. Its features are the candidate's length,
character-class transitions and dictionary coverage, the document's path, and the surrounding keywords.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from topicloom.llm.forest import fit_forest
from topicloom.runtime import checkpoint

MAX_FINDINGS = 50_000
# A 4-gram enters the dictionary if it is at least as frequent in words as in uniformly random letters.
MIN_NGRAM_FREQUENCY = 26**-4
MASK = "[SECRET]"

# Context keywords that indicate a credential or a benign opaque value.
SECRET_WORDS = (
    "secret token password passwd pwd key auth bearer credential private".split()
)
PASSWORD_WORDS = "password passwd pwd secret".split()
BENIGN_WORDS = "commit revision sha md5 hash digest checksum etag uuid trace request build integrity".split()
# Path substrings that suggest dummy values or real configuration, respectively.
SAMPLE_PATHS = "test example sample fixture mock doc readme lock".split()
CONFIG_PATHS = "env conf setting secret credential deploy prod".split()
# Words common in placeholders and identifiers, always included in the dictionary.
PLACEHOLDER_WORDS = (
    "your here example sample dummy change replace insert placeholder redacted xxxx test value name "
    "secret token password access client user account service default config string handler manager"
).split()

# Candidate patterns outside assigned values. If several match at the same position, the first takes precedence.
_SECRET_PATTERNS = {
    "password in a URL": r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]++(?=@)",
    "body of a private key": (
        r"(?<=\n)(?<=-\r?\n)(?<=BEGIN [A-Z ]{0,16}PRIVATE KEY-----\r?\n)[A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=]"
    ),
    "signed web token": r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    "run of key characters": r"[\w+/-]{16,}+={0,2}",
}
# Every match must start at eight non-whitespace characters, so one lookahead rejects most words early.
_CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?=\S{{8}})(?:{'|'.join(_SECRET_PATTERNS.values())})"
)

_SECRET_NAME_PATTERN = (
    rf"""(?=[\w.+/-]*?(?i:{"|".join(SECRET_WORDS)}))[\w.+/-]++["']?\]?"""
)
# Matches a name containing a secret keyword, up to the start of its assigned value.
_ASSIGNMENT_PREFIX_PATTERN = (
    # Do not treat the user or host of a URL as a name.
    r"""(?<![\w.+/-])(?=[\w.+/-]++["']?\]?\s*+[:=])(?!(?<=:)//[\w.+-]*+:)"""
    rf"{_SECRET_NAME_PATTERN}\s*+(?>=>|[:=]=*+)"
    # Do not treat the next assignment or a PEM header or footer as the value.
    r"""\h*+(?!\v\s*+["']?[\w.-]++["']?\h*+[:=])\s*+"""
    rf"""(?![^\w\s]*+{_SECRET_NAME_PATTERN}(?:\s++[:=]|[:=]++[\s"']))["']?+(?!-----(?:BEGIN|END) )"""
)
# Assigned values of any length: a quoted string, a key followed by a delimiter, or text up to whitespace or a quote.
_VALUE_PATTERNS = (
    r"""(?<=")(?:[^"\\\v]|\\.)++(?=")|(?<=')(?:[^'\\\v]|\\.)++(?=')""",
    rf"(?:{_SECRET_PATTERNS['signed web token']}|{_SECRET_PATTERNS['run of key characters']})(?=[.,;)\]}}]++(?!\S)|&\w++=)",
    r"""[^\s"']++""",
)
_ASSIGNMENT_PATTERN = f"({_ASSIGNMENT_PREFIX_PATTERN})({'|'.join(_VALUE_PATTERNS)})"
_CONTEXT_CHARS = 32
_FOUR_GRAM_PATTERN = "(?=([a-z]{4}))"


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier: the feature ``dictionary`` and a ``forest`` compiled to SQL over a ``finding`` struct."""

    dictionary: tuple[str, ...]
    forest: str

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = (),
        max_findings: int = MAX_FINDINGS,
        n_trees: int = 20,
        max_depth: int = 7,
    ) -> "SecretModel":
        """Train on at most ``max_findings`` rows of ``candidate, before, after, path, is_secret``.

        Rows are sampled by hash. Rows with a null candidate or label are dropped, and ``ValueError`` is
        raised if none remain. :func:`find_secrets` returns rows with these columns for manual relabelling.
        """
        finding = struct(
            "candidate",
            *(coalesce(name, lit("")).alias(name) for name in ("before", "after")),
        )
        sample = (
            findings.dropna(subset=["candidate", "is_secret"])
            .select(
                finding.alias("finding"),
                "path",
                col("is_secret").cast("double").alias("label"),
            )
            .orderBy(xxhash64("finding", "path", "label"))
            .limit(max_findings)
        )
        features = F.expr(_build_features_sql(dictionary)).alias("features")
        training_df = checkpoint(
            sample.select(features, "label").select("features.*", "label")
        )
        if training_df.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        return cls(
            tuple(dictionary),
            fit_forest(
                training_df, training_df.columns[:-1], "finding", n_trees, max_depth
            ),
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` array with one score per element of ``findings``. Requires a ``path`` column."""
        features_sql = (
            f"transform(findings, finding -> {_build_features_sql(self.dictionary)})"
        )
        return df.withColumn(
            "scores", F.expr(f"transform({features_sql}, finding -> {self.forest})")
        )


def build_ngram_dictionary(
    docs: DataFrame, min_frequency: float = MIN_NGRAM_FREQUENCY
) -> list[str]:
    """Return the character 4-grams with a relative frequency of at least ``min_frequency`` in the words of ``text``.

    A word is a case-insensitive run of ASCII letters not adjacent to a digit, which keeps fragments of
    keys out of the dictionary. The result has at most 26^4 entries regardless of input size.
    """
    words = regexp_extract_all("text", lit(r"(?<!\p{Alnum})[A-Za-z]{4,}+(?!\d)"), 0)
    word_counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    ngrams = word_counts.select(
        explode(regexp_extract_all("word", lit("(?=(.{4}))"), 1)).alias("gram"), "count"
    )
    cased_counts = ngrams.groupBy("gram").agg(F.sum("count").alias("count"))
    lowercase_ngram = translate("gram", string.ascii_uppercase, string.ascii_lowercase)
    vocabulary, counts = (
        column.to_pylist()
        for column in cased_counts.groupBy(lowercase_ngram)
        .sum("count")
        .toArrow()
        .columns
    )
    min_count = min_frequency * sum(counts)
    return sorted(
        ngram for ngram, count in zip(vocabulary, counts) if count >= min_count
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate in the full ``text``, with its ``score`` and an ``is_secret`` flag.

    The output also includes ``doc_id``, the ``start`` offset (zero-based, in code points), the ``candidate``,
    its ``before`` and ``after`` context, and the value of the ``path`` column. Null or empty text yields no
    candidates, a null path is scored as empty, and duplicate rows are each reported. Other columns are ignored.
    """
    df = _with_findings(docs.select("doc_id", "text", _path_column(path)))
    df = model.with_scores(df).select(
        "doc_id", xxhash64("text").alias("text_hash"), "path", "findings", "scores"
    )
    findings = df.select(
        "doc_id",
        "text_hash",
        "path",
        posexplode(arrays_zip("findings", "scores")).alias("number", "found"),
    ).select("*", "found.findings.*", col("found.scores").alias("score"))
    # Collapse duplicate rows so the running sum counts each candidate once, then restore them with explode.
    findings = findings.groupBy(*findings.drop("found").columns).count()
    doc_window = Window.partitionBy("doc_id", "text_hash", "path").orderBy("number")
    end_offset = F.sum(col("gap") + F.length("candidate")).over(doc_window)
    return (
        findings.withColumn("start", end_offset - F.length("candidate"))
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select("doc_id", "start", "candidate", "before", "after", "path", "score")
        .withColumn("is_secret", col("score") >= threshold)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    counts: bool = True,
) -> DataFrame:
    """Replace every secret in ``text`` with :data:`MASK`, without a shuffle.

    All rows and other columns are preserved, and null text stays null. If ``counts`` is true, the
    ``n_candidates`` and ``n_secrets`` columns are also set.
    """
    scored = model.with_scores(
        _with_findings(
            docs.select(struct("*").alias("row"), "text", _path_column(path))
        )
    )
    replacements = zip_with(
        "findings",
        "scores",
        lambda finding, score: when(score >= threshold, MASK).otherwise(
            finding.candidate
        ),
    )
    updates = {
        "text": array_join(
            zip_with(
                "gaps", replacements, lambda gap, value: concat_ws("", gap, value)
            ),
            "",
        )
    }
    if counts:
        secret_scores = F.filter("scores", lambda score: score >= threshold)
        for name, scores in (
            ("n_candidates", col("scores")),
            ("n_secrets", secret_scores),
        ):
            updates[name] = coalesce(array_size(scores), lit(0)).cast("bigint")
    columns = {name: col("row")[name] for name in docs.columns} | updates
    return scored.select(*(column.alias(name) for name, column in columns.items()))


def _path_column(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string").alias("path")


def _with_findings(df: DataFrame) -> DataFrame:
    """Add the ``findings`` in ``text`` and the surrounding text as ``gaps`` (n + 1 gaps for n findings)."""

    def build_finding(parts: Column) -> Column:
        # Include the previous candidate, since a long name is itself a candidate, and collapse
        # whitespace so that padding cannot push the name out of the context window.
        before = regexp_replace(concat(parts.previous, parts.earlier), r"\s+(?=\s)", "")
        return struct(
            parts.candidates.alias("candidate"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(parts.later, lit(_CONTEXT_CHARS)).alias("after"),
            F.length(parts.earlier).alias("gap"),
        )

    def extract_all(text: Column | str, pattern: str, group: int) -> Column:
        return regexp_extract_all(text, lit(pattern), group)

    def extract_candidates(segment: Column, value: Column) -> Column:
        return concat(
            extract_all(segment, _CANDIDATE_PATTERN, 0),
            F.filter(array(value), lambda item: item.isNotNull()),
        )

    # Extract assigned values first. The segments around them, including the names, may contain other candidates.
    segments = zip_with(
        split("text", _ASSIGNMENT_PATTERN),
        extract_all("text", _ASSIGNMENT_PATTERN, 1),
        lambda text, prefix: concat_ws("", text, prefix),
    )
    gaps = flatten(
        transform("stretches", lambda segment: split(segment, _CANDIDATE_PATTERN))
    )
    n_candidates = size("candidates")
    previous_candidates = F.slice(
        concat(array(lit("")), "candidates"), 1, n_candidates
    ).alias("previous")
    adjacent_gaps = F.slice("gaps", 1, n_candidates).alias("earlier"), F.slice(
        "gaps", 2, n_candidates
    ).alias("later")
    return (
        df.withColumn("assigned", extract_all("text", _ASSIGNMENT_PATTERN, 2))
        .withColumn(
            "stretches", when(size("assigned") > 0, segments).otherwise(array("text"))
        )
        .withColumn(
            "candidates", flatten(zip_with("stretches", "assigned", extract_candidates))
        )
        .withColumn("gaps", when(n_candidates > 0, gaps).otherwise(array("text")))
        .withColumn(
            "findings",
            transform(
                arrays_zip("candidates", previous_candidates, *adjacent_gaps),
                build_finding,
            ),
        )
    )


def _build_features_sql(dictionary: Sequence[str]) -> str:
    """Build the SQL expression that computes the feature struct from ``finding`` and ``path``."""
    length = "greatest(length(finding.candidate), 1)"

    def match_rate(pattern: str) -> str:
        return f"regexp_count(finding.candidate, r'{pattern}') / {length}"

    def contains_any(
        expr: str, keywords: Sequence[str], suffix_pattern: str = ""
    ) -> str:
        return f"coalesce({expr}, '') RLIKE r'(?i)(?:{'|'.join(keywords)}){suffix_pattern}'"

    features = {
        "length": length,
        "digit_share": match_rate("[0-9]"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_changes": match_rate(r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": f"{_build_dictionary_hits_sql(dictionary)} / {length}",
        "sample_path": contains_any("path", SAMPLE_PATHS),
        "settings_path": contains_any("path", CONFIG_PATHS),
        "assigned": contains_any("finding.before", "=:", r"\P{Alnum}*$"),
        "in_url": "endswith(finding.before, ':') AND startswith(finding.after, '@')",
        "named_secret": contains_any("finding.before", SECRET_WORDS, r"\P{Alnum}*$"),
        "named_password": contains_any(
            "finding.before", PASSWORD_WORDS, r"(?:[_.-]\w+)?\P{Alnum}*$"
        ),
        "secret_words": contains_any(
            "finding.before || ' ' || finding.after", SECRET_WORDS
        ),
        "harmless_words": contains_any(
            "finding.before", BENIGN_WORDS, r"(?:.?id|\d*)\P{Alnum}*$"
        ),
    }
    return f"struct({', '.join(f'double({value}) AS {name}' for name, value in features.items())})"


def _build_dictionary_hits_sql(dictionary: Sequence[str]) -> str:
    """Build the SQL expression that counts a candidate's 4-grams that occur in a dictionary word."""
    # A bitmap with one bit per possible 4-gram keeps the SQL the same size for any dictionary.
    bitmap = bytearray(26**4 // 8)
    for ngram in re.findall(
        _FOUR_GRAM_PATTERN, " ".join([*PLACEHOLDER_WORDS, *dictionary]).lower()
    ):
        bit_index = sum(
            (ord(letter) - ord("a")) * 26**i for i, letter in enumerate(ngram)
        )
        bitmap[bit_index // 8] |= 1 << bit_index % 8
    ngrams_sql = f"regexp_extract_all(lower(finding.candidate), '{_FOUR_GRAM_PATTERN}')"
    bit_index_sql = " + ".join(
        f"(ascii(substr(gram, {i + 1})) - ascii('a')) * {26**i}" for i in range(4)
    )
    byte_sql = (
        f"int(conv(hex(substr(X'{bitmap.hex()}', shiftright(code, 3) + 1, 1)), 16, 10))"
    )
    return f"size(filter(transform({ngrams_sql}, gram -> {bit_index_sql}), code -> getbit({byte_sql}, code % 8) = 1))"
