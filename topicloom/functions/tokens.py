"""Tokenization, punctuation stripping and stop word removal using built-in Spark expressions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    btrim,
    call_function,
    coalesce,
    collate,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    when,
)

# Penn Treebank rules as (pattern, replacement), applied in order. Each pads a token with spaces.
# Patterns match the punctuation first and check its context with a lookbehind, which is several
# times faster; \G prevents the lookbehind from reusing the end of the previous match.
TREEBANK_RULES = {
    "other white space": (r"[^ -~](?<=[\t-\r\x1c-\x1f\x85\p{Z}])", " "),
    "final period": (r"""\.(?<!\.\.|\G\.)([\])}>"'»”’]*)(?: +|$)""", " . $1 "),
    "opening quote": (r'"(?<=^"|[ (\[{<](?!\G)")([^ ])', " `` $1"),
    "closing quote": (r'"', " '' "),
    "other marks": (
        r"[-.`:,;@#$%&?!\[\](){}<>«»‘-„]"
        r"(?:(?<=[:,])(?<![:,]\G.)(?![0-9])"  # a comma or colon outside a number
        r"|(?<=\.)\.\.|(?<=-)-|(?<=`)`*"  # an ellipsis, a dash or backticks
        r"|(?<=[;@#$%&?!\[\](){}<>«»‘’“”„]))",  # a single punctuation mark or curly quote
        " $0 ",
    ),
    "clitics": (
        r"(?=['nN])(?<=[^' ])(?:'[sSmMdD]|'ll|'LL|'re|'RE|'ve|'VE|n't|N'T|')(?![^ ])",
        " $0",
    ),
}
SENTENCE_PERIOD_RULE = (r"""\.(?<=[^.]\.)([\])}>"'»”’]*) *$""", " . $1 ")

# Contractions that are split into two tokens, matched case-insensitively.
CONTRACTIONS = (
    ("can", "not"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("wan", "na"),
    ("d", "'ye"),
    ("mor", "'n"),
    ("'t", "is"),
    ("'t", "was"),
)

# Tokens that are always removed in addition to the supplied stop words.
SYMBOL_STOPWORDS = (*string.ascii_lowercase, *string.digits, *string.punctuation, "``")


def tokenize(text: Column | str, is_sentence: bool = False) -> Column:
    """Split text into word, clitic and punctuation tokens, preserving case. Null text returns ``[]``.

    If ``is_sentence`` is true, only the sentence-final period is split from its word.
    """
    text = coalesce(text, lit(""))
    rules = TREEBANK_RULES | (
        {"final period": SENTENCE_PERIOD_RULE} if is_sentence else {}
    )

    def apply_rules(padded: Column, *rule_names: str) -> Column:
        for rule_name in rule_names:
            padded = regexp_replace(padded, *rules[rule_name])
        return padded

    # Each rule scans and copies the whole text, so skip rules that cannot match.
    padded = when(text.rlike(r"\A[ -~]*+\z"), text).otherwise(
        apply_rules(text, "other white space")
    )
    padded = apply_rules(padded, "final period")
    padded = when(
        text.contains('"'), apply_rules(padded, "opening quote", "closing quote")
    ).otherwise(padded)
    padded = apply_rules(padded, "other marks")
    padded = when(text.contains("'"), apply_rules(padded, "clitics")).otherwise(padded)
    first_chars = "".join(prefix[0] for prefix, _ in CONTRACTIONS)
    prefix_pattern = "|".join(
        f"{prefix}(?={suffix}(?![^ ]))" for prefix, suffix in CONTRACTIONS
    )
    padded = regexp_replace(
        concat(lit(" "), padded), f" (?i)(?=[{first_chars}])(?:{prefix_pattern})", "$0 "
    )
    return array_remove(split(padded, " "), "")


def drop_null_tokens(tokens: Column | str) -> Column:
    """Remove nulls from a token array. A null array returns ``[]``."""
    return coalesce(array_compact(tokens), array().cast("array<string>"))


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Spark's plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def trim_marks(token: Column | str) -> Column:
    """Strip ASCII punctuation from both ends of a token. A punctuation-only token becomes empty."""
    return btrim(token, lit(string.punctuation))


def strip_punctuation(tokens: Column | str) -> Column:
    """Apply :func:`trim_marks` to every token in an array."""
    return transform(tokens, trim_marks)


def remove_stopwords(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove exact matches of ``stop_words`` and ``SYMBOL_STOPWORDS``, preserving order and duplicates."""
    # Parsing one SQL list is much cheaper than building a literal per word, and hex needs no escaping.
    stop_words_sql = ", ".join(
        f"string(X'{word.encode().hex()}')"
        for word in sorted({*stop_words, *SYMBOL_STOPWORDS})
    )
    return call_function(
        "filter", tokens, expr(f"token -> token NOT IN ({stop_words_sql})")
    )
