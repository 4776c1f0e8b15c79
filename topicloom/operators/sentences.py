"""Sentence boundary detection trained on the corpus and, optionally, on labelled samples.

Following Kiss and Strunk (2006), counts over raw text identify abbreviations and words that are
capitalised only at the start of a sentence. Each candidate boundary is then assigned one of a few
hundred contexts (the ``situation`` column) based on its punctuation and the words on either side.
Contexts seen in manually segmented samples use learned rules; the rest fall back to heuristics.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    avg,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    translate,
    upper,
    when,
)

from topicloom.functions.tokens import lower_case
from topicloom.operators.joins import salted_join
from topicloom.runtime import checkpoint, partition_by
from topicloom.sources.loads import AppendTable

# An abbreviation must have a trailing period in at least this fraction of its occurrences. Longer words
# must also appear mid-sentence with the period, to exclude ordinary words that often end a sentence.
MIN_DOTTED_RATIO = 0.85
MAX_SHORT_WORD_LENGTH = 4
CONTINUATION_RATIO_THRESHOLD = 0.25
# An ordinary word is also an abbreviation ("no.") if this fraction of its occurrences have a mid-sentence period.
DOUBLING_RATIO_THRESHOLD = 0.1
# An abbreviation can end a sentence if a starter follows this fraction of its dotted occurrences; a title cannot.
CLOSING_RATIO_THRESHOLD = 0.05

_MODEL_SCHEMA = "word string, is_abbreviation boolean, is_closer boolean, is_starter boolean, situation string, ends boolean"
_WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_OPENING_PUNCTUATION = "\"'`([{«“‘„¿¡"
_CLOSING_PUNCTUATION = "\"')]}»”’"

# A segment extends to the next candidate boundary and includes trailing whitespace.
_CANDIDATE_BOUNDARY_PATTERNS = (
    rf"""(?<=[.!?…])["')\]}}»”’]*+[{_WHITESPACE_CLASS}]""",
    r"(?<=[。！？])[。！？」』）]*+",
    r"\n\s*\n",
    r"\z",
)
_SEGMENT_PATTERN = rf"(?s)[^{_WHITESPACE_CLASS}].*?(?![a-z])(?:{'|'.join(_CANDIDATE_BOUNDARY_PATTERNS)})[{_WHITESPACE_CLASS}]*+"


@dataclass(frozen=True)
class BoundaryModel:
    """Word flags (``words``) from :func:`fit_boundaries` and rules (``verdicts``) from :func:`fit_boundary_rules`."""

    words: DataFrame
    verdicts: Mapping[str, bool]

    @classmethod
    def fit(cls, docs: DataFrame, samples: DataFrame) -> "BoundaryModel":
        """Fit the model on raw ``text`` and labelled ``sample_id, sentences`` samples."""
        words = checkpoint(
            fit_boundaries(
                docs.select("text").union(samples.select(array_join("sentences", " ")))
            )
        )
        return cls(words, fit_boundary_rules(samples, words))

    def save(self, path: str) -> "BoundaryModel":
        """Save the model as the latest version at ``path`` and return the reloaded model."""
        spark = self.words.sparkSession
        rules_df = spark.createDataFrame(
            list(self.verdicts.items()), "situation string, ends boolean"
        ).coalesce(1)
        AppendTable(spark, path, _MODEL_SCHEMA).replace(
            self.words.unionByName(rules_df, allowMissingColumns=True)
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoundaryModel":
        """Load the latest model saved at ``path``; raises ``FileNotFoundError`` if there is none."""
        table = AppendTable(spark, path, _MODEL_SCHEMA)
        if not table.loads():
            raise FileNotFoundError(f"no boundary model at {path}")
        model_df = table.read()
        rules = dict(model_df.select("situation", "ends").dropna().collect())
        return cls(model_df.filter("word IS NOT NULL").drop("situation", "ends"), rules)


def fit_boundaries(docs: DataFrame) -> DataFrame:
    """Learn ``word, is_abbreviation, is_closer, is_starter`` from ``text``, keeping only flagged words.

    A starter is a word that is usually lowercase mid-sentence, so its capitalisation signals a new
    sentence. The thresholds are ratios, so they apply to a corpus of any size.
    """
    is_short_or_continued = expr(
        f"length(replace(word, '.')) <= {MAX_SHORT_WORD_LENGTH} OR continued >= {CONTINUATION_RATIO_THRESHOLD} * dotted"
    )
    is_dotted = expr(f"dotted > 1 AND dotted >= {MIN_DOTTED_RATIO} * n")
    is_ambiguous_abbreviation = expr(
        f"continued > 2 AND continued >= {DOUBLING_RATIO_THRESHOLD} * n"
    )
    form_counts = checkpoint(_count_surface_forms(docs))
    words = checkpoint(
        _count_words(form_counts)
        .filter(col("word").rlike(r"\p{L}"))
        .withColumn(
            "is_abbreviation",
            (is_dotted & is_short_or_continued) | is_ambiguous_abbreviation,
        )
        .withColumn("is_starter", expr("opening > 0 AND plain > capital_inside"))
        .filter("is_abbreviation OR is_starter")
    )
    bigrams = form_counts.filter("following IS NOT NULL").filter(
        _is_capitalized(col("following"))
    )
    bigrams = bigrams.select(
        _normalize_word(col("spelling")).alias("word"),
        _normalize_word(col("following")).alias("next_word"),
        "count",
    )
    starter_bigrams = salted_join(
        bigrams,
        words.filter("is_starter").selectExpr("word AS next_word"),
        ["next_word"],
        "word",
    )
    is_closer = f"is_abbreviation AND coalesce(closings, 0) >= {CLOSING_RATIO_THRESHOLD} * dotted AS is_closer"
    word_stats = words.join(
        starter_bigrams.groupBy("word").agg(F.sum("count").alias("closings")),
        "word",
        "left",
    )
    return word_stats.selectExpr("word", "is_abbreviation", is_closer, "is_starter")


def fit_boundary_rules(samples: DataFrame, words: DataFrame) -> dict[str, bool]:
    """Map each context seen at least three times to whether it usually ends a sentence.

    The ``sample_id, sentences`` samples are augmented with upper- and lowercase copies to cover single-case text.
    """

    def non_whitespace_length(text: Column | str) -> Column:
        return length(translate(upper(text), _WHITESPACE_CHARS, ""))

    def append_end_offset(offsets: Column, sentence: Column) -> Column:
        return array_append(
            offsets, element_at(offsets, -1) + non_whitespace_length(sentence)
        )

    text = array_join("sentences", " ")
    augmented = samples.select(
        "sample_id",
        aggregate(array_compact("sentences"), array(lit(0)), append_end_offset).alias(
            "ends"
        ),
        posexplode(array(text, upper(text), lower_case(text))).alias("case", "text"),
    ).select(struct("sample_id", "case").alias("doc_id"), "ends", "text")
    end_offset = F.sum(non_whitespace_length("segment")).over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    labelled = _extract_boundary_contexts(augmented, words).withColumn(
        "is_end", array_contains("ends", end_offset).cast("int")
    )
    context_stats = (
        labelled.filter("NOT is_certain")
        .groupBy("situation")
        .agg(avg("is_end") > 0.5, count("*").alias("n"))
    )
    return dict(context_stats.filter("n >= 3").drop("n").collect())


def split_sentences(
    docs: DataFrame, words: DataFrame, rules: Mapping[str, bool] | None = None
) -> DataFrame:
    """Split text into ``doc_id, sentence_no, n_sentences, sentence``, dropping only whitespace between sentences.

    A blank line always ends a sentence; terminal punctuation is resolved by ``rules``. If no rule matches,
    an abbreviation or initial ends a sentence only before a capitalised starter; a number, ellipsis or
    quoted terminator does unless a lowercase word follows; and any other terminator always does.
    """
    context = col("situation")
    next_token = col("following")
    boundary_contexts, non_boundary_contexts = (
        [key for key, is_end in (rules or {}).items() if is_end == label]
        for label in (True, False)
    )
    is_boundary = (
        when(col("is_certain") | context.isin(boundary_contexts), True)
        .when(context.isin(non_boundary_contexts), False)
        .when(
            col("mark").isin("initial", "title", "closer"),
            _is_capitalized(next_token) & isnotnull("is_starter"),
        )
        .when(
            col("mark").isin("ellipsis", "number", "quoted"),
            ~next_token.rlike(r"^\p{Ll}"),
        )
        .otherwise(True)
    )
    return _join_segments(
        _extract_boundary_contexts(docs.select("doc_id", "text"), words).withColumn(
            "is_boundary", is_boundary
        )
    )


def _extract_boundary_contexts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per ``segment`` with its terminator type (``mark``) and context (``situation``)."""
    last_token = col("last")
    next_token = col("following")
    segment_tail = col("ending")
    candidates = (
        _split_segments(
            partition_by(docs, "doc_id").withColumn("has_case", _is_mixed_case())
        )
        .withColumn(
            "ending",
            regexp_extract(
                "segment",
                rf"(?s)(?:.*[{_WHITESPACE_CLASS}])?([^{_WHITESPACE_CLASS}].*)",
                1,
            ),
        )
        .withColumn("last", _strip_enclosing_chars(segment_tail))
        .withColumns(
            {
                "word": _normalize_word(last_token),
                "next_word": _normalize_word(next_token),
            }
        )
    )
    abbreviations = words.filter("is_abbreviation").select("word", "is_closer")
    starters = words.filter("is_starter").select(
        col("word").alias("next_word"), "is_starter"
    )
    enriched = salted_join(candidates, abbreviations, ["word"], "doc_id", "left")
    enriched = salted_join(enriched, starters, ["next_word"], "doc_id", "left")

    terminator_type = (
        when(last_token.rlike(r"(\.\.|…)$"), "ellipsis")
        .when(segment_tail.rlike(rf"[!?][^!?{_WHITESPACE_CLASS}]"), "quoted")
        .when(~last_token.endswith("."), "stop")
        .when(last_token.rlike(r"\d\.$"), "number")
        .when(
            last_token.rlike(r"^\p{Lu}\.$")
            | (last_token.rlike(r"^\p{L}\.$") & ~col("has_case")),
            "initial",
        )
        .when(col("is_closer"), "closer")
        .when(isnotnull("is_closer") | last_token.rlike(r"^(\p{L}\.){2,}+$"), "title")
        .otherwise("word")
    )
    next_token_type = (
        when(next_token.rlike(r"^\d"), "digit")
        .when(~next_token.rlike(r"^[\p{Lu}\p{Ll}]"), "other")
        .when(~col("has_case"), "letter")
        .otherwise(when(_is_capitalized(next_token), "capital").otherwise("small"))
    )
    features = {
        "name": col("has_case")
        & (col("mark") == "word")
        & last_token.rlike(r"^\p{Lu}\p{Ll}"),
        "enclosed": segment_tail.rlike(r"""\.["')\]}»”’]"""),
        "starter": isnotnull("is_starter"),
    }
    context = concat_ws(
        " ",
        "mark",
        next_token_type,
        *(when(condition, name) for name, condition in features.items()),
    )
    is_certain = next_token.isNull() | segment_tail.rlike(r"\n\s*\n|[。！？]")
    return enriched.withColumn("mark", terminator_type).withColumns(
        {"situation": context, "is_certain": is_certain}
    )


def _count_surface_forms(docs: DataFrame) -> DataFrame:
    """Count each ``spelling`` by whether it ``opens`` a segment and, if it ends one, by the ``following`` word.

    Single-case texts are excluded because they would distort the capitalisation statistics.
    """
    tokens = split(rtrim("segment", lit(" \t\r\n")), r"[ \t\r\n]")
    is_last = expr("place = size(spellings) - 1")
    return (
        _split_segments(docs.select("text").filter(_is_mixed_case()))
        .select("following", tokens.alias("spellings"))
        .select("*", posexplode_outer("spellings").alias("place", "spelling"))
        .groupBy(
            "spelling",
            expr("place = 0 AS opens"),
            when(is_last, col("following")).alias("following"),
        )
        .count()
        .withColumn("spelling", _strip_enclosing_chars(col("spelling")))
    )


def _count_words(form_counts: DataFrame) -> DataFrame:
    token = col("spelling")
    is_first = col("opens")
    is_dotted = token.rlike(r"[^.]\.[,;:]?$")
    features = {
        "n": lit(True),
        "dotted": is_dotted,
        "continued": is_dotted
        & coalesce(col("following").rlike(r"^[\p{Ll}\d]"), token.rlike(r"\.[,;:]$")),
        "opening": is_first,
        "plain": ~_is_capitalized(token),
        "capital_inside": _is_capitalized(token) & ~is_first,
    }
    aggregations = [
        F.sum(condition.cast("int") * col("count")).alias(name)
        for name, condition in features.items()
    ]
    return form_counts.groupBy(_normalize_word(token).alias("word")).agg(*aggregations)


def _join_segments(segments: DataFrame) -> DataFrame:
    documents = segments.groupBy("doc_id").agg(
        sort_array(collect_list(struct("pos", "segment")))["segment"].alias("segments"),
        sort_array(collect_list(when(col("is_boundary"), col("pos") + 1))).alias(
            "ends"
        ),
    )
    start = coalesce(get("ends", col("sentence_no") - 1), lit(0))
    sentence = array_join(F.slice("segments", start + 1, col("end") - start), "")
    return documents.select(
        "*", posexplode_outer("ends").alias("sentence_no", "end")
    ).select(
        "doc_id",
        col("sentence_no").cast("bigint"),
        size("ends").alias("n_sentences"),
        rtrim(sentence, lit(_WHITESPACE_CHARS)).alias("sentence"),
    )


def _split_segments(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``segment``, with its ``pos`` and the ``following`` word."""
    next_segment = get("segments", col("pos") + 1)
    return (
        docs.withColumn(
            "segments", regexp_extract_all("text", lit(_SEGMENT_PATTERN), 0)
        )
        .select("*", posexplode_outer("segments").alias("pos", "segment"))
        .filter(isnotnull("segment"))
        .withColumn(
            "following",
            _strip_enclosing_chars(
                regexp_extract(next_segment, rf"[^{_WHITESPACE_CLASS}]+", 0)
            ),
        )
        .drop("text", "segments")
    )


def _is_mixed_case() -> Column:
    return col("text").rlike(r"\p{Lu}\p{Ll}")


def _strip_enclosing_chars(token: Column) -> Column:
    """Strip surrounding whitespace, quotes and brackets from a token."""
    return btrim(
        token, lit(_WHITESPACE_CHARS + _OPENING_PUNCTUATION + _CLOSING_PUNCTUATION)
    )


def _normalize_word(stripped_token: Column) -> Column:
    return lower_case(rtrim(stripped_token, lit(".!?…,;:")))


def _is_capitalized(stripped_token: Column) -> Column:
    return stripped_token.rlike(r"^\p{Lu}")
