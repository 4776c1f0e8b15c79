"""Classify URLs as allowed or blocked using explicit rules, falling back to the words in the URL.

Names such as ``bestonlinecasino`` are segmented into words with the Viterbi algorithm under a unigram
model. A multinomial naive Bayes classifier then scores the words of the host and path.
"""

import html
import math
import string
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    crc32,
    explode,
    expr,
    left,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    split,
    substring,
    translate,
    unhex,
    when,
)

from topicloom.operators.joins import broadcast_if_small, broadcast_limit, lookup_join
from topicloom.runtime import checkpoint

# Maximum length of an out-of-vocabulary word. Longer known words are looked up by a prefix of this length.
MAX_WORD_LETTERS = 24
# Number of feature hashing buckets for naive Bayes. Bounds the model size regardless of the input.
NUM_HASH_BUCKETS = 1 << 20

# Words that indicate gambling, pornography, online pharmacies, spam, tracking and piracy.
BLOCKED_WORDS = (
    "casino casinos poker bet bets betting gambling jackpot roulette slots lottery "
    "adult porn porno xxx sex escort escorts nude "
    "viagra cialis pills payday spam scam phishing malware ads adserver popunder clickbait warez keygen"
).split()
# Common words in host names and paths, some of which contain a blocked word as a substring.
COMMON_WORDS = (
    "www com org net edu gov html php index blog news wiki docs shop store forum mail web site page home "
    "best free cheap online top buy win play live daily world city county council school university "
    "book books music video sport sports travel health food game games farm track example "
    "alphabet better between diabetes essex middlesex sussex downloads roads threads leads reads spills"
).split()

_LETTERS_PATTERN = r"\p{L}+"
# Matches a maximal run of letters that is not followed by another host name label.
_WORD_PATTERN = r"(?<!\p{L})\p{L}++(?!\d*+\.\p{L})"
# Matches comments, non-rendered elements and tags, including those truncated by the end of the page.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*+>|\z)"
    r"""|[a-z/!?](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?)"""
)
# Approximate memory footprint of one word and its cost in a Python dict.
_BYTES_PER_ENTRY = 200


class UrlRule(NamedTuple):
    """A rule that assigns a ``verdict`` (allow or block) to a host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Unigrams:
    """A unigram model. ``costs`` holds negative log probabilities as a dict or a ``word, cost`` DataFrame.

    :meth:`with_words` supports both forms. :meth:`segment` and :meth:`cost` require the dict.
    """

    costs: dict[str, float] | DataFrame
    unknown_cost: float

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        seeds: Sequence[str] = (*BLOCKED_WORDS, *COMMON_WORDS),
        host: str | None = None,
    ) -> "Unigrams":
        """Fit a DataFrame-backed model on the ``text`` column, with no vocabulary limit or frequency cutoff.

        Pseudocounts totalling 10% of the word count are divided equally among the ``seeds``. A site name
        is not counted when it is part of a host name in the text or of the row's own ``host`` column.
        Otherwise a site could prevent its name from being segmented just by mentioning it.
        """
        host_words = _extract_words(coalesce(host or lit(None), lit("")))
        word_col = explode(
            regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
        ).alias("word")
        words = texts.withColumn("own_names", host_words).select("own_names", word_col)
        words = words.filter("NOT array_contains(own_names, word)").select("word")
        seed_array = lit(list(seeds)).cast("array<string>")
        seed_rows = texts.sparkSession.range(1).select(
            explode(seed_array).alias("word"), lit(0)
        )
        counts = checkpoint(
            words.withColumn("n", lit(1))
            .union(seed_rows)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        n_words = counts.agg(F.sum("n")).first()[0] or 0
        pseudocount = max(n_words / 10 / max(len(seeds), 1), 1.0)
        total = n_words + pseudocount * len(set(seeds)) + 1
        count = col("n") + when(col("word").isin(list(seeds)), pseudocount).otherwise(0)
        return cls(
            counts.select("word", log(total / count).alias("cost")), math.log(total)
        )

    def segment(self, name: str) -> list[str]:
        """Return the most likely segmentation. Each letter makes an unknown word ten times less likely."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = (end - length for length in self._lengths if length <= end)
            best.append(
                min(
                    (best[start][0] + self.cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        """Return the negative log probability of a word, which may be out of vocabulary."""
        fallback_cost = (
            self.unknown_cost + len(word) * math.log(10)
            if len(word) <= MAX_WORD_LETTERS
            else math.inf
        )
        return self.costs.get(word, fallback_cost)

    def with_words(self, df: DataFrame, url_text: Column) -> DataFrame:
        """Add a ``words`` column by segmenting each run of letters in ``url_text``, which must not be null.

        A DataFrame-backed vocabulary is first filtered to the words that can occur in those runs. These
        are broadcast if small enough and joined to the runs otherwise; the result is the same.
        """
        names = _extract_words(url_text)
        if isinstance(self.costs, dict):
            return df.withColumn(
                "words", self._words_by_broadcast(df.sparkSession, names)
            )
        substrings = _explode_substrings(
            df.select(explode(names).alias("name")).distinct()
        )
        substring_counts = checkpoint(
            substrings.groupBy("piece").agg(F.count("*").alias("n_uses"))
        )
        costs_by_prefix = self.costs.withColumn(
            "piece", substring("word", 1, MAX_WORD_LETTERS)
        )
        vocabulary = checkpoint(
            costs_by_prefix.join(broadcast_if_small(substring_counts), "piece")
        )
        if (
            vocabulary.agg(F.sum(octet_length("word") + _BYTES_PER_ENTRY)).first()[0]
            or 0
        ) > broadcast_limit(df):
            return _with_words_by_join(df, names, vocabulary, self.unknown_cost)
        return Unigrams(
            dict(vocabulary.select("word", "cost").collect()), self.unknown_cost
        ).with_words(df, url_text)

    @cached_property
    def _lengths(self) -> set[int]:
        return {*range(1, MAX_WORD_LETTERS + 1), *map(len, self.costs)}

    def _words_by_broadcast(self, spark: SparkSession, names: Column) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def segment_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segment = lru_cache(100_000)(broadcast_model.value.segment)
            for batch in batches:
                words = [
                    [word for name in row_names for word in segment(name)]
                    for row_names in batch.to_pylist()
                ]
                yield pa.array(words, pa.list_(pa.string()))

        return arrow_udf(segment_batches, "array<string>")(names)


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model. The log odds of blocking are ``prior`` plus the ``evidence`` of each word's bucket."""

    unigrams: Unigrams
    prior: float
    evidence: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, unigrams: Unigrams, smoothing: float = 0.1
    ) -> "UrlModel":
        """Fit the model on ``url, blocked`` rows, ignoring those with a null label.

        ``smoothing`` is divided between the classes in proportion to their size, so that rare words are
        not biased toward the minority class. Unseen words have zero weight.
        """
        segmented = unigrams.with_words(
            labelled.filter("blocked IS NOT NULL"), _host_and_path()
        )
        words = segmented.select("blocked", explode("words").alias("word"))
        class_counts = count_if("blocked"), count_if(~col("blocked"))
        bucket_counts = (
            words.groupBy(crc32("word") % NUM_HASH_BUCKETS).agg(*class_counts).toArrow()
        )
        buckets, blocked, allowed = (
            column.to_numpy() for column in bucket_counts.columns
        )
        evidence = np.zeros(NUM_HASH_BUCKETS)
        if blocked.any() and allowed.any():
            epsilon = smoothing / (blocked.sum() + allowed.sum())
            evidence[buckets] = np.log(blocked / blocked.sum() + epsilon) - np.log(
                allowed / allowed.sum() + epsilon
            )
        n_blocked, n_allowed = labelled.agg(*class_counts).first()
        return cls(unigrams, math.log((n_blocked + 1) / (n_allowed + 1)), evidence)

    def block_probability(self, spark: SparkSession, words: Column) -> Column:
        """Return the probability that a URL with these words should be blocked."""
        broadcast_evidence = spark.sparkContext.broadcast(self.evidence)
        prior = self.prior

        def predict_probability(word_lists: pa.Array) -> pa.Array:
            encoded = word_lists.flatten().dictionary_encode()
            buckets = [
                zlib.crc32(word.encode()) % NUM_HASH_BUCKETS
                for word in encoded.dictionary.to_pylist()
            ]
            weights = broadcast_evidence.value[buckets][encoded.indices.to_numpy()]
            log_odds = prior + np.bincount(
                word_lists.value_parent_indices().to_numpy(), weights, len(word_lists)
            )
            return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

        return arrow_udf(predict_probability, "double")(words)


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(1))


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host up to ``?`` or ``#``."""
    return _url_part(2)


def extract_visible_text() -> Column:
    """Extract the title and visible text from the ``html`` column, unescaping character references."""

    def unescape(texts: pa.Array) -> pa.Array:
        return pa.array(
            (html.unescape(text.as_py() or "") for text in texts), pa.string()
        )

    # Drop overlong numeric references: they are not valid code points, and Python rejects very long integers.
    visible_text = regexp_replace(
        regexp_replace("html", _MARKUP_PATTERN, " "), r"&#\d{100,}+;?", " "
    )
    return arrow_udf(unescape, "string")(visible_text)


def generate_weak_labels(
    urls: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    unigrams: Unigrams | None = None,
) -> DataFrame:
    """Generate ``url, blocked`` training rows for when no labelled data is available.

    A URL is labelled as blocked if one of ``blocked_words`` appears in its host, either as a standalone
    word or after segmentation by ``unigrams``. The default model contains only the blocked and common
    words. Each blocked word is also added as a synthetic host, so that naive Bayes sees all of them.
    """
    spark = urls.sparkSession
    unigrams = unigrams or Unigrams.fit(
        spark.sql("SELECT '' AS text"), (*blocked_words, *COMMON_WORDS)
    )
    blocklist = split(lit(" ".join(blocked_words)), " ")
    seed_urls = (
        spark.range(1)
        .select(explode(blocklist).alias("word"))
        .selectExpr("'://' || word AS url")
    )
    is_blocked = arrays_overlap(concat("words", split(url_host(), "[^a-z]")), blocklist)
    segmented = unigrams.with_words(urls.select("url").union(seed_urls), url_host())
    return segmented.select("url", is_blocked.alias("blocked"))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Classify each row's ``url``, adding ``host, path, words, block_score, rule, verdict``.

    The longest matching rule takes precedence, with ties broken by the longer host and then in favor of
    blocking. If no rule matches, ``rule`` is null and the URL is blocked when its score exceeds 0.5. A URL
    that is null or has no ``://`` gets an empty host and path and is scored by the prior. All rows and
    their other columns are preserved.
    """
    host = col("host")
    path = col("path")
    spark = pages.sparkSession
    rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != "block",
        ),
    )

    def first_match(get_value: Callable[[UrlRule], str], default: Column) -> Column:
        conditions = (
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path)
            for rule in rules
        )
        return coalesce(
            *(
                when(condition, get_value(rule))
                for condition, rule in zip(conditions, rules)
            ),
            default,
        )

    model_verdict = when(col("block_score") > 0.5, "block").otherwise("allow")
    return (
        model.unigrams.with_words(
            pages.withColumns({"host": url_host(), "path": url_path()}),
            _host_and_path(),
        )
        .withColumn("block_score", model.block_probability(spark, col("words")))
        .withColumn(
            "rule",
            first_match(lambda rule: rule.host + rule.path, lit(None).cast("string")),
        )
        .withColumn("verdict", first_match(lambda rule: rule.verdict, model_verdict))
    )


def _with_words_by_join(
    df: DataFrame, names: Column, vocabulary: DataFrame, unknown_cost: float
) -> DataFrame:
    """Segment each distinct name once, then reassemble each row's ``words`` in the order of its ``names``."""
    joined_names = array_join(names, " ")
    address_counts = checkpoint(
        df.groupBy(joined_names.alias("names")).agg(F.count("*").alias("_n_rows"))
    )
    exploded_names = address_counts.withColumn("_address", _sha256("names")).select(
        "_address", "_n_rows", posexplode(split("names", " ")).alias("place", "name")
    )
    segmented = checkpoint(
        _segment_names(
            checkpoint(exploded_names.groupBy("name").count()), vocabulary, unknown_cost
        )
    )
    ordered_words = expr(
        "flatten(sort_array(collect_list(struct(place, words))).words) AS _words"
    )
    words = checkpoint(
        lookup_join(exploded_names, segmented, ["name"], "count")
        .groupBy("_address", "_n_rows")
        .agg(ordered_words)
    )
    joined = lookup_join(
        df.withColumn("_address", _sha256(joined_names)), words, ["_address"], "_n_rows"
    )
    return joined.withColumn("words", col("_words")).drop(
        "_address", "_n_rows", "_words"
    )


def _segment_names(
    names: DataFrame, vocabulary: DataFrame, unknown_cost: float
) -> DataFrame:
    """Segment each ``name`` into ``words`` using the ``vocabulary`` entries that match its substrings."""

    def segment_batch(name_batch: pa.Array, entries: pa.Array) -> pa.Array:
        costs = (
            {entry["word"]: entry["cost"] for entry in name_entries.as_py() or ()}
            for name_entries in entries
        )
        words = [
            Unigrams(name_costs, unknown_cost).segment(name)
            for name, name_costs in zip(name_batch.to_pylist(), costs)
        ]
        return pa.array(words, pa.list_(pa.string()))

    entries_by_prefix = checkpoint(
        vocabulary.groupBy("piece", "n_uses").agg(
            expr("collect_list(struct(word, cost)) AS entries")
        )
    )
    matches = lookup_join(
        _explode_substrings(names), entries_by_prefix, ["piece"], "n_uses"
    ).select("key", explode("entries").alias("entry"))
    entries_by_name = matches.groupBy("key").agg(collect_set("entry").alias("entries"))
    names_with_costs = names.withColumn("key", _sha256("name")).join(
        entries_by_name, "key", "left"
    )
    return names_with_costs.select(
        *names.columns,
        arrow_udf(segment_batch, "array<string>")("name", "entries").alias("words"),
    )


def _explode_substrings(names: DataFrame) -> DataFrame:
    """Return ``key, piece`` rows pairing each name's hash with its substrings of up to ``MAX_WORD_LETTERS``."""
    windows = regexp_extract_all("name", lit(f"(?=(.{{1,{MAX_WORD_LETTERS}}}))."), 1)
    return (
        names.withColumn("key", _sha256("name"))
        .select("key", explode(array_distinct(windows)).alias("window"))
        .select(
            "key",
            "window",
            explode(sequence(lit(1), F.length("window"))).alias("length"),
        )
        .select("key", left("window", "length").alias("piece"))
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_LETTERS_PATTERN), 0)


def _sha256(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _host_and_path() -> Column:
    return concat(url_host(), url_path())


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
