"""Text preprocessing: convert raw text into normalized terms for the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from topicloom.functions.stemming import stem_tokens
from topicloom.functions.tokens import (
    lower_case,
    remove_stopwords,
    strip_punctuation,
    tokenize,
    trim_marks,
)
from topicloom.operators.joins import BROADCAST_LIMIT_KEY, fits_broadcast

# The common English stop list of 179 words: function words, contractions and their fragments.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is
are was were be been being have has had having do does did doing a an the and but if or because as until
while of at by for with about against between into through during before after above below to from up
down in out on off over under again further then once here there when where why how all any both each
few more most other some such no nor not only own same so than too very s t can will just don should now
you're you've you'll you'd she's it's that'll don't should've d ll m o re ve y ain ma aren aren't couldn
couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't mightn mightn't mustn
mustn't needn needn't shan shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn wouldn't
""".split()


def collect_stop_words(stop_words: DataFrame, list_name: str = "english") -> list[str]:
    """Collect one stop list from a ``word, list_name`` table, for use as a literal in expressions.

    The list is sent to every task, so its size is first checked against the broadcast limit.
    """
    words = stop_words.filter(col("list_name") == list_name).select("word").distinct()
    if not fits_broadcast(words):
        raise ValueError(
            f"stop list {list_name!r} is larger than {BROADCAST_LIMIT_KEY} allows"
        )
    return sorted(row.word for row in words.collect())


def normalize_terms(
    docs: DataFrame,
    stop_words: Sequence[str],
    *,
    lowercase: bool = False,
    drop_empty: bool = False,
    stop_before_stem: bool = False,
    tokens: str | None = None,
) -> DataFrame:
    """Replace ``text`` with ``terms``: tokenize, trim, stem, and then remove stop words.

    This order has three side effects that stored models depend on, and each flag disables one: short
    capitalised stop words are kept (``We``), punctuation-only tokens become the empty term, and
    stop words changed by stemming are kept (``has`` as ``ha``). Set ``tokens`` to read a
    pre-tokenized column instead of the text.
    """
    clean_token = (
        (lambda token: lower_case(trim_marks(token))) if lowercase else trim_marks
    )
    words = transform(tokens or tokenize("text"), clean_token)
    excluded_words = ["", *stop_words] if drop_empty else stop_words
    if stop_before_stem:
        terms = stem_tokens(remove_stopwords(words, excluded_words))
    else:
        terms = remove_stopwords(stem_tokens(words), excluded_words)
    return docs.withColumn("terms", terms).drop("text")


def clean_terms(docs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Apply :func:`normalize_terms` with all three flags enabled."""
    return normalize_terms(
        docs, stop_words, lowercase=True, drop_empty=True, stop_before_stem=True
    )


def stem_families(docs: DataFrame) -> DataFrame:
    """Count the occurrences, surface forms and documents of each stem in ``doc_id, text``, and find its top form."""
    forms = array_remove(strip_punctuation(tokenize("text")), "")
    stemmed = docs.select(forms.alias("forms")).withColumn(
        "stems", stem_tokens("forms")
    )
    # Append each document's distinct stems with a null form; these extra rows give the document frequency.
    stem_form_pairs = arrays_zip(concat("stems", array_distinct("stems")), "forms")
    form_count = when(isnotnull("form"), col("count"))
    return (
        stemmed.select(inline(stem_form_pairs).alias("stem", "form"))
        .groupBy("stem", "form")
        .count()
        .groupBy("stem")
        .agg(
            F.sum(form_count).alias("n"),
            count("form").alias("n_forms"),
            (F.sum("count") - F.sum(form_count)).alias("n_docs"),
            min_by("form", struct(-coalesce(form_count, lit(0)), "form")).alias(
                "top_form"
            ),
        )
    )


def profile_terms(docs: DataFrame, by: str) -> DataFrame:
    """Count the lines, terms and vocabulary of each ``by`` group, in one pass over ``terms``."""
    is_line_start = coalesce("pos", lit(0)) == 0
    term_stats = (
        docs.select(by, size("terms").alias("length"), posexplode_outer("terms"))
        .groupBy(by, col("col").alias("term"))
        .agg(
            count("col").alias("occurrences"),
            count_if(is_line_start).alias("lines"),
            F.max("length").cast("bigint").alias("length"),
        )
    )
    return term_stats.groupBy(by).agg(
        F.sum("lines").alias("n_lines"),
        F.sum(when(isnull("term"), col("lines")).otherwise(0)).alias("n_termless"),
        F.sum("occurrences").alias("n_terms"),
        count("term").alias("n_distinct"),
        count_if(col("occurrences") == 1).alias("n_once"),
        F.max("length").alias("max_terms"),
    )
