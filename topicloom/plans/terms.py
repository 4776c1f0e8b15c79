"""Plans for each text preprocessing step, and reports on the resulting terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from topicloom import jobs
from topicloom.functions import stemming, tokens
from topicloom.operators import sentences, terms
from topicloom.plans import inputs
from topicloom.runtime import checkpoint, resolve_output_dir, repartition_if_needed
from topicloom.sources.tables import read_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct line into ``tokens``, with clitics and punctuation as separate tokens."""
    lines = inputs.distinct_lines(spark, data_dir, "text")
    return lines.select("line_id", tokens.tokenize("text").alias("tokens"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim ASCII punctuation from each token in the tokenized corpus; ``n_changed`` counts the modified tokens."""
    changed_tokens = F.filter("terms", lambda token: tokens.trim_marks(token) != token)
    return inputs.token_documents(spark, data_dir).select(
        "doc_id",
        tokens.strip_punctuation("terms").alias("tokens"),
        size(changed_tokens).alias("n_changed"),
    )


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Porter ``stems`` of each document in the tokenized corpus, preserving token order."""
    docs = inputs.token_documents(spark, data_dir)
    return docs.select("doc_id", stemming.stem_tokens("terms").alias("stems"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from the tokenized corpus; ``n_removed`` counts the removals per document.

    Single lowercase letters, digits and punctuation marks are also removed. Matching is exact and case-sensitive.
    """
    filtered_tokens = tokens.remove_stopwords(
        "terms", inputs.english_stop_words(spark, data_dir)
    )
    docs = inputs.token_documents(spark, data_dir).withColumn("tokens", filtered_tokens)
    return docs.select(
        "doc_id", "tokens", (size("terms") - size("tokens")).alias("n_removed")
    )


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``terms`` of each distinct line, normalized exactly as in the vectorization jobs."""
    return inputs.line_terms(spark, data_dir)


def normalize_terms_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's ``terms`` in lowercase, with all empty terms and stop words removed.

    Prefer this for new pipelines; :func:`normalize_terms` remains compatible with existing saved models.
    """
    lines = inputs.distinct_lines(spark, data_dir, "text")
    return terms.clean_terms(lines, inputs.english_stop_words(spark, data_dir))


def stem_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stemmer by reporting how many surface forms in the raw documents map to each stem.

    Counts occurrences, surface forms and documents per stem. ``top_form`` is the most frequent surface
    form, for use as the stem's display label.
    """
    return terms.stem_families(inputs.raw_documents(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's line count, term count and vocabulary size to estimate the size of its model.

    ``n_termless`` counts lines with no terms, which get no vector; ``n_once`` counts terms seen once in the source.
    """
    return terms.profile_terms(
        inputs.line_terms(spark, data_dir, "source_id"), "source_id"
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sentence boundary model on the raw documents and split them into numbered sentences."""
    docs = inputs.raw_documents(spark, data_dir)
    return sentences.split_sentences(
        docs, checkpoint(sentences.fit_boundaries(docs))
    ).drop("n_sentences")


def vectorize_sentences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Split the articles into sentences and write a vector for each, with one topic model per five-sentence chunk.

    ``model`` is the path to a saved sentence boundary model. If omitted, one is fitted on ``articles`` and
    ``split_samples`` and saved to ``<output>/model``.
    """
    output_dir = resolve_output_dir(spark, output, "vectorize_sentences")
    articles = read_table(spark, data_dir, "articles")
    if not model:
        model = f"{output_dir}/model"
        samples = read_table(spark, data_dir, "split_samples")
        sentences.BoundaryModel.fit(
            repartition_if_needed(articles, "doc_id"),
            repartition_if_needed(samples, "sample_id"),
        ).save(model)
    return jobs.vectorize_prose(
        articles, model, output_dir, inputs.english_stop_words(spark, data_dir)
    )
