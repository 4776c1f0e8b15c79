"""Helpers that read the input tables and convert them to the schemas the operators expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from topicloom.functions.tokens import drop_null_tokens
from topicloom.operators.terms import normalize_terms, collect_stop_words
from topicloom.operators.tfidf import apply_tfidf
from topicloom.runtime import checkpoint, distinct_rows, repartition_if_needed
from topicloom.sources.buckets import current_files, put_files
from topicloom.sources.tables import read_table

# Default training cutoff: frozen models are fitted on data that arrived before this date.
CUTOFF = "2025-03-01"


def is_new(timestamp_col: str = "added_at", cutoff: str = CUTOFF) -> Column:
    """Return a predicate for rows that arrived on or after the cutoff."""
    return col(timestamp_col) >= lit(cutoff).cast("timestamp_ntz")


def english_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the English stop words from the ``stop_words`` table."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def distinct_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``line_id`` and ``columns`` from ``corpus_lines``, deduplicating redelivered lines."""
    return distinct_rows(
        read_table(spark, data_dir, "corpus_lines").select("line_id", *columns),
        "line_id",
    )


def line_terms(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``line_id``, ``columns`` and the normalized ``terms`` of each distinct line."""
    lines = distinct_lines(spark, data_dir, *columns, "text")
    return normalize_terms(lines, english_stop_words(spark, data_dir))


def lines_as_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return :func:`line_terms` keyed by ``doc_id``, checkpointed because models read it several times."""
    return checkpoint(
        line_terms(spark, data_dir, *columns).withColumnRenamed("line_id", "doc_id")
    )


def raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text`` from the ``documents`` table."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def with_tokens_as_terms(df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with a ``terms`` column holding the non-null tokens, without normalization."""
    return df.withColumn("terms", drop_null_tokens("tokens")).drop("tokens")


def token_documents(
    spark: SparkSession, data_dir: str, *columns: str | Column, as_stored: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``columns`` and ``terms`` from ``token_docs``.

    Repartitions if needed. Set ``as_stored`` to skip this for operators that do their own partitioning.
    """
    docs = read_table(spark, data_dir, "token_docs")
    docs = docs if as_stored else repartition_if_needed(docs, "doc_id")
    return with_tokens_as_terms(docs.select("doc_id", *columns, "tokens"))


def old_and_new_documents(
    spark: SparkSession,
    data_dir: str,
    *columns: str | Column,
    cutoff: str = CUTOFF,
    as_stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`token_documents` into those added before the cutoff and those added on or after it."""
    docs = token_documents(
        spark,
        data_dir,
        *columns,
        is_new(cutoff=cutoff).alias("is_new"),
        as_stored=as_stored,
    )
    return docs.filter("NOT is_new").drop("is_new"), docs.filter("is_new").drop(
        "is_new"
    )


def searches_as_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``saved_searches`` as ``doc_id, terms``."""
    searches = read_table(spark, data_dir, "saved_searches")
    return with_tokens_as_terms(searches.withColumnRenamed("search_id", "doc_id"))


def search_weights(spark: SparkSession, data_dir: str, idf: DataFrame) -> DataFrame:
    """Compute TF-IDF weights (``search_id, term, weight``) for the saved searches using a corpus's ``idf``."""
    weights = apply_tfidf(searches_as_documents(spark, data_dir), idf)
    return checkpoint(
        weights.select(col("doc_id").alias("search_id"), "term", "weight")
    )


def unpack_files(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the latest version of each file in ``stored_files`` to ``<output_dir>/files`` and return that path."""
    put_files(
        current_files(read_table(spark, data_dir, "stored_files")),
        f"{output_dir}/files",
    )
    return f"{output_dir}/files"


def split_into_loads(
    log_df: DataFrame, order_col: str, max_batches: int = 3
) -> list[DataFrame]:
    """Split a log by ``order_col`` into at most ``max_batches`` consecutive batches of roughly equal size."""
    quantiles = [i / max_batches for i in range(1, max_batches)]
    bounds = sorted(
        set(log_df.agg(percentile_approx(order_col, quantiles)).first()[0] or [])
    )
    above_bounds = [
        lit(True),
        *[col(order_col) > bound for bound in bounds],
        lit(False),
    ]
    return [
        log_df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in zip(above_bounds, above_bounds[1:])
    ]
