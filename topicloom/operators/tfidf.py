"""TF-IDF over documents with the schema ``doc_id, terms``.

A model is a plain table with one row per term, so saving it is a Parquet write and applying it
is a join. With ``by``, a separate model is fitted for each group of documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log2,
    posexplode_outer,
    sort_array,
    split,
    sqrt,
    when,
)

from topicloom.operators.joins import select_most_frequent, lookup_join
from topicloom.runtime import checkpoint, partition_by, shuffle_partition_count

IDF_SCHEMA = "term string, df bigint, n_docs bigint, idf double"

# A partial broadcast of the model is only worthwhile if it covers at least this fraction of lookups.
_MIN_BROADCAST_COVERAGE = 0.5
# ASCII unit separator, used to delimit a document's terms during the shuffle.
_SEPARATOR = "\x1f"
# Colocating documents skews partition sizes, so the shuffle partition count is scaled by this factor.
_PARTITION_MULTIPLIER = 4


def term_counts(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term`` with its count ``tf``, keeping other columns.

    Counts are computed as run lengths in each document's sorted terms, which avoids a shuffle.
    """
    passthrough_cols = docs.drop("terms").columns
    return (
        _with_run_ends(docs)
        .select("*", posexplode_outer("ends").alias("run", "stop"))
        .filter(isnotnull("stop"))
        .select(
            *passthrough_cols,
            expr("terms[stop - 1] AS term"),
            expr("stop - nvl(get(ends, run - 1), 0L) AS tf")
        )
    )


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute the unsmoothed base-2 inverse document frequency, which is 0 for a term in every document."""
    return log2(n_docs / doc_freq)


def fit_idf(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a ``term, df, n_docs, idf`` model. Documents without terms count towards ``n_docs``."""
    doc_freqs = (
        docs.select(*by, explode(array_distinct("terms")).alias("term"))
        .groupBy(*by, "term")
        .agg(count("*").alias("df"))
    )
    if by:
        group_sizes = checkpoint(docs.groupBy(*by).agg(count("*").alias("n_docs")))
        model = lookup_join(doc_freqs, group_sizes, by, "n_docs")
    else:
        model = doc_freqs.withColumn("n_docs", lit(docs.count()).cast("bigint"))
    return model.withColumn("idf", idf(col("n_docs"), col("df")))


def apply_tfidf(
    docs: DataFrame,
    model: DataFrame,
    by: Sequence[str] = (),
    colocate_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document and weighted term, with ``term, tf, weight`` in place of ``terms``.

    Weights are ``tf * idf``, L2-normalized per document. Out-of-vocabulary terms and terms with
    zero IDF are dropped. Each document is shuffled once, as one compact row; if the model is small
    enough to broadcast, that is the only shuffle. For a larger model, the most frequent terms are
    still broadcast and only the remaining terms go through a shuffle join, which reads ``docs``
    a second time.

    The shuffle key is ``colocate_by`` if given, otherwise ``doc_id``, so later aggregations on those
    columns need no extra shuffle. Rows with the same ``doc_id`` must have the same ``colocate_by`` values.
    """
    nonzero_idf = model.filter(col("idf") > 0).select(*by, "term", "df", "idf")
    counts = term_counts(_partition_documents(docs, colocate_by))
    frequent_terms, coverage = select_most_frequent(nonzero_idf, "df")
    if coverage == 1:
        weighted = counts.join(broadcast(frequent_terms), [*by, "term"])
    elif coverage >= _MIN_BROADCAST_COVERAGE:
        weighted = _counts_with_idf(
            docs, nonzero_idf, frequent_terms, [*by, "term"], colocate_by
        )
    else:
        weighted = lookup_join(counts, nonzero_idf, [*by, "term"], "df")
        weighted = _partition_rows(weighted, colocate_by) if colocate_by else weighted
    raw_weight = col("tf") * col("idf")
    l2_norm = sqrt(
        F.sum(raw_weight**2).over(Window.partitionBy("doc_id", *colocate_by))
    )
    return weighted.select(*counts.columns, (raw_weight / l2_norm).alias("weight"))


def tfidf(
    docs: DataFrame, by: Sequence[str] = (), colocate_by: Sequence[str] = ()
) -> DataFrame:
    """Fit a model on ``docs`` and apply it to them. ``docs`` is read more than once."""
    return apply_tfidf(docs, checkpoint(fit_idf(docs, by)), by, colocate_by)


def colocated_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions used for weights partitioned by ``colocate_by``."""
    return _PARTITION_MULTIPLIER * shuffle_partition_count(spark)


def _with_run_ends(docs: DataFrame) -> DataFrame:
    """Sort each document's ``terms`` and add ``ends``, the end offset of each run of equal terms."""
    run_ends = "array_compact(transform(terms, (term, i) -> if(term = get(terms, i + 1), null, i + 1)))"
    return docs.withColumn("terms", sort_array("terms")).withColumn(
        "ends", expr(run_ends)
    )


def _partition_rows(df: DataFrame, colocate_by: Sequence[str]) -> DataFrame:
    return (
        df.repartition(colocated_partition_count(df.sparkSession), *colocate_by)
        if colocate_by
        else partition_by(df, "doc_id")
    )


def _partition_documents(docs: DataFrame, colocate_by: Sequence[str]) -> DataFrame:
    """Repartition whole documents and sort their ``terms``.

    In a shuffled array, each element's offset and padding take more space than the term itself. The
    terms are therefore serialized as one delimited string, unless that would not round-trip.
    """
    unpacked_terms = split("_joined", _SEPARATOR)
    packed = (
        docs.withColumn("terms", sort_array("terms"))
        .withColumn("_joined", array_join("terms", _SEPARATOR))
        .withColumn("_joined", when(unpacked_terms == col("terms"), col("_joined")))
        .withColumn("terms", when(isnull("_joined"), col("terms")))
    )
    return (
        _partition_rows(packed, colocate_by)
        .withColumn("terms", coalesce(unpacked_terms, "terms"))
        .drop("_joined")
    )


def _counts_with_idf(
    docs: DataFrame,
    model: DataFrame,
    frequent_terms: DataFrame,
    join_keys: list[str],
    colocate_by: Sequence[str],
) -> DataFrame:
    """Return :func:`term_counts` with ``idf``, partitioned by document, broadcasting only ``frequent_terms``.

    Only the remaining terms go through a shuffle join. Each is unioned back as an extra row for its
    document, holding the occurrences of that term and its IDF.
    """
    frequent_terms = broadcast(frequent_terms.select(*join_keys, "idf"))
    rare_counts = (
        term_counts(docs)
        .join(frequent_terms, join_keys, "left")
        .filter(isnull("idf"))
        .drop("idf")
    )
    rare_with_idf = lookup_join(rare_counts, model, join_keys, "df").select(
        *docs.drop("terms").columns,
        expr("array_repeat(term, int(tf)) AS terms"),
        expr("idf AS rare_idf")
    )
    partitioned = _partition_documents(
        docs.unionByName(rare_with_idf, allowMissingColumns=True), colocate_by
    )
    counts = term_counts(partitioned).join(frequent_terms, join_keys, "left")
    return counts.withColumn("idf", coalesce("idf", "rare_idf")).filter(
        isnotnull("idf")
    )
