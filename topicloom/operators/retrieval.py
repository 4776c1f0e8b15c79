"""Keyword extraction, indexing and search over ``doc_id, term, weight`` rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from topicloom.operators.joins import salted_join, lookup_join
from topicloom.operators.ordering import desc_rounded, number_rows, top_per_group
from topicloom.operators.tfidf import colocated_partition_count
from topicloom.runtime import checkpoint, partition_by

SHARD_KEY = ("shard", "is_whole")


def document_keywords(weights: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-weighted non-empty terms for each document."""
    non_empty = weights.filter(col("term") != "")
    ranked = top_per_group(
        non_empty, ["doc_id"], [desc_rounded("weight"), "term"], top_k
    )
    return ranked.select("doc_id", "rank", "term", "weight")


def group_keywords(
    docs: DataFrame, weights: DataFrame, by: str, top_k: int
) -> DataFrame:
    """Return each group's ``top_k`` terms by mean weight over all of its documents."""
    group_sizes = checkpoint(docs.groupBy(by).agg(count("*").alias("size")))
    scored = lookup_join(_sum_term_weights(weights, by), group_sizes, [by], "size")
    scored = scored.withColumn("score", col("total") / col("size"))
    ranked = top_per_group(scored, [by], [desc_rounded("score"), "term"], top_k)
    return ranked.select(by, "rank", "term", "score", "n_docs")


def with_shards(docs: DataFrame, by: str) -> DataFrame:
    """Add the ``SHARD_KEY`` columns, which colocate the documents of each group flagged ``is_whole``.

    A group is sharded by ``doc_id`` instead if it has more terms than an average partition, or if it
    shares an id with another group, since rows with the same id are weighted together.
    """
    group_key = struct(by)
    doc_window = Window.partitionBy("doc_id")
    group_sizes = checkpoint(
        partition_by(
            docs.select("doc_id", by, array_size("terms").alias("n_terms")), "doc_id"
        )
        .withColumn(
            "shares_ids",
            F.min(group_key).over(doc_window) != F.max(group_key).over(doc_window),
        )
        .groupBy(by)
        .agg(
            F.sum(greatest("n_terms", lit(1))).alias("_size"),
            bool_or("shares_ids").alias("shares_ids"),
        )
    )
    avg_partition_size = (
        group_sizes.agg(F.sum("_size")).first()[0] or 0
    ) / colocated_partition_count(docs.sparkSession)
    split_groups = group_sizes.filter(
        (col("_size") > avg_partition_size) | col("shares_ids")
    ).select(by, "_size")
    is_whole = isnull("_size") & isnotnull(by)
    shard = when(is_whole, xxhash64(by)).otherwise(xxhash64("doc_id"))
    joined = lookup_join(docs, split_groups, [by], "_size", "left")
    return joined.select(
        *docs.columns, shard.alias("shard"), is_whole.alias("is_whole")
    )


def typicality(docs: DataFrame, weights: DataFrame, by: str) -> DataFrame:
    """Rank each group's documents by cosine similarity to the group centroid.

    If ``weights`` is partitioned by the :func:`with_shards` key, the weights of ``is_whole`` groups are not shuffled.
    """
    if set(SHARD_KEY) <= set(weights.columns):
        term_total = F.sum("weight").over(Window.partitionBy("term", by, *SHARD_KEY))
        colocated = weights.filter("is_whole").withColumn("total", term_total)
        dot_products = _dot_products(colocated, by).union(
            _dot_products(_with_term_totals(weights.filter("NOT is_whole"), by), by)
        )
    else:
        dot_products = _dot_products(_with_term_totals(weights, by), by)
    dot_products = checkpoint(dot_products)
    # The centroid is the sum of the document vectors, so their dot products with it sum to its squared norm.
    centroid_norms = dot_products.groupBy(by).agg(
        sqrt(F.sum("dot")).alias("length"), count("*").alias("size")
    )
    scores = lookup_join(dot_products, checkpoint(centroid_norms), [by], "size").select(
        "doc_id", (col("dot") / col("length")).alias("score")
    )
    scored = (
        docs.select("doc_id", by).join(scores, "doc_id", "left").fillna(0.0, ["score"])
    )
    ranked = number_rows(
        checkpoint(scored), [desc_rounded("score"), "doc_id"], "rank", [by]
    )
    return ranked.withColumn("rank", (col("rank") + 1).cast("int"))


def inverted_index(counts: DataFrame, block_size: int) -> DataFrame:
    """Build each term's ``(doc_id, tf)`` posting list in blocks, so no row or task has to hold a full list."""
    postings = counts.select("term", "doc_id", "tf")
    return (
        number_rows(postings, ["doc_id"], "place", ["term"], total="df")
        .groupBy("term", expr(f"place div {block_size:d}").alias("block_no"), "df")
        .agg(sort_array(collect_list(struct("doc_id", "tf"))).alias("postings"))
    )


def match_scores(weights: DataFrame, queries: DataFrame) -> DataFrame:
    """Compute the cosine similarity ``score`` for each document and query that share a term.

    ``queries`` has columns ``search_id, term, weight`` and should be stored or checkpointed.
    """
    doc_cols = weights.drop("term", "tf", "weight").columns
    query_weights = queries.select(
        "search_id", "term", col("weight").alias("search_weight")
    )
    return (
        salted_join(weights, query_weights, ["term"], "doc_id")
        .groupBy("search_id", *doc_cols)
        .agg(F.sum(col("weight") * col("search_weight")).alias("score"))
    )


def search(weights: DataFrame, queries: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring documents for each query."""
    scores = match_scores(weights.select("doc_id", "term", "weight"), queries)
    ranked = top_per_group(
        scores, ["search_id"], [desc_rounded("score"), "doc_id"], top_k
    )
    return ranked.select("search_id", "rank", "doc_id", "score")


def _with_term_totals(weights: DataFrame, by: str) -> DataFrame:
    return lookup_join(
        weights, checkpoint(_sum_term_weights(weights, by)), [by, "term"], "n_docs"
    )


def _dot_products(weights: DataFrame, by: str) -> DataFrame:
    return weights.groupBy("doc_id", by).agg(
        F.sum(col("weight") * col("total")).alias("dot")
    )


def _sum_term_weights(weights: DataFrame, by: str) -> DataFrame:
    return weights.groupBy(by, "term").agg(
        F.sum("weight").alias("total"), count("*").alias("n_docs")
    )
