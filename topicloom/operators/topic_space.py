"""Nearest-neighbor search, clustering and classification on unit ``direction`` vectors in topic space."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from topicloom.functions.arrays import Batches, to_matrix, top_k_per_row
from topicloom.functions.topics import ConvergenceError, unit_rows
from topicloom.operators.joins import salted_join
from topicloom.operators.lsi import TopicModel
from topicloom.operators.ordering import top_per_group
from topicloom.runtime import checkpoint, partition_by

# Query vectors are broadcast if they fit in one page. Otherwise each page is cogrouped with each block of items.
PROBES_PER_PAGE = 2048
ITEMS_PER_BLOCK = 8192

# Clustering has converged once at most UNSETTLED_SHARE of the rows would gain over MIN_IMPROVEMENT by reassignment.
MIN_IMPROVEMENT = 0.01
UNSETTLED_SHARE = 0.01
MAX_ADJUSTMENTS = 100


def find_nearest_neighbors(
    queries: DataFrame,
    query_key: str,
    items: DataFrame,
    item_key: str,
    top_k: int,
    scale: np.ndarray | float = 1.0,
) -> DataFrame:
    """Return the ``top_k`` items by cosine similarity ``score`` for each query, with their ``rank``.

    Items are scored within their partitions, and each batch emits only its top matches. ``scale``
    multiplies the topic dimensions of both sides before they are compared.
    """
    candidates = _scan_similar_pairs(
        queries,
        query_key,
        items,
        item_key,
        lambda scores: top_k_per_row(scores, top_k),
        scale,
    )
    ranked = top_per_group(candidates, [query_key], [desc("score"), item_key], top_k)
    return ranked.select(query_key, "rank", item_key, "score")


def related_terms(model: TopicModel, terms: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` most similar other terms for each distinct ``term`` in the model's vocabulary.

    A term's vector is its loadings scaled by the topics' singular values.
    """
    vectors = model.terms.selectExpr("term", "loadings AS direction")
    queries = salted_join(vectors, terms, ["term"], "term")
    items = vectors.withColumnRenamed("term", "other_term")
    neighbors = find_nearest_neighbors(
        queries, "term", items, "other_term", top_k + 1, model.sigmas
    ).filter("term != other_term")
    return top_per_group(neighbors, ["term"], [desc("score"), "other_term"], top_k)


def classify(labelled: DataFrame, docs: DataFrame, label_col: str) -> DataFrame:
    """Predict each document's label by nearest centroid, returning ``doc_id, predicted``.

    A document without a direction gets the most frequent label. Without any training rows the
    prediction is null.
    """
    per_label = labelled.groupBy(col(label_col).alias("predicted"))
    centroids = checkpoint(
        per_label.agg(_sum_directions().alias("direction"), count("*").alias("n"))
    )
    majority_label = centroids.selectExpr(
        "min_by(predicted, struct(-n, predicted))"
    ).first()[0]
    candidates = _scan_similar_pairs(
        centroids,
        "predicted",
        docs,
        "doc_id",
        lambda scores: top_k_per_row(scores.T, 1)[::-1],
    )
    best_matches = top_per_group(
        candidates, ["doc_id"], [desc("score"), "predicted"], 1
    ).filter("score != 0")
    predicted = coalesce("predicted", lit(majority_label)).alias("predicted")
    return (
        docs.select("doc_id")
        .join(best_matches, "doc_id", "left")
        .select("doc_id", predicted)
    )


def cluster(docs: DataFrame, n_clusters: int) -> DataFrame:
    """Add a zero-based ``cluster_id`` and the cosine similarity ``score`` to the cluster centroid.

    Spherical k-means provides the initial centroids. They are refined until the assignments converge
    and no cluster is empty (unless there are too few distinct directions); failure to converge raises
    ``ConvergenceError``. Rows with a zero vector get null in both columns and in ``direction``.
    """
    has_direction = (array_max("direction") > 0) | (array_min("direction") < 0)
    docs = checkpoint(
        docs.withColumn("direction", when(has_direction, col("direction")))
    )
    valid_docs = docs.filter(isnotnull("direction"))
    unclustered = docs.filter(isnull("direction")).withColumns(
        {"cluster_id": lit(None).cast("int"), "score": lit(None).cast("double")}
    )
    if valid_docs.isEmpty():
        return unclustered
    kmeans = KMeans(
        k=n_clusters, distanceMeasure="cosine", maxIter=15, tol=1e-3, seed=0
    )
    initial_model = kmeans.fit(
        valid_docs.select(array_to_vector(col("direction")).alias("features"))
    )
    centroids = np.array(initial_model.clusterCenters())
    for _ in range(MAX_ADJUSTMENTS + n_clusters - len(centroids)):
        assigned, centroids = _assign_clusters(valid_docs, centroids)
        misassigned_ratio, worst_score, worst_doc_id = assigned.agg(
            avg((col("best") - col("score") > MIN_IMPROVEMENT).cast("double")),
            F.min("score"),
            min_by("doc_id", struct("score", "doc_id")),
        ).first()
        if len(centroids) < n_clusters and worst_score < 1 - 1e-12:
            new_centroid = (
                valid_docs.filter(col("doc_id") == worst_doc_id).first().direction
            )
            centroids = np.vstack([centroids, new_centroid])
        elif misassigned_ratio <= UNSETTLED_SHARE:
            return assigned.drop("best").unionByName(unclustered)
    raise ConvergenceError(
        f"after {MAX_ADJUSTMENTS} adjustments, {misassigned_ratio:.1%} of the rows fit another cluster"
    )


def _sum_directions() -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(col("direction"))))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of unit rows, rounded so that identical rows tie regardless of position."""
    return np.round(left @ right.T, 12)


def _assign_clusters(
    docs: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign rows to their nearest centroid and score them against the recomputed centroids."""

    def find_nearest_centroid(directions: pa.Array) -> pa.Array:
        return pa.array(
            _cosine_similarities(to_matrix(directions), centroids).argmax(axis=1)
        )

    nearest_id = arrow_udf(find_nearest_centroid, "bigint")("direction")
    non_empty_ids, vector_sums = zip(
        *sorted(docs.groupBy(nearest_id).agg(_sum_directions()).collect())
    )
    new_centroids = unit_rows(np.array(vector_sums))

    def score_assignments(directions: pa.Array) -> pa.Array:
        cluster_ids = np.searchsorted(
            non_empty_ids, find_nearest_centroid(directions).to_numpy()
        ).astype(np.int32)
        similarities = _cosine_similarities(to_matrix(directions), new_centroids)
        columns = [
            cluster_ids,
            similarities[np.arange(len(cluster_ids)), cluster_ids],
            similarities.max(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["cluster_id", "score", "best"])

    assignment = arrow_udf(
        score_assignments, "struct<cluster_id:int,score:double,best:double>"
    )("direction")
    return (
        docs.withColumn("fit", assignment).select(*docs.columns, "fit.*"),
        new_centroids,
    )


def _scan_similar_pairs(
    queries: DataFrame,
    query_key: str,
    items: DataFrame,
    item_key: str,
    select_pairs: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    scale: np.ndarray | float = 1.0,
) -> DataFrame:
    """Return the pairs chosen by ``select_pairs`` from the similarity matrix of each query page and item block."""
    queries = checkpoint(queries.select(query_key, "direction"))
    items = items.select(item_key, "direction")
    schema = (
        StructType([queries.schema[query_key], items.schema[item_key]])
        .add("score", "double")
        .toNullable()
    )

    def score_block(page: pa.Table, block: pa.Table) -> pa.Table:
        if not len(page) or not len(block):
            return pa.table(
                [page[query_key][:0], block[item_key][:0], np.zeros(0)], schema.names
            )
        page, block = page.sort_by(query_key), block.sort_by(item_key)
        scores = _cosine_similarities(
            *(unit_rows(to_matrix(side["direction"]) * scale) for side in (page, block))
        )
        query_indices, item_indices = select_pairs(scores)
        columns = [
            page[query_key].take(query_indices),
            block[item_key].take(item_indices),
            scores[query_indices, item_indices],
        ]
        return pa.table(columns, schema.names)

    n_pages = math.ceil(queries.count() / PROBES_PER_PAGE)
    if n_pages <= 1:
        broadcast_queries = items.sparkSession.sparkContext.broadcast(queries.toArrow())

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield from score_block(
                    broadcast_queries.value, pa.table(batch)
                ).to_batches()

        return items.mapInArrow(score_batches, schema)
    items = checkpoint(items)
    n_blocks = items.count() // ITEMS_PER_BLOCK + 1

    def group_by_page_and_block(
        df: DataFrame, page_expr: str, block_expr: str
    ) -> GroupedData:
        keyed = df.selectExpr("*", f"{page_expr} AS page", f"{block_expr} AS block")
        return partition_by(keyed, "page", "block").groupBy("page", "block")

    pages = group_by_page_and_block(
        queries,
        f"pmod(xxhash64({query_key}), {n_pages})",
        f"explode(sequence(0L, {n_blocks - 1}))",
    )
    blocks = group_by_page_and_block(
        items,
        f"explode(sequence(0L, {n_pages - 1}))",
        f"pmod(xxhash64({item_key}), {n_blocks})",
    )
    return pages.cogroup(blocks).applyInArrow(score_block, schema)
