"""Compute link counts and connected components from blocks of pairwise comparisons.

Tasks never emit individual linked pairs. Instead, they emit a partial aggregate for each linked
row: its link count within the block and the smallest id it is connected to through those links.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from topicloom.functions.arrays import Batches
from topicloom.operators.joins import lookup_join
from topicloom.runtime import checkpoint

LINK_COUNTS_SCHEMA = "id bigint, root bigint, n_links bigint"
EDGES_PER_TASK = 1_000_000


def summarize_links(
    adjacency: np.ndarray, left: pa.Table, right: pa.Table
) -> pa.RecordBatch:
    """Compute link counts and local roots from the adjacency matrix of two ``id, copies`` tables.

    Each pair must appear in the matrix at most once.
    """
    rows, columns = np.divmod(np.flatnonzero(adjacency), adjacency.shape[1])
    ids, node_indices = np.unique(
        np.concatenate([left["id"], right["id"]]), return_inverse=True
    )
    src = node_indices[rows]
    dst = node_indices[len(left) + columns]
    n_links = np.bincount(src, right["copies"].to_numpy()[columns], len(ids)).astype(
        np.int64
    )
    n_links += np.bincount(dst, left["copies"].to_numpy()[rows], len(ids)).astype(
        np.int64
    )
    roots = ids[_find_component_roots(src, dst, len(ids))]
    return pa.record_batch({"id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def assign_components(
    members_df: DataFrame, distinct_df: DataFrame, link_counts_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to every row, using the link counts of the deduplicated rows.

    ``members_df`` contains each row's ``id`` and content ``digest``, which is null for rows that
    cannot be linked. The materialized ``distinct_df`` contains the smallest ``id`` and the number
    of ``copies`` for each ``digest``. Exact duplicates count as linked to each other.
    """
    link_counts_df = checkpoint(
        link_counts_df.groupBy("id", "root").agg(F.sum("n_links").alias("n_links"))
    )
    roots_df = connected_components(link_counts_df.select("id", "root"))
    digest_lookup_df = checkpoint(
        distinct_df.join(
            link_counts_df.groupBy("id").agg(F.sum("n_links").alias("n_links")),
            "id",
            "left",
        )
        .join(roots_df, "id", "left")
        .selectExpr(
            "digest",
            "copies",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        )
    )
    isolated_df = members_df.filter("digest IS NULL").selectExpr(
        "*", "bigint(0) AS n_links", "id AS component_id"
    )
    matched_df = lookup_join(
        members_df.filter("digest IS NOT NULL"), digest_lookup_df, ["digest"], "copies"
    ).drop("copies")
    return isolated_df.unionByName(matched_df).drop("digest")


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id, root`` for each node in the two-column ``edges_df``, where ``root`` is the smallest reachable id.

    Each task contracts its partition of the edges into stars. The centres of stars that share a node
    form a smaller graph, which is contracted in turn. Edges are range-partitioned on the hash of a
    randomly chosen endpoint, which co-locates neighbours while splitting high-degree nodes across
    partitions. Self-loops are ignored.
    """
    levels = []
    edges_df = edges_df.toDF("a", "b")
    while True:
        edges_df = checkpoint(edges_df.filter("a != b").distinct())
        n_partitions = math.ceil(edges_df.count() / edges_per_task)
        if n_partitions <= 1:
            break
        endpoint = when(xxhash64("a", "b", lit(len(levels))) < 0, col("a")).otherwise(
            col("b")
        )
        stars_df = checkpoint(
            _contract_to_stars(
                edges_df.repartitionByRange(n_partitions, xxhash64(endpoint), "a", "b")
            )
        )
        levels.append(
            checkpoint(stars_df.groupBy("id").agg(F.min("root").alias("centre")))
        )
        edges_df = stars_df.join(levels[-1], "id").selectExpr(
            "root AS a", "centre AS b"
        )
    roots_df = _contract_to_stars(edges_df.coalesce(1))
    for level_df in reversed(levels):
        joined_df = level_df.join(
            roots_df.withColumnRenamed("id", "centre"), "centre", "left"
        )
        roots_df = checkpoint(
            joined_df.selectExpr("id", "coalesce(root, centre) AS root")
        )
    return roots_df


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if edge_arrays:
            ids, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
            roots = _find_component_roots(*node_indices.reshape(2, -1), len(ids))
            yield pa.record_batch({"id": ids, "root": ids[roots]})

    return edges_df.mapInArrow(contract_partition, "id bigint, root bigint")


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized union-find with path compression."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
