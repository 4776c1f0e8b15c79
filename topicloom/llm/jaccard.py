"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Identical sets are deduplicated, and sets with too many unique shingles to match are pruned.
2. The rest are sorted by min-hashes of their shared shingles and split into groups of bounded size,
   so that similar sets tend to be in the same group. Each group is self-joined.
3. The matrix records which tokens occur in each group's union. A set's overlap with a union is an upper
   bound on its overlap with any member, so a set is only compared with groups whose bound is high enough.
4. Groups that share a probe token are first compared along a spanning tree, which connects a large cluster
   of near-duplicates in linear time. After that, only sets in different components are compared.

The grouping affects performance, never the result. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from topicloom.functions.arrays import Batches, binary_to_matrix, to_single_list
from topicloom.llm.components import (
    LINK_COUNTS_SCHEMA,
    connected_components,
    assign_components,
    summarize_links,
)
from topicloom.llm.repeats import find_duplicate_entries
from topicloom.llm.rows import deduplicate_by_key
from topicloom.llm.shingle_sets import GROUP_TYPE, Group, build_shingle_sets
from topicloom.llm.texts import limit_batch_bytes, lengths_to_offsets
from topicloom.operators.joins import broadcast_if_small, lookup_join
from topicloom.operators.ordering import running_sum
from topicloom.runtime import checkpoint, repartition_if_needed

SHINGLES_PER_GROUP = 1 << 18
# Fixed cost added to each set's size, which also bounds the number of sets per group.
_SET_OVERHEAD = 128
# Only shingles in the lowest 3/8 of the hash range are tested for uniqueness. This prunes most
# non-duplicate documents at a fraction of the shuffle cost; the rest go through the full join.
_SAMPLE_HASH_THRESHOLD = -(1 << 61)
# Fan-out of a token's spanning tree: the number of groups per node.
TREE_FAN = 256
# Groups per side of one cell in the grid join, which handles probe tokens shared by many groups.
GRID_CELL_SIZE = 16


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_shingles: int = SHINGLES_PER_GROUP,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns ``doc_id, n_shingles, component_id``: the set size and the smallest id in the connected
    component. ``count_links`` adds ``n_links``, the number of directly linked documents; its cost is
    quadratic in the number of distinct, mutually similar texts.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width`` words
    is one shingle; a text that is null or has no words has no shingles and is never linked. Rows are
    deduplicated by id with :func:`deduplicate_by_key`; other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = deduplicate_by_key(
        repartition_if_needed(docs.select("doc_id", "text"), "doc_id")
    )
    texts = texts.selectExpr("bigint(doc_id) AS id", "text")
    profiles = checkpoint(_profile_documents(texts, width))
    distinct_sets = checkpoint(
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest", "n_shingles", "n_tested")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    groups = checkpoint(
        _build_groups(
            texts,
            _filter_candidate_sets(texts, distinct_sets, width, percent),
            width,
            group_shingles,
        )
    )
    boundary_sets = checkpoint(_find_boundary_sets(groups, percent))
    probes = _build_probes(boundary_sets, percent)
    if count_links:
        pairs = _find_all_group_pairs(checkpoint(probes))
    else:
        pairs = _find_spanning_tree_pairs(
            probes, boundary_sets.agg(F.max("group_id")).first()[0]
        )
    link_counts = _find_intra_group_links(groups, percent).union(
        _find_inter_group_links(pairs, boundary_sets, percent)
    )
    if not count_links:
        link_counts = checkpoint(link_counts)
        boundary_sets = checkpoint(
            _update_component_labels(
                boundary_sets, connected_components(link_counts.select("id", "root"))
            )
        )
        pairs = checkpoint(
            _find_unresolved_pairs(checkpoint(_build_probes(boundary_sets, percent)))
        )
        if pairs.count():
            link_counts = link_counts.union(
                _find_inter_group_links(pairs, boundary_sets, percent)
            )
    components = assign_components(profiles, distinct_sets, link_counts)
    return components.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component and all rows with a null id, preserving all columns."""
    duplicate_ids = (
        jaccard_join(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = deduplicate_by_key(docs).join(
        broadcast_if_small(checkpoint(duplicate_ids)), "doc_id", "left_anti"
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)


def _profile_documents(texts: DataFrame, width: int) -> DataFrame:
    def compute_profiles(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            tokens, offsets = build_shingle_sets(batch["text"], width)
            sets = (tokens[start:end] for start, end in pairwise(offsets.tolist()))
            digests = [
                blake2b(shingles, digest_size=16).digest() if len(shingles) else None
                for shingles in sets
            ]
            n_tested = np.diff(
                lengths_to_offsets(tokens < _SAMPLE_HASH_THRESHOLD)[offsets]
            )
            columns = [
                batch["id"],
                pa.array(digests, pa.binary()),
                np.diff(offsets),
                n_tested,
            ]
            yield pa.record_batch(columns, ["id", "digest", "n_shingles", "n_tested"])

    return texts.mapInArrow(
        compute_profiles, "id bigint, digest binary, n_shingles bigint, n_tested bigint"
    )


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Prune sets with too many unique shingles; return the rest with two min-hashes of their shared shingles."""

    def sample_tokens(batches: Batches) -> Iterator[list[np.ndarray]]:
        for batch in limit_batch_bytes(batches):
            tokens, offsets = build_shingle_sets(batch["text"], width)
            is_sampled = tokens < _SAMPLE_HASH_THRESHOLD
            yield [
                tokens[is_sampled],
                np.repeat(batch["id"].to_numpy(), np.diff(offsets))[is_sampled],
            ]

    distinct_texts = texts.join(
        broadcast_if_small(distinct_sets.select("id")), "id", "left_semi"
    )
    n_tested = distinct_sets.agg(F.sum("n_tested")).first()[0] or 0
    shared_token_stats = (
        find_duplicate_entries(distinct_texts, sample_tokens, ["token", "id"], n_tested)
        .groupBy("id")
        .agg(
            count("*").alias("n_shared"),
            F.min("token").alias("low"),
            F.max("token").alias("high"),
        )
    )
    max_overlap = expr("n_shingles - n_tested + coalesce(n_shared, 0)")
    candidates = distinct_sets.join(shared_token_stats, "id", "left").filter(
        100 * max_overlap >= percent * col("n_shingles")
    )
    return checkpoint(candidates.select("id", "copies", "n_shingles", "low", "high"))


def _build_groups(
    texts: DataFrame, sets: DataFrame, width: int, group_shingles: int
) -> DataFrame:
    def pack_group(docs: pa.Table) -> pa.Table:
        return pa.table(
            {
                "group_id": docs["group_id"][:1],
                "sets": Group.of_documents(docs, width).pack(),
            }
        )

    ordered_sets = running_sum(
        sets, col("n_shingles") + _SET_OVERHEAD, ["low", "high", "id"], "before"
    )
    assignments = checkpoint(
        ordered_sets.selectExpr(
            "id", "copies", f"before div {group_shingles} AS group_id"
        )
    )
    members = texts.join(broadcast_if_small(assignments), "id")
    return members.groupBy("group_id").applyInArrow(
        pack_group, f"group_id bigint, sets {GROUP_TYPE}"
    )


def _find_boundary_sets(groups: DataFrame, percent: int) -> DataFrame:
    """Return each group's sets that may link to another group, with the ``n_groups`` containing each token."""

    def explode_group_tokens(batches: Batches) -> Iterator[list[np.ndarray]]:
        for row in _iter_single_rows(batches):
            tokens = binary_to_matrix(row["tokens"], np.int64)[0]
            yield [tokens, np.repeat(row["group_id"].to_numpy(), len(tokens))]

    def filter_to_boundary(batches: Batches) -> Batches:
        for row in _iter_single_rows(batches):
            tokens, n_groups = (
                field.to_numpy() for field in row["shared"].flatten().flatten()
            )
            boundary = Group.unpack(row["sets"]).qualifying(tokens, percent)
            if len(boundary.members):
                yield pa.record_batch(
                    {
                        "group_id": row["group_id"],
                        "sets": boundary.pack(),
                        "n_groups": to_single_list(
                            n_groups[np.searchsorted(tokens, boundary.tokens)]
                        ),
                        "ids": to_single_list(boundary.members["id"].to_numpy()),
                        "labels": to_single_list(
                            np.zeros(len(boundary.members), np.int64)
                        ),
                    }
                )

    n_entries = groups.selectExpr("sum(length(sets.tokens)) / 8").first()[0] or 0
    group_tokens = groups.select("group_id", "sets.tokens")
    token_group_matrix = checkpoint(
        find_duplicate_entries(
            group_tokens, explode_group_tokens, ["token", "group_id"], n_entries
        )
    )
    frequencies = checkpoint(token_group_matrix.groupBy("token").count())
    shared_tokens = (
        lookup_join(token_group_matrix, frequencies, ["token"], "count")
        .groupBy("group_id")
        .agg(sort_array(collect_list(struct("token", "count"))).alias("shared"))
    )
    schema = f"group_id bigint, sets {GROUP_TYPE}, n_groups array<bigint>, ids array<bigint>, labels array<bigint>"
    return groups.join(shared_tokens.hint("merge"), "group_id").mapInArrow(
        filter_to_boundary, schema
    )


def _find_intra_group_links(groups: DataFrame, percent: int) -> DataFrame:
    def compare_sets(batches: Batches) -> Batches:
        for row in _iter_single_rows(batches):
            group = Group.unpack(row["sets"])
            yield summarize_links(
                np.triu(group.links(group, percent), 1), group.members, group.members
            )

    return groups.mapInArrow(compare_sets, LINK_COUNTS_SCHEMA)


def _update_component_labels(boundary_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace the placeholder ``labels`` of each group's sets with the components found so far."""
    members = boundary_sets.select(
        "group_id", posexplode("ids").alias("place", "id")
    ).join(roots, "id", "left")
    labels = expr(
        "sort_array(collect_list(struct(place, coalesce(root, id) AS label))).label AS labels"
    )
    return boundary_sets.drop("labels").join(
        members.groupBy("group_id").agg(labels).hint("merge"), "group_id"
    )


def _build_probes(boundary_sets: DataFrame, percent: int) -> DataFrame:
    """Return ``group_id, size, token, labels``: each group's probe tokens and the labels of the sets using them."""

    def select_probes(batches: Batches) -> Batches:
        for row in _iter_single_rows(batches):
            group = Group.unpack(row["sets"])
            tokens, labels = group.probes(
                _flatten_to_numpy(row, "n_groups"),
                percent,
                _flatten_to_numpy(row, "labels"),
            )
            group_columns = [
                np.full(len(tokens), value)
                for value in (row["group_id"][0].as_py(), len(group.matrix.columns))
            ]
            yield pa.record_batch(
                [*group_columns, tokens, labels],
                ["group_id", "size", "token", "labels"],
            )

    return boundary_sets.mapInArrow(
        select_probes,
        "group_id bigint, size bigint, token bigint, labels array<bigint>",
    )


def _find_all_group_pairs(probes: DataFrame) -> DataFrame:
    """Return each distinct pair of groups that share a probe token, with the larger group as ``target``."""
    shared_tokens = checkpoint(
        probes.groupBy("token").agg(count("*").alias("n_hosts")).filter("n_hosts > 1")
    )
    probes = lookup_join(probes, shared_tokens, ["token"], "n_hosts").withColumn(
        "n_guests", col("n_hosts")
    )
    rank = struct("size", "group_id")
    return _orient_group_pairs(
        _grid_join(probes.withColumn("rank", rank), probes, rank.alias("other"))
    )


def _grid_join(left: DataFrame, right: DataFrame, host: Column) -> DataFrame:
    """Join ``left`` to ``right`` on ``token``, adding the ``host`` column evaluated on ``right``.

    Both sides must carry the per-token row counts ``n_guests`` (left) and ``n_hosts`` (right). To avoid
    skew, frequent tokens are salted over a 2D grid, so that each join key has only a few rows per side.
    """
    height, width = (
        f"ceil({count_column} / {GRID_CELL_SIZE})"
        for count_column in ("n_guests", "n_hosts")
    )
    salt_expr = "pmod(xxhash64(group_id), {}) AS {}".format
    replicate_expr = "explode(sequence(0, {} - 1)) AS {}".format
    left = left.selectExpr(
        "*", salt_expr(height, "row"), replicate_expr(width, "column")
    )
    right = right.select(
        "token",
        host,
        expr(salt_expr(width, "column")),
        expr(replicate_expr(height, "row")),
    )
    return left.join(right, ["token", "row", "column"])


def _find_spanning_tree_pairs(probes: DataFrame, max_group_id: int | None) -> DataFrame:
    """Return the edges of a spanning tree over each probe token's groups, with larger groups nearer the root."""
    ranked = probes.select("token", struct("size", "group_id").alias("rank"))
    levels = []
    span = 1
    while span <= (max_group_id or 1):
        span *= TREE_FAN
        node_window = Window.partitionBy("token", expr(f"rank.group_id div {span}"))
        levels.append(ranked.withColumn("other", F.max("rank").over(node_window)))
        ranked = levels[-1].filter("rank = other").drop("other")
    return _orient_group_pairs(reduce(DataFrame.union, levels))


def _orient_group_pairs(candidate_pairs: DataFrame) -> DataFrame:
    pairs = candidate_pairs.filter("rank < other").selectExpr(
        "rank.group_id", "other.group_id AS target"
    )
    return pairs.distinct().withColumn("wanted", expr("array(0L)"))


def _find_unresolved_pairs(probes: DataFrame) -> DataFrame:
    """Return the group pairs where a link could still merge two components, with the labels to check (``wanted``).

    Both ends of such a link share a probe token, and at most one is in that token's majority component.
    So only sets outside that component need to be queried, and tokens with a single component are skipped.
    """
    label_counts = (
        probes.select("token", explode("labels").alias("label"))
        .groupBy("token", "label")
        .count()
    )
    majority_labels = label_counts.groupBy("token").agg(
        max_by("label", struct("count", "label")).alias("main"),
        F.sum("count").alias("n_hosts"),
        (F.sum("count") - F.max("count")).alias("n_guests"),
    )
    unresolved_probes = lookup_join(
        probes, checkpoint(majority_labels.filter("n_guests > 0")), ["token"], "n_hosts"
    )
    minority_probes = unresolved_probes.withColumn(
        "labels", expr("array_remove(labels, main)")
    ).filter("size(labels) > 0")
    candidate_pairs = _grid_join(
        minority_probes, unresolved_probes, col("group_id").alias("target")
    )
    pair_labels = candidate_pairs.filter("group_id != target").select(
        "group_id", "target", explode("labels").alias("label")
    )
    return pair_labels.groupBy("group_id", "target").agg(
        collect_set("label").alias("wanted")
    )


def _find_inter_group_links(
    pairs: DataFrame, boundary_sets: DataFrame, percent: int
) -> DataFrame:
    """Filter sets with ``wanted`` labels by overlap with the target's token union, then compare with its sets."""

    def filter_by_overlap_bound(batches: Batches) -> Batches:
        for row in _iter_single_rows(batches):
            target_tokens = binary_to_matrix(row["tokens"], np.int64)[0]
            has_wanted_label = np.isin(
                _flatten_to_numpy(row, "labels"), _flatten_to_numpy(row, "wanted")
            )
            queries = Group.unpack(row["sets"]).qualifying(
                target_tokens, percent, has_wanted_label
            )
            if len(queries.members):
                yield pa.record_batch(
                    {"target": row["target"], "queries": queries.pack()}
                )

    def compare_sets(batches: Batches) -> Batches:
        for row in _iter_single_rows(batches):
            queries = Group.unpack(row["queries"])
            group = Group.unpack(row["sets"])
            yield summarize_links(
                queries.links(group, percent), queries.members, group.members
            )

    targets = boundary_sets.selectExpr("group_id AS target", "sets").hint("merge")
    queries = (
        pairs.join(targets.select("target", "sets.tokens"), "target")
        .join(
            boundary_sets.select("group_id", "sets", "labels").hint("merge"), "group_id"
        )
        .mapInArrow(filter_by_overlap_bound, f"target bigint, queries {GROUP_TYPE}")
    )
    return queries.join(targets, "target").mapInArrow(compare_sets, LINK_COUNTS_SCHEMA)


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _flatten_to_numpy(row: pa.RecordBatch, column: str) -> np.ndarray:
    return row[column].flatten().to_numpy()
