import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import (
    collect_by_id,
    compute_expected_components,
    create_documents_df,
    apply_random_edits,
    generate_overlapping_texts,
    generate_random_text,
)
from topicloom.llm import jaccard
from topicloom.llm.jaccard import SHINGLES_PER_GROUP, jaccard_join
from topicloom.operators.joins import BROADCAST_LIMIT_KEY


def brute_force_jaccard(texts, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return {
        doc_id: row | {"n_shingles": len(shingle_sets[doc_id])}
        for doc_id, row in compute_expected_components(shingle_sets, edges).items()
    }


@pytest.mark.parametrize(
    ("width", "percent", "group_shingles", "broadcast_bytes"),
    [(5, 80, SHINGLES_PER_GROUP, 1 << 26), (5, 80, 500, 600), (2, 50, 900, 1 << 26)],
)
def test_jaccard_join_matches_brute_force(
    spark, configure, width, percent, group_shingles, broadcast_bytes
):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    texts = generate_overlapping_texts()
    actual = collect_by_id(
        jaccard_join(
            create_documents_df(spark, texts),
            width,
            percent,
            group_shingles,
            count_links=True,
        )
    )
    assert actual == brute_force_jaccard(texts, width, percent)


@pytest.mark.parametrize("group_shingles", [1, 900])
def test_skipping_already_connected_sets_preserves_components(
    spark, monkeypatch, group_shingles
):
    monkeypatch.setattr(jaccard, "TREE_FAN", 32)
    rng = random.Random(0)
    base_text = generate_random_text(rng, 100)
    texts = generate_overlapping_texts() | {
        i: apply_random_edits(rng, base_text, rng.randint(1, 3)) for i in range(200)
    }
    actual = collect_by_id(
        jaccard_join(create_documents_df(spark, texts), group_shingles=group_shingles)
    )
    expected = brute_force_jaccard(texts, 5, 80)
    assert all(
        actual[doc_id]["component_id"] == expected[doc_id]["component_id"]
        for doc_id in texts
    )


def test_grid_join_emits_each_pair_once_and_spreads_hot_key_across_cells(spark):
    groups_df = spark.range(600).selectExpr(
        "7L AS token", "id AS group_id", "200 AS n_guests", "600 AS n_hosts"
    )
    joined_df = jaccard._grid_join(
        groups_df.filter("group_id < 200"), groups_df, col("group_id").alias("target")
    )
    assert (
        joined_df.count()
        == joined_df.select("group_id", "target").distinct().count()
        == 200 * 600
    )
    max_pairs_per_cell = (
        joined_df.groupBy("row", "column").count().agg(F.max("count")).first()[0]
    )
    assert max_pairs_per_cell <= (2 * jaccard.GRID_CELL_SIZE) ** 2


def test_links_at_exact_threshold_across_groups_and_handles_duplicate_and_null_ids(
    spark,
):
    words = "a b c d e f g h i j k".split()
    rows = [
        (n_shingles, " ".join(words[: n_shingles + 4])) for n_shingles in (4, 5, 5, 7)
    ] + [(None, " ".join(words))]
    actual = collect_by_id(
        jaccard_join(
            create_documents_df(spark, rows), group_shingles=1, count_links=True
        )
    )
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == {
        4: (4, 4, 1),
        5: (5, 4, 1),
        7: (7, 7, 0),
    }
