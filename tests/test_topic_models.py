"""Tests for the distributed topic models and their downstream uses, against exact dense decompositions."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests import brute_force
from tests.awkward import CUTOFF_TIME
from tests.brute_force import ExactModel, dense, read_token_rows, normalize_rows
from tests.support import group_rows, collect_sorted_rows, parametrize_plans
from topicloom.functions.topics import ConvergenceError
from topicloom.operators import topic_space
from topicloom.plans import streams


@cache
def exact_model(data_dir, only_old=False):
    docs = [
        doc
        for doc in read_token_rows(data_dir)
        if not only_old or doc["added_at"] < CUTOFF_TIME
    ]
    return ExactModel([doc["terms"] for doc in docs])


def generate_themed_corpus(n_docs, seed=0):
    """Generate documents that sample most terms from one of a few themes and the rest from a long tail."""
    rng = random.Random(seed)
    themes = rng.choices(range(8), weights=range(9, 1, -1), k=n_docs)
    return [
        [f"t{theme}-{rng.randrange(15)}" for _ in range(8)]
        + [f"r{rng.randrange(3000)}" for _ in range(3)]
        for theme in themes
    ]


def create_documents_df(spark, corpus, first_id=0):
    return spark.createDataFrame(
        list(enumerate(corpus, first_id)), "doc_id bigint, terms array<string>"
    )


def assert_projection_accurate(rows, corpus, weights, exact_energy, tolerance):
    """Assert that ``rows`` approximate the exact projection and that identical documents get the same vector."""
    vectors = dense([row["vector"] for row in rows])
    sq_norms = np.array([row["sq_length"] for row in rows])
    assert [row["n_weights"] for row in rows] == np.count_nonzero(
        weights, axis=1
    ).tolist()
    np.testing.assert_allclose(sq_norms, (vectors**2).sum(axis=1), atol=1e-12)
    assert (sq_norms <= 1).all() and not sq_norms[~weights.any(axis=1)].any()
    assert sq_norms.sum() == pytest.approx(exact_energy, rel=tolerance)
    # An orthonormal projection cannot increase the norm of any linear combination of the documents.
    assert (
        np.linalg.eigvalsh(weights @ weights.T - vectors @ vectors.T).min(initial=0)
        > -1e-5
    )
    vector_by_terms = {}
    for terms, vector in zip(corpus, vectors):
        np.testing.assert_allclose(
            vector, vector_by_terms.setdefault(tuple(sorted(terms)), vector), atol=2e-9
        )


def assert_matches_near_optimal(
    rows, key_col, match_col, exact_scores, row_index, column_index
):
    """Assert that each key's matches are ranked in order and near-optimal according to ``exact_scores``."""
    matches_by_key = group_rows(rows, key_col)
    assert set(matches_by_key) == set(row_index)
    for key, matches in matches_by_key.items():
        expected_count = min(10, np.isfinite(exact_scores[row_index[key]]).sum())
        assert [row["rank"] for row in matches] == list(range(1, expected_count + 1))
        assert len({row[match_col] for row in matches}) == expected_count
        assert matches == sorted(
            matches, key=lambda row: (-row["score"], row[match_col])
        )
    true_scores = np.array(
        [
            exact_scores[row_index[row[key_col]], column_index[row[match_col]]]
            for row in rows
        ]
    )
    assert true_scores.sum() >= 0.97 * np.sort(exact_scores, axis=1)[:, -10:].sum()
    assert np.abs(true_scores - [row["score"] for row in rows]).sum() <= 0.04 * len(
        rows
    )


@parametrize_plans(streams.stream_project_documents)
def test_stream_project_documents(tables, result):
    reference_model = exact_model(tables, only_old=True)
    new_docs = {
        doc["doc_id"]: doc["terms"]
        for doc in read_token_rows(tables)
        if doc["added_at"] >= CUTOFF_TIME
    }
    rows = collect_sorted_rows(result, "doc_id")
    assert [row["doc_id"] for row in rows] == list(new_docs)
    weights = reference_model.weigh(new_docs.values())
    assert_projection_accurate(
        rows,
        new_docs.values(),
        weights,
        ((weights @ reference_model.loadings) ** 2).sum(),
        0.03,
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(topic_space, "MAX_ADJUSTMENTS", 1)
    monkeypatch.setattr(topic_space, "UNSETTLED_SHARE", -1)
    with pytest.raises(ConvergenceError):
        topic_space.cluster(
            spark.createDataFrame(
                [(0, [1.0, 0.0]), (1, [0.0, 1.0])], ["doc_id", "direction"]
            ),
            2,
        )


def test_fewer_distinct_directions_than_clusters_get_one_cluster_each(spark):
    directions = [[1.0, 0.0]] * 500 + [[0.0, 1.0], [0.6, 0.8], [0.0, 0.0]]
    docs = spark.createDataFrame(list(enumerate(directions)), ["doc_id", "direction"])
    cluster_sizes = Counter(
        row.cluster_id for row in topic_space.cluster(docs, 20).collect()
    )
    assert set(cluster_sizes) == {0, 1, 2, None} and sorted(cluster_sizes.values()) == [
        1,
        1,
        1,
        500,
    ]


def test_nearest_neighbors_handles_multiple_pages_of_probes(spark, monkeypatch):
    monkeypatch.setattr(topic_space, "PROBES_PER_PAGE", 8)
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((20, 4)))
    items = spark.createDataFrame(
        list(enumerate(vectors.tolist())), ["item", "direction"]
    )
    result = topic_space.find_nearest_neighbors(
        items.toDF("probe", "direction"), "probe", items, "item", 3
    )
    rows = collect_sorted_rows(result, "probe", "rank")
    assert [row["item"] for row in rows] == np.argsort(-vectors @ vectors.T)[
        :, :3
    ].ravel().tolist()
