"""Test that approximate reports stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.brute_force import ExactModel, read_token_rows
from tests.support import group_rows, collect_sorted_rows, run_sql, parametrize_plans
from topicloom.operators import sketches
from topicloom.operators.tfidf import tfidf
from topicloom.plans import inputs, scores, vocabulary
from topicloom.plans.scores_sql import SHEETS


def check_neighbour_score_ratio(result_df, data_dir):
    """Validate the neighbours and return the ratio of their total score to the exact top-5 total."""
    docs = read_token_rows(data_dir)
    index_by_doc_id = {doc["doc_id"]: i for i, doc in enumerate(docs)}
    weights = ExactModel([doc["terms"] for doc in docs], 1).weights
    exact_scores = weights @ weights.T
    np.fill_diagonal(exact_scores, 0)
    rows = collect_sorted_rows(result_df, "doc_id", "rank")
    for doc_id, neighbours in group_rows(rows, "doc_id").items():
        neighbour_indices = [index_by_doc_id[row["other_id"]] for row in neighbours]
        assert [row["rank"] for row in neighbours] == list(
            range(1, len(set(neighbour_indices)) + 1)
        ) and len(neighbours) <= 5
        assert neighbours == sorted(
            neighbours, key=lambda row: (-round(row["score"], 9), row["other_id"])
        )
        assert [row["score"] for row in neighbours] == pytest.approx(
            exact_scores[index_by_doc_id[doc_id], neighbour_indices], abs=1e-12
        )
        assert neighbours[-1]["score"] > 0
    return (
        sum(row["score"] for row in rows) / np.sort(exact_scores, axis=1)[:, -5:].sum()
        if docs
        else 1.0
    )


@parametrize_plans(vocabulary.approx_vocabulary_size)
def test_approx_vocabulary_size(tables, result):
    docs_by_day = group_rows(
        [{**doc, "day": doc["added_at"].date()} for doc in read_token_rows(tables)],
        "day",
    )
    rows = collect_sorted_rows(result, "added_on")
    assert [row["added_on"] for row in rows] == sorted(docs_by_day)
    cumulative_terms = set()
    for row in rows:
        daily_terms = {
            term for doc in docs_by_day[row["added_on"]] for term in doc["terms"]
        }
        cumulative_terms |= daily_terms
        assert row["n_docs"] == len(docs_by_day[row["added_on"]])
        assert (row["day_terms"], row["terms_so_far"]) == pytest.approx(
            (len(daily_terms), len(cumulative_terms)), rel=0.03
        )


@parametrize_plans(vocabulary.approx_frequent_terms)
def test_approx_frequent_terms(spark, tables, result):
    counts = Counter(term for doc in read_token_rows(tables) for term in doc["terms"])
    total = counts.total()
    stop_words = inputs.english_stop_words(spark, tables)
    rows = result.collect()
    assert {row.term for row in rows} >= {
        term for term, n in counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert counts[row.term] >= 0.0005 * total >= abs(row.cf - counts[row.term])
        assert (row.n_total, row.is_listed) == (total, row.term in stop_words)


@parametrize_plans(scores.approx_score_percentiles)
def test_approx_score_percentiles(tables, result):
    query = f"WITH {SHEETS} SELECT field_name, list(score) AS scores FROM melted GROUP BY ALL"
    scores_by_field = {
        row["field_name"]: np.array(row["scores"])
        for row in run_sql(query, tables).to_pylist()
    }
    percentiles_by_field = group_rows(collect_sorted_rows(result, "pct"), "field_name")
    assert set(percentiles_by_field) == set(scores_by_field)
    for field_name, rows in percentiles_by_field.items():
        values = scores_by_field[field_name]
        assert [(row["pct"], row["n"]) for row in rows] == [
            (pct, len(values)) for pct in scores.PERCENTS
        ]
        assert rows == sorted(rows, key=lambda row: row["score"])
        for row in rows:
            assert row["score"] in values
            assert 100 * (values < row["score"]).mean() <= row["pct"] + 0.5
            assert 100 * (values <= row["score"]).mean() >= row["pct"] - 0.5


def test_percentiles_of_high_cardinality_scores_beyond_double_precision(spark):
    scores_df = spark.range(200_000).selectExpr(
        "'a' AS key", f"id * 2 + {2**60 + 1} AS score"
    )
    for row in sketches.score_percentiles(scores_df, ["key"], [10, 50, 99]).collect():
        assert row.score % 2 == 1
        assert (row.score - 2**60) / 4000 == pytest.approx(row.pct, abs=0.5)
