import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_random_text,
)
from topicloom.llm.quality import FtrlOptimizer, QualityModel, fit_quality_model

LABELS_SCHEMA = "doc_id bigint, label int"


def test_single_update_matches_ftrl_formula():
    weights = FtrlOptimizer(alpha=2, beta=1, l1=0.1, l2=0.5, epochs=1).train(
        [(np.array([3, 4]), np.array([1, 0.1]), 1)]
    )
    assert weights[3] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.5))
    assert np.flatnonzero(weights).tolist() == [3]


def test_saved_model_rejects_unseen_low_quality_documents(spark, tmp_path):
    rng = random.Random(0)
    text_generators = [
        lambda: generate_random_text(rng, 60, 400),
        lambda: generate_random_text(rng, 60, 400).replace(" ", " | "),
        lambda: generate_random_text(rng, 60, 400),
        lambda: f"{generate_random_text(rng, 1)} " * 40,
    ]
    docs_df = create_documents_df(
        spark, {i: text_generators[i % 4]() for i in range(400)}
    )
    labels = [(i, 1 - i % 2) for i in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
    ).save(spark, f"{tmp_path}/m")
    accepted_df = QualityModel.load(spark, f"{tmp_path}/m").accepted(
        docs_df.filter("doc_id >= 300"), 0.3
    )
    assert accepted_df.columns == docs_df.columns
    assert sorted(collect_by_id(accepted_df)) == list(range(300, 400, 2))


def test_edge_case_rows_get_neutral_score_without_labels(spark):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long text " * 200_000]
    ]
    docs_df = create_documents_df(spark, rows)
    scored_df = fit_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scored_df.select("score").collect()] == [0.5] * len(
        rows
    )
