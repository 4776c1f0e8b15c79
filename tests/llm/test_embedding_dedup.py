import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, compute_expected_components
from topicloom.llm.embedding_dedup import find_embedding_duplicates

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_vectors"),
    [(3, 0.99, 10), (24, 0.9, 25), (24, 0.9, 4096)],
)
def test_embedding_duplicates_match_brute_force(
    spark, configure, dimensions, threshold, tile_vectors
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, dimensions))
    matrix = centroids[
        rng.choice([*range(60), *[0] * 30], 400)
    ] + 0.3 * rng.standard_normal((400, dimensions))
    matrix = np.vstack([matrix, matrix[[5] * 40], 3 * matrix[:10]])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    ids = range(len(matrix))
    expected = compute_expected_components(
        ids, [pair for pair in combinations(ids, 2) if similarities[pair] >= threshold]
    )

    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    actual = collect_by_id(
        find_embedding_duplicates(vectors_df, threshold, tile_vectors), "vec_id"
    )
    assert actual == {
        i: row | {"kept": row["component_id"] == i} for i, row in expected.items()
    }


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vector_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS digest")
    actual = collect_by_id(
        find_embedding_duplicates(vectors_df, tile_vectors=1).drop("kept"), "vec_id"
    )
    assert actual == compute_expected_components(
        [*range(len(invalid_vectors)), 20, 21, 22], [(20, 21)]
    )
