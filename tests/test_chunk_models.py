"""Test the jobs that fit one LSI model per five-line chunk against a dense decomposition of each chunk."""

from itertools import batched, combinations

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import ExactModel, assert_chunk_vectors, assert_file_vectors
from tests.support import group_rows, read_rows, collect_sorted_rows, parametrize_plans
from topicloom.operators import chunk_lsi
from topicloom.operators.chunks import assign_chunks
from topicloom.plans import chunks, files, streams
from topicloom.sources.loads import read_published


@parametrize_plans(chunks.vectorize_chunks)
def test_vectorize_chunks(tables, result):
    lines = brute_force.read_distinct_lines(tables)
    rows = collect_sorted_rows(result, "line_id")
    assert [row["line_id"] for row in rows] == [line["line_id"] for line in lines]
    assert_chunk_vectors(rows, [line["terms"] for line in lines])


@parametrize_plans(chunks.fit_chunk_lsi)
def test_fit_chunk_lsi(tables, result):
    expected = []
    for chunk_id, chunk in enumerate(
        batched(brute_force.read_distinct_lines(tables), 5)
    ):
        model = ExactModel([line["terms"] for line in chunk])
        sum_of_squares = (model.weights**2).sum()
        expected += [
            (chunk_id, topic, sigma, sigma**2 / sum_of_squares)
            for topic, sigma in enumerate(model.sigmas)
        ]
    actual = sorted(result.collect())
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


@parametrize_plans(chunks.chunk_similarities)
def test_chunk_similarities(tables, result):
    expected = []
    for chunk_id, chunk in enumerate(
        batched(brute_force.read_distinct_lines(tables), 5)
    ):
        vectors = ExactModel([line["terms"] for line in chunk]).vectors
        for (line_a, vector_a), (line_b, vector_b) in combinations(
            zip(chunk, vectors), 2
        ):
            distance = ((vector_a - vector_b) ** 2).sum()
            expected.append(
                (
                    line_a["line_id"],
                    line_b["line_id"],
                    chunk_id,
                    distance * (distance >= 1e-6),
                )
            )
    actual = sorted(result.collect())
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_vectorize_stored_files(spark, tables, tmp_path):
    selected_uploads, expected_problems = [], {}
    for bucket, uploads in group_rows(
        brute_force.current_files(tables), "bucket_name"
    ).items():
        matches = [
            upload
            for upload in uploads
            if upload["object_name"].startswith("input/data.txt")
        ]
        selected_uploads += matches[:1]
        if not matches or not brute_force.decode_lines(matches[0]["payload"]):
            expected_problems[bucket] = "invalid_utf8" if matches else "no_input"
    result = files.vectorize_stored_files(spark, tables, str(tmp_path))
    assert_file_vectors(
        result, selected_uploads, ["bucket_name", "object_name"], tables
    )
    problems_df = read_published(spark, f"{tmp_path}/problems").select(
        "bucket_name", "problem"
    )
    assert sorted(problems_df.collect()) == sorted(expected_problems.items())


@parametrize_plans(files.stage_and_vectorize)
def test_stage_and_vectorize(tables, result):
    lines = sorted(read_rows(tables, "corpus_lines"), key=lambda line: line["line_id"])
    texts = "".join(
        line["text"] + "\n" for line in lines if line["text"] is not None
    ).split("\n")
    rows = collect_sorted_rows(result, "line_no")
    assert [(row["line_no"], row["n_chars"]) for row in rows] == list(
        enumerate(map(len, texts))
    )
    assert_chunk_vectors(rows, brute_force.extract_terms(texts, tables))


@parametrize_plans(files.refresh_file_vectors)
def test_refresh_file_vectors(tables, result):
    keys = ["bucket_name", "object_name", "upload_id"]
    assert_file_vectors(result, brute_force.current_files(tables), keys, tables)


@parametrize_plans(streams.stream_vectorize_uploads)
def test_stream_vectorize_uploads(tables, result):
    assert_file_vectors(
        result, read_rows(tables, "stored_files"), ["upload_id"], tables
    )


def test_chunk_lsi_matches_known_values(spark):
    corpus = ["red fox fox den", "red hen den", "red owl", "red"]
    chunked_df = assign_chunks(
        spark.createDataFrame(list(enumerate(corpus)), ["line_id", "text"]), ["line_id"]
    )
    sigmas = [
        row["sigma"]
        for row in collect_sorted_rows(chunk_lsi.chunk_topics(chunked_df, []), "topic")
    ]
    assert sigmas == pytest.approx([1.052837, 1.0, 0.944211], abs=1e-6)
    vectors = [
        {entry["topic"]: round(abs(entry["value"]), 6) for entry in row["vector"]}
        for row in collect_sorted_rows(
            chunk_lsi.vectorize_chunked(chunked_df, []), "line_no"
        )
    ]
    assert vectors == [
        {0: 0.744468, 2: 0.667658},
        {0: 0.744468, 2: 0.667658},
        {1: 1.0},
        {},
    ]
