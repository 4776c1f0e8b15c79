"""Test that each streaming job produces the same result after a restart, a crash and a batch replay."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward import CUTOFF_TIME, build_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_sql,
    group_rows,
    read_rows,
    collect_sorted_rows,
    run_sql,
    parametrize_plans,
)
from topicloom.plans import streams, streams_sql
from topicloom.sources.loads import LoadDirectory
from topicloom.streaming.lines import UploadVectors
from topicloom.streaming.scores import DailyMeans


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run a plan on half of a table, inject a crash while it writes the remaining rows, then restart it."""
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    original_save = LoadDirectory.save

    def run(plan, source_table, writes_before_crash=1):
        tables = build_edge_case_tables()
        rows = tables[source_table]
        late_mask = [
            i % 2 and (source_table != "token_docs" or row[-1] >= CUTOFF_TIME)
            for i, row in enumerate(rows)
        ]
        tables[source_table] = [
            row for row, is_late in zip(rows, late_mask) if not is_late
        ]
        for table_name, table_rows in tables.items():
            append_rows(data_dir, table_name, table_rows)
        plan(spark, data_dir, output_dir)

        append_rows(
            data_dir,
            source_table,
            [row for row, is_late in zip(rows, late_mask) if is_late],
        )
        save_results = []

        def save_then_crash(*args, **kwargs):
            save_results.append(original_save(*args, **kwargs))
            if len(save_results) == writes_before_crash:
                raise InterruptedError("crash for the test")
            return save_results[-1]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="for the test"
        ):
            patch.setattr(LoadDirectory, "save", save_then_crash)
            plan(spark, data_dir, output_dir)
        return plan(spark, data_dir, output_dir), data_dir, output_dir

    return run


@pytest.mark.parametrize(
    ("plan", "streamed", "sql"),
    [
        (streams.stream_field_means, "score_sheets", streams_sql.RUNNING_MEANS),
        (streams.stream_term_counts, "corpus_lines", streams_sql.TERM_FREQUENCIES),
        (streams.stream_search_alerts, "token_docs", streams_sql.SEARCH_ALERTS),
    ],
    ids=["field means", "term counts", "search alerts"],
)
def test_single_sink_streams_recover_from_crash(run_with_stops, plan, streamed, sql):
    result, data_dir, _ = run_with_stops(plan, streamed)
    assert_matches_sql(result, sql, data_dir)


@pytest.mark.parametrize("writes", [1, 2])
def test_daily_means_recover_from_crash(spark, run_with_stops, writes):
    result, data_dir, output_dir = run_with_stops(
        streams.stream_daily_field_means, "score_sheets", writes
    )
    assert_matches_sql(result, streams_sql.DAILY_MEANS, data_dir)
    rejected_sql = """SELECT DISTINCT sheet_id FROM score_sheets
               WHERE taken_at IS NULL OR received_at > taken_at + INTERVAL 72 HOURS"""
    assert_matches_sql(
        DailyMeans(spark, output_dir).set_aside.read().select("sheet_id"),
        rejected_sql,
        data_dir,
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_upload_vectors_recover_from_crash(spark, run_with_stops, writes):
    result, data_dir, output_dir = run_with_stops(
        streams.stream_vectorize_uploads, "stored_files", writes
    )
    uploads = sorted(
        read_rows(data_dir, "stored_files"), key=lambda upload: upload["upload_id"]
    )
    brute_force.assert_file_vectors(result, uploads, ["upload_id"], data_dir)
    quarantined = collect_sorted_rows(
        UploadVectors(spark, output_dir, []).quarantine.read(), "upload_id"
    )
    assert quarantined == [
        upload for upload in uploads if not brute_force.decode_lines(upload["payload"])
    ]


def assert_every_line_is_in_one_chunk(result_df, data_dir):
    lines = run_sql(
        "SELECT DISTINCT source_id, line_id FROM corpus_lines ORDER BY ALL", data_dir
    ).to_pylist()
    chunks = collect_sorted_rows(result_df, "source_id", "chunk_id")
    assigned_lines = sorted(
        (chunk["source_id"], line_id)
        for chunk in chunks
        for line_id in chunk["line_ids"]
    )
    assert assigned_lines == [tuple(line.values()) for line in lines]
    for chunk in chunks:
        assert 0 < chunk["n_lines"] == len(chunk["line_ids"]) <= 5
        assert chunk["is_full"] == (chunk["n_lines"] == 5)
    for source_chunks in group_rows(chunks, "source_id").values():
        assert [chunk["chunk_id"] for chunk in source_chunks] == list(
            range(len(source_chunks))
        )
        assert all(chunk["is_full"] for chunk in source_chunks[:-1])


@pytest.mark.parametrize("writes", [1, 2])
def test_line_chunks_recover_from_crash(run_with_stops, writes):
    result, data_dir, output_dir = run_with_stops(
        streams.stream_chunk_lines, "corpus_lines", writes
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(output_dir, "checkpoint/offsets/0").read_text()
    )
    assert_every_line_is_in_one_chunk(result, data_dir)


@parametrize_plans(streams.stream_chunk_lines)
def test_line_chunks_without_restart(tables, result):
    assert_every_line_is_in_one_chunk(result, tables)


def test_document_projection_reuses_model_across_restarts(spark, run_with_stops):
    result, data_dir, output_dir = run_with_stops(
        streams.stream_project_documents, "token_docs"
    )
    docs = brute_force.read_token_rows(data_dir)
    new_docs = {
        doc["doc_id"]: doc["terms"] for doc in docs if doc["added_at"] >= CUTOFF_TIME
    }
    exact_model = brute_force.ExactModel(
        [doc["terms"] for doc in docs if doc["doc_id"] not in new_docs]
    )
    expected = exact_model.weigh(new_docs.values()) @ exact_model.loadings
    rows = collect_sorted_rows(result, "doc_id")
    vectors = brute_force.dense([row["vector"] for row in rows])
    assert [row["doc_id"] for row in rows] == list(new_docs)
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-5)
    assert len(LoadDirectory(spark, f"{output_dir}/model/terms").loads()) == 1
