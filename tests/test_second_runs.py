"""Rerunning a job on its existing output recovers from a crash and picks up late-arriving data."""

import pytest

from tests.awkward import CUTOFF_TIME, build_edge_case_tables
from tests.support import append_rows, assert_matches_sql, assert_same_rows
from topicloom.plans import (
    chunks,
    files,
    scores,
    scores_sql,
    vocabulary,
    vocabulary_sql,
)
from topicloom.sources.loads import LoadDirectory, publish, read_published


@pytest.fixture
def run_again(spark, tmp_path, monkeypatch):
    """Run a plan on partial input, append the late rows, crash a rerun at its second write, then retry."""
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "output")
    original_save = LoadDirectory.save

    def run(plan, incremental_table, may_be_late=lambda row: True):
        tables = build_edge_case_tables()
        late_rows = [
            row for row in tables[incremental_table] if row[0] % 2 and may_be_late(row)
        ]
        assert late_rows
        for name, rows in tables.items():
            append_rows(
                data_dir,
                name,
                [
                    row
                    for row in rows
                    if name != incremental_table or row not in late_rows
                ],
            )
        plan(spark, data_dir, output)
        append_rows(data_dir, incremental_table, late_rows)
        saved_loads = []

        def save_or_crash(*args, **kwargs):
            if saved_loads:
                raise InterruptedError
            saved_loads.append(original_save(*args, **kwargs))
            return saved_loads[0]

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(LoadDirectory, "save", save_or_crash)
            plan(spark, data_dir, output)
        return plan(spark, data_dir, output)

    return run


@pytest.mark.parametrize(
    ("plan", "growing"),
    [
        (chunks.vectorize_chunks, "corpus_lines"),
        (files.stage_and_vectorize, "corpus_lines"),
        (files.vectorize_stored_files, "stored_files"),
        (files.upload_by_path, "stored_files"),
    ],
)
def test_rerun_matches_single_run(spark, awkward_dir, run_again, plan, growing):
    results = run_again(plan, growing), plan(spark, awkward_dir)
    rerun_rows, single_run_rows = (df.drop("vector").collect() for df in results)
    assert_same_rows(rerun_rows, single_run_rows)


def test_dictionary_rerun_counts_each_document_once(awkward_dir, run_again):
    result = run_again(
        vocabulary.extend_dictionary,
        "token_docs",
        lambda doc: doc[-1] >= CUTOFF_TIME and doc[0] > 1000,
    )
    assert_matches_sql(result, vocabulary_sql.EXTENDED_DICTIONARY, awkward_dir)


def test_pending_fixes_apply_to_late_arriving_sheets(awkward_dir, run_again):
    assert_matches_sql(
        run_again(scores.merge_score_fixes, "score_sheets"),
        scores_sql.CORRECTED_SHEETS,
        awkward_dir,
    )


def test_superseded_versions_are_listed_for_expiry(spark, tmp_path):
    for size in (1, 2, 3):
        publish(spark.range(size), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3
    assert [
        load.number for load in LoadDirectory(spark, str(tmp_path)).superseded()
    ] == [0, 1]
