"""Tests for the CLI and shared directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from topicloom import cli
from topicloom.runtime import resolve_output_dir, get_shared_dir
from topicloom.sources.loads import read_published


def test_vectorize_folder_publishes_vectors_and_problems(spark, tmp_path):
    (tmp_path / "in" / "bucket").mkdir(parents=True)
    (tmp_path / "in" / "unused").mkdir()
    (tmp_path / "in" / "bucket" / "notes.txt").write_text(
        "Quiet ponds gather leaves.\n"
    )
    path_args = ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    cli.main(["vectorize_folder", *path_args, "--prefix", "notes"])
    rows = collect_sorted_rows(
        read_published(spark, f"{tmp_path}/out/vectors"), "line_no"
    )
    assert [row["vector"] for row in rows] == [
        [{"topic": 0, "value": pytest.approx(1)}],
        [],
    ]
    assert read_published(spark, f"{tmp_path}/out/problems").collect() == [
        ("unused", None, "no_input")
    ]


def test_upload_paths_uploads_and_overwrites_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "list").write_text("notes/100%.txt\n")
    args = [
        "upload_paths",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/store",
        "--paths",
        f"{tmp_path}/list",
    ]
    args += ["--bucket", "b", "--base-path", "input"]
    with pytest.raises(Exception, match="no file at"):
        cli.main(args)
    for content in (bytes(range(256)) * 10_000, b"shorter"):
        (tmp_path / "notes" / "100%.txt").write_bytes(content)
        cli.main(args)
        (row,) = read_published(spark, f"{tmp_path}/store/locations").collect()
        assert (row.object_name, Path(row.location).read_bytes()) == (
            "input/100%.txt",
            content,
        )


def test_report_command_applies_options_and_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "prune_dictionary",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--max-terms",
            "3",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_cli_propagates_step_failure(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        cli.main(
            [
                "stage_and_vectorize",
                "--input",
                f"{tmp_path}/missing",
                "--output",
                str(tmp_path),
            ]
        )


def test_default_output_dir_is_under_shared_dir(spark):
    assert resolve_output_dir(spark, None, "job").startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
