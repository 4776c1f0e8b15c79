"""Tests for file storage, text files and incrementally loaded tables."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests import brute_force
from tests.awkward import CUTOFF_TIME, BEFORE_CUTOFF
from tests.support import assert_matches_sql, collect_sorted_rows, parametrize_plans
from topicloom.operators.corrections import ScoreTable
from topicloom.operators.dictionary import IncrementalDictionary
from topicloom.operators.file_vectors import FileVectorTable
from topicloom.plans import files, inputs, scores_sql
from topicloom.sources import text
from topicloom.sources.files import list_files
from topicloom.sources.loads import AppendTable, KeyedTable
from topicloom.sources.tables import SCHEMAS, read_table, write_results


def test_deep_directory_tree_is_listed_in_parallel(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"a/b/c/d/{i}").mkdir(parents=True)
        (tmp_path / f"a/b/c/d/{i}/file").touch()
    partition_sizes = [
        row["count"]
        for row in list_files(spark, str(tmp_path))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 100 and max(partition_sizes) < 50


@parametrize_plans(files.upload_by_path)
def test_upload_by_path(tables, result):
    expected = {}
    for upload in sorted(
        brute_force.current_files(tables),
        key=lambda u: (u["uploaded_at"], u["upload_id"]),
    ):
        name = upload["object_name"].rpartition("/")[2]
        payload = upload["payload"]
        if name not in ("", ".", "..") and len(name.encode()) <= 255:
            target = upload["bucket_name"], f"input/{name}"
            n_sources = expected[target][1] + 1 if target in expected else 1
            expected[target] = (
                upload["object_name"],
                n_sources,
                len(payload),
                sha256(payload).hexdigest(),
            )
    assert sorted(result.collect()) == sorted(
        (*target, *metadata) for target, metadata in expected.items()
    )


@pytest.mark.parametrize("range_bytes", [1, 2, 5, 1000])
def test_lines_are_independent_of_split_size(spark, tmp_path, configure, range_bytes):
    configure(text.SPLIT_BYTES_KEY, range_bytes)
    content = "\ufeffa b\r\n\n\nc\rd 霧燈🌀 and a long line\n"
    (tmp_path / "file").write_bytes(content.encode())
    listing = spark.createDataFrame(
        [("x", "file", len(content.encode()))], ["name", "path", "n_bytes"]
    )
    lines = collect_sorted_rows(
        text.TextFiles(listing, str(tmp_path), ["name"]).lines(), "line_no"
    )
    assert [(row["line_no"], row["text"]) for row in lines] == list(
        enumerate(content.split("\n"))
    )


def test_reported_locations_contain_source_text(spark, awkward_dir, tmp_path):
    lines = collect_sorted_rows(
        files.write_lines(spark, awkward_dir, str(tmp_path)), "line_no"
    )
    locations = (
        AppendTable(spark, f"{tmp_path}/locations", "source_id bigint, location string")
        .read()
        .collect()
    )
    assert {row.source_id for row in locations} == {line["source_id"] for line in lines}
    for source_id, location in locations:
        content = b"".join(
            part.read_bytes() for part in sorted(Path(location).glob("part-*"))
        )
        assert content.decode() == "".join(
            f"{x['text']}\n" for x in lines if x["source_id"] == source_id
        )


def test_write_results_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_results(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_uncommitted_load_is_ignored_and_labeled_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/odd [name]", "id bigint")
    uncommitted_load = table.append(spark.range(5), "first")
    Path(uncommitted_load.location, "_SUCCESS").unlink()
    assert table.read().isEmpty()
    table.append(spark.range(3), "first")
    table.append(spark.range(3), "first")
    assert table.read().count() == 3


def test_keyed_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], max_loads=2
    )
    for version in range(4):
        table.upsert(
            spark.range(version, version + 2).withColumn("version", lit(version))
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert len(table.live_loads()) == 2


def test_applying_fixes_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    table = ScoreTable(spark, str(tmp_path))
    fixes = read_table(spark, awkward_dir, "score_fixes")
    table.add(read_table(spark, awkward_dir, "score_sheets"))
    early_fixes, late_fixes = inputs.split_into_loads(fixes, "fix_id", 2)
    for load in (late_fixes, early_fixes, late_fixes):
        table.apply(load)
    assert_matches_sql(table.read(), scores_sql.CORRECTED_SHEETS, awkward_dir)
    assert collect_sorted_rows(table.unmatched.read(), "fix_id") == collect_sorted_rows(
        fixes.filter("sheet_id = 500"), "fix_id"
    )


def test_dictionary_counts_duplicate_load_once(spark, tmp_path):
    dictionary = IncrementalDictionary(spark, str(tmp_path))
    dictionary.add(
        spark.createDataFrame([(5, ["z", "m"])], ["doc_id", "terms"]), "monday"
    )
    for _ in range(2):
        dictionary.add(
            spark.createDataFrame([(1, ["z", "z", "a"])], ["doc_id", "terms"]),
            "tuesday",
        )
    rows = dictionary.read().select("term", "term_id", "df", "cf").collect()
    assert sorted(rows) == [("a", 2, 1, 1), ("m", 0, 1, 1), ("z", 1, 2, 3)]


def test_vector_table_recomputes_only_changed_files(spark, tmp_path):
    def create_uploads_df(*rows):
        return spark.createDataFrame(
            [(i, "b", *rest) for i, *rest in rows], SCHEMAS["stored_files"]
        )

    table = FileVectorTable(spark, str(tmp_path))
    table.merge(
        create_uploads_df(
            (1, "kept", b"fox", CUTOFF_TIME),
            (2, "cut", b"a\nb\nc", BEFORE_CUTOFF),
            (3, "bad", b"ok", BEFORE_CUTOFF),
        ),
        [],
    )
    # The invalid UTF-8 byte is synthetic test data.
    updates_df = create_uploads_df(
        (4, "kept", b"stale", BEFORE_CUTOFF),
        (5, "cut", b"a", CUTOFF_TIME),
        (6, "bad", b"\xff", CUTOFF_TIME),
    )
    table.merge(updates_df, [])
    table.merge(updates_df, [])
    assert sorted(table.read().select("upload_id", "line_no").collect()) == [
        (1, 0),
        (5, 0),
    ]
    assert table.vectors.read_with_load().filter("load > 0").select(
        "upload_id"
    ).collect() == [(5,)]
    assert table.invalid().collect() == [("b", "bad", 6)]
    table.compact()
    assert table.vectors.read().count() == table.read().count() == 2
