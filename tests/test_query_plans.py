"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from topicloom.operators import chunk_lsi, records
from topicloom.operators.chunks import with_chunk_columns
from topicloom.operators.joins import BROADCAST_LIMIT_KEY
from topicloom.plans import chunks, inputs, scores, terms
from topicloom.sources.tables import read_table


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_vectorize_chunked_uses_single_shuffle(spark, explain):
    lines_df = with_chunk_columns(
        spark.range(10).selectExpr(
            "id AS line_no", "10 AS n_lines", "string(id) AS text"
        )
    )
    assert extract_shuffle_keys(explain(chunk_lsi.vectorize_chunked(lines_df, []))) == [
        "chunk_id"
    ]


def test_map_chunks_shuffles_text_only_once(spark, awkward_dir, explain):
    plan = explain(chunks.map_chunks(spark, awkward_dir))
    assert plan.partition("BroadcastExchange")[0].count("Exchange") == 1


def test_field_means_uses_column_pruning_and_partial_aggregation(
    spark, awkward_dir, explain
):
    plan = explain(records.field_means(read_table(spark, awkward_dir, "score_sheets")))
    assert extract_shuffle_keys(plan) == ["field_name"]
    assert (
        "partial_count" in plan
        and "ReadSchema: struct<scores:map<string,bigint>>" in plan
    )


def test_cutoff_filter_is_pushed_down_to_scan(spark, awkward_dir, explain):
    old_docs_df, _ = inputs.old_and_new_documents(spark, awkward_dir)
    assert "LessThan(added_at," in explain(old_docs_df)
