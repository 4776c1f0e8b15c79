"""Test that the skew-resistant operators match the results of a plain sort or join."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id
from pyspark.sql.types import StringType

from topicloom.operators import joins
from topicloom.operators.chunks import assign_chunks, map_chunks
from topicloom.operators.ordering import number_rows, running_sum, top_per_group


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "hot", "hot", "cold"]), st.integers(0, 9)),
        max_size=40,
    )
)
def test_running_sums_within_groups(spark, items):
    rows = [(i, group, amount) for i, (group, amount) in enumerate(items)]
    df = spark.createDataFrame(rows[::-1], "id bigint, key string, amount bigint")
    result = running_sum(df, col("amount"), ["id"], "before", ["key"], "total")
    assert sorted(result.select("id", "before", "total").collect()) == [
        (
            i,
            sum(n for key, n in items[:i] if key == group),
            sum(n for key, n in items if key == group),
        )
        for i, group, _ in rows
    ]


def test_running_sum_spreads_skewed_group_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    by_partition = running_sum(df, lit(1), ["id"], "place", ["key"]).groupBy(
        spark_partition_id()
    )
    partition_stats = by_partition.agg(
        count("place").alias("n"), F.max("place").alias("last")
    ).collect()
    assert max(row.n for row in partition_stats) < 8000
    assert max(row.last for row in partition_stats) == 17_999


def test_row_numbers_continue_across_batches_and_range_partitions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(600).selectExpr("id", "nullif(id % 3, 0) AS key")
    assert (
        number_rows(df, ["id"], "place", ["key"]).filter("place = id div 3").count()
        == 600
    )


def test_top_per_group_with_large_limit(spark):
    top_df = top_per_group(
        spark.range(9000).selectExpr("id", "0 AS key"), ["key"], [desc("id")], 1500
    )
    assert sorted(top_df.select("rank", "id").collect()) == [
        (rank, 9000 - rank) for rank in range(1, 1501)
    ]


def test_chunks_ignore_gaps_in_ids(spark):
    lines_df = spark.createDataFrame([(i,) for i in (40, 3, 21, 8, 20, 9)], ["line_id"])
    rows = sorted(assign_chunks(lines_df, ["line_id"]).collect())
    assert [(row.chunk_id, row.chunk_size) for row in rows] == [(0, 5)] * 5 + [(1, 1)]


def test_map_chunks_allows_variable_length_output(spark):
    lines_df = spark.createDataFrame(
        [(9, "c"), (1, "a"), (5, None), (12, "d")], ["id", "text"]
    )
    result = map_chunks(
        lines_df,
        lambda texts: [repr(texts), "end"],
        "text",
        "out",
        StringType(),
        ["id"],
        3,
    )
    assert sorted(result.collect()) == [
        (0, 0, 1, "['a', None, 'c']"),
        (0, 1, 5, "end"),
        (1, 0, 12, "['d']"),
        (1, 1, None, "end"),
    ]


@pytest.mark.parametrize(
    "limit", [0, 1100, 1 << 20], ids=["nothing", "hot keys", "everything"]
)
def test_joins_match_plain_join_at_any_broadcast_limit(spark, configure, limit):
    configure(joins.BROADCAST_LIMIT_KEY, limit)
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(200).selectExpr("id AS key", "200 - id AS frequency")
    assert joins.fits_broadcast(lookup_df) == (limit > 1100)
    joined_df = joins.lookup_join(df, lookup_df, ["key"], "frequency")
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "key").collect())
    salted_df = joins.salted_join(df, lookup_df.union(lookup_df), ["key"], "id", "left")
    assert sorted(salted_df.collect()) == sorted(
        df.join(lookup_df.union(lookup_df), "key", "left").collect()
    )


def test_chained_lookup_joins_on_prepartitioned_input_aggregate_correctly(
    spark, configure
):
    configure(joins.BROADCAST_LIMIT_KEY, 0)
    df = (
        spark.range(900)
        .selectExpr("id", "if(id < 300, 0, id % 10) AS key")
        .repartition(4, "key")
    )
    counts_df = df.groupBy("key").count()
    first_join_df = joins.lookup_join(df, counts_df, ["key"], "count").drop("count")
    second_join_df = joins.lookup_join(
        first_join_df, counts_df, ["key"], "count"
    ).selectExpr("count", "count(*) OVER (PARTITION BY key) AS n")
    assert second_join_df.filter("n = count").count() == second_join_df.count() == 900


def test_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    configure(joins.BROADCAST_LIMIT_KEY, 0)
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(4000).selectExpr("id", "if(id < 3600, 0, id) AS key")
    joined_df = joins.lookup_join(
        df, df.groupBy("key").agg(count("*").alias("n")), ["key"], "n"
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2400
    )
