"""Tests for score totals, rounding and message parsing."""

import json
import random

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.awkward import PAYLOADS
from topicloom.functions.big_json import parse_score_payload
from topicloom.functions.scores import rounded_mean
from topicloom.operators import records
from topicloom.plans import scores
from topicloom.sources.feed import parse_messages
from topicloom.sources.tables import from_records


def test_field_means_ignore_records_missing_the_field(spark):
    means_df = records.field_means(from_records(spark, [{"a": 1, "b": 2}, {"a": 3}]))
    assert {row.field_name: (row.n, row.mean) for row in means_df.collect()} == {
        "a": (2, 2.0),
        "b": (1, 2.0),
        "合計": (2, 3.0),
    }


def test_add_row_total_includes_and_overwrites_existing_total(spark):
    totals_df = records.add_row_total(
        from_records(spark, [{"a": 1, "total": 5}, {}]), "total"
    )
    assert dict(totals_df.collect()) == {0: {"a": 1, "total": 6}, 1: {"total": 0}}


def test_rounded_mean_matches_python_round(spark):
    count_col = explode(lit([3, 8, 40, 200, 1000])).alias("n")
    operands_df = spark.range(-2000, 2000).select("id", count_col)
    for total, count, mean in operands_df.select(
        "*", rounded_mean(col("id"), col("n"))
    ).collect():
        assert mean == round(total / count, 2)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "rows", [[{"a": 2**62, "b": 2**62}], [{"a": 2**62}] * 2], ids=["record", "field"]
)
def test_sum_raises_on_int64_overflow(spark, configure, rows, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="does not fit 64 bits"):
        records.field_means(from_records(spark, rows)).collect()


def test_invalid_messages_are_quarantined_with_payload(spark, awkward_dir, tmp_path):
    status_df = scores.load_score_records(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/messages/kind=quarantine")
    status_by_payload = dict(quarantine_df.select("payload", "status").collect())
    assert quarantine_df.count() == status_df.filter("status != 'ok'").count()
    assert [status_by_payload[p] for p in ("{'a': 1}", "42", '{"a": "71"}')] == [
        "not_json",
        "not_object",
        "bad_value",
    ]


def parse_reference_scores(payload):
    try:
        value = json.loads(payload, parse_constant=int)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    non_null_scores = {key: score for key, score in value.items() if score is not None}
    if all(
        type(score) is int and -(2**31) <= score < 2**31
        for score in non_null_scores.values()
    ):
        return "ok", non_null_scores
    return "bad_value", None


def test_parse_messages_matches_python_json_on_fuzzed_payloads(spark):
    # Generate synthetic corrupt payloads by splicing random fragments into known messages.
    rng = random.Random(0)
    fragments = [
        "",
        *'{}[]:,"\\ \n\x0c-0.e1',
        '"a"',
        "null",
        ', "a": 7',
        "\\u0041",
        "é",
        "Infinity",
    ]
    payloads = []
    for payload in rng.choices(PAYLOADS[1:], k=20_000):
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randrange(2) :]
            )
        payloads.append((payload,))
    for row in parse_messages(spark.createDataFrame(payloads, ["payload"])).collect():
        assert (row.status, row.scores) == parse_reference_scores(
            row.payload
        ), row.payload


def test_parses_messages_exceeding_spark_json_parser_limits(spark):
    # These oversized messages are synthetic test data.
    long_number, long_key = "1" * 1001, "k" * 50_001
    expected = {
        f'{{"a":{long_number}}}': ("bad_value", None),
        '{"a":' + "[" * 5000 + "]" * 5000 + "}": ("bad_value", None),
        '{"a":' + "[" * 5000 + "]" * 4999 + "}": ("not_json", None),
        long_number: ("not_object", None),
        f'{{"a":{long_number},"a":5}}': ("ok", {"a": 5}),
        f'{{"{long_key}":7,"b":null}}': ("ok", {long_key: 7}),
    }
    parsed_df = parse_messages(
        spark.createDataFrame([(payload,) for payload in expected], ["payload"])
    )
    assert {
        row.payload: (row.status, row.scores) for row in parsed_df.collect()
    } == expected
    means_df = records.field_means(parsed_df.filter("status = 'ok'"))
    assert dict(means_df.select("field_name", "mean").collect()) == {
        "a": 5,
        long_key: 7,
        "合計": 6,
    }


def test_fallback_parser_matches_python_json():
    rng = random.Random(0)
    tokens = [
        *"{}[]:,",
        '"a"',
        '"\\u0061"',
        "1",
        "-0",
        "1.5",
        "null",
        '"b" : 2',
        '{ "a" :',
        "[ ]",
        "{ }",
    ]
    for _ in range(100_000):
        payload = " ".join(rng.choices(tokens, k=rng.randrange(1, 7)))
        assert parse_score_payload(payload) == parse_reference_scores(payload), payload
