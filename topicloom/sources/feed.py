"""Strict parsing of raw JSON messages into score records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from topicloom.functions.big_json import parse_score_payload
from topicloom.sources.tables import write_results

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRICT_TOKENS_PATTERN = rf"\A(?:[ \t\r\n\[\]{{}}:,]++|{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}|true|false|null)++\z"
# Matches through the next string value (skipping keys) and captures everything before it.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}'
)
# Lower bound on Spark's JSON parser limits for nesting depth and for number, key and string length.
_PARSER_LIMIT = 990


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding a ``status`` and, when that is ``ok``, the non-null ``scores``.

    The error statuses are ``not_json``, ``not_object`` and ``bad_value`` (a member that is neither
    null nor a plain 32-bit integer). For duplicate keys, the last value is used.
    Parsing runs in the JVM; only rejected payloads long enough to hit a parser limit fall back to Python.
    """
    payload = col("payload")
    # Values are parsed as strings, so mask JSON string values first or "71" would be accepted as 71.
    masked_payload = regexp_replace(payload, _NEXT_STRING_VALUE_PATTERN, '$1"text"')
    entries = map_entries(from_json(masked_payload, "map<string,string>"))
    sorted_members = sort_array(transform(entries, _member_struct))
    members = col("_members")
    has_valid_scores = forall(members, lambda member: _is_int32(member["value"]))
    status = (
        when(~col("_is_json"), "not_json")
        .when(~payload.rlike(r"\A\s*\{"), "not_object")
        .when(has_valid_scores, "ok")
        .otherwise("bad_value")
    )
    scores = map_from_arrays(members["key"], members["value"]).cast(
        "map<string,bigint>"
    )
    needs_fallback = (
        ~col("_is_json")
        & (octet_length(payload) > _PARSER_LIMIT)
        & payload.rlike(_STRICT_TOKENS_PATTERN)
    )
    fallback_udf = arrow_udf(
        _validate_payloads, "struct<status: string, scores: map<string, bigint>>"
    )
    return (
        messages.withColumn("_is_json", _is_strict_json(payload))
        .withColumn("_second", fallback_udf(when(needs_fallback, payload)))
        .withColumn("_members", sorted_members)
        .withColumn(
            "_members",
            F.filter(
                members, lambda member, i: _is_effective_member(members, member, i)
            ),
        )
        .withColumn("status", coalesce("_second.status", status))
        .withColumn(
            "scores", when(col("status") == "ok", coalesce("_second.scores", scores))
        )
        .drop("_is_json", "_second", "_members")
    )


def load_messages(messages: DataFrame, output: str) -> DataFrame:
    """Parse distinct ``message_id, payload`` rows in a single pass and write the results.

    Valid records go to ``<output>/kind=records`` and invalid ones, with their payload and status, to
    ``<output>/kind=quarantine``. Returns ``message_id, status, scores`` read back from both partitions.
    """
    parsed_df = parse_messages(messages)
    is_ok = col("status") == "ok"
    kind = when(is_ok, "records").otherwise("quarantine")
    output_df = parsed_df.withColumns(
        {"payload": when(~is_ok, col("payload")), "kind": kind}
    )
    return write_results(output_df, output, partition_by=["kind"]).select(
        "message_id", "status", "scores"
    )


def _validate_payloads(payloads: pa.Array) -> pa.Array:
    results = [
        parse_score_payload(payload) if payload else (None, None)
        for payload in payloads.to_pylist()
    ]
    return pa.array(
        results,
        pa.struct({"status": pa.string(), "scores": pa.map_(pa.string(), pa.int64())}),
    )


def _is_strict_json(payload: Column) -> Column:
    """Check for strict JSON, since Spark's parser accepts single quotes and ignores trailing content.

    A regex validates the tokens. The payload must then parse when wrapped in both ``[]`` and
    ``{}``, since trailing content can close one of these wrappers early but never both.
    """
    array_length = json_array_length(concat(lit("["), payload, lit("]")))
    object_keys = json_object_keys(concat(lit('{"":'), payload, lit("}")))
    return coalesce(
        payload.rlike(_STRICT_TOKENS_PATTERN)
        & (array_length == 1)
        & object_keys.isNotNull(),
        lit(False),
    )


def _member_struct(entry: Column, place: Column) -> Column:
    return struct(
        entry["key"].alias("key"), place.alias("place"), entry["value"].alias("value")
    )


def _is_effective_member(members: Column, member: Column, index: Column) -> Column:
    """Check that ``member`` is non-null and last for its key. ``members`` must be sorted by key and position."""
    is_superseded = get(members, index + 1)["key"].eqNullSafe(member["key"])
    return member["value"].isNotNull() & ~is_superseded


def _is_int32(value: Column) -> Column:
    return value.rlike(r"\A-?[0-9]+\z") & value.try_cast("int").isNotNull()
