"""Streaming jobs that incrementally update field means from incoming score records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from topicloom.operators.records import combine_means, field_means
from topicloom.runtime import checkpoint
from topicloom.sources.loads import AppendTable, KeyedTable
from topicloom.sources.tables import SCHEMAS
from topicloom.streaming.common import (
    deduplicate_stream,
    upsert_aggregates,
    start_foreach_batch,
)

_MEANS_SCHEMA = "field_name string, n bigint, score_sum bigint, mean double"
_DAILY_MEANS_SCHEMA = f"taken_on date, {_MEANS_SCHEMA}"
_QUARANTINE_SCHEMA = f"{SCHEMAS['score_sheets']}, reason string"


class RunningMeans:
    """Maintain the running mean of each field and of the total score in the ``means`` table."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.means = KeyedTable(spark, f"{output}/means", _MEANS_SCHEMA, ["field_name"])

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of ``scores``, including late and duplicate rows."""
        return upsert_aggregates(
            field_means(records), self.means, self.output, interval
        )


class DailyMeans:
    """Maintain field means per exam day in ``means``; quarantine late or undated sheets in ``set_aside``.

    Lateness is measured per sheet, from ``taken_at`` to ``received_at``, rather than against a
    watermark. The result is therefore independent of input order and micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, output: str, grace_hours: int = 72):
        self.output = output
        self.grace = expr(f"INTERVAL {grace_hours:d} HOURS")
        self.means = KeyedTable(
            spark, f"{output}/means", _DAILY_MEANS_SCHEMA, ["taken_on", "field_name"]
        )
        self.set_aside = AppendTable(spark, f"{output}/set_aside", _QUARANTINE_SCHEMA)

    def start(self, sheets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of score sheets, deduplicated by ``sheet_id``."""
        return start_foreach_batch(
            deduplicate_stream(sheets, "sheet_id"), self._add, self.output, interval
        )

    def _add(self, sheets: DataFrame, label: str) -> None:
        is_late = col("received_at") - col("taken_at") > self.grace
        reason = when(isnull("taken_at"), "undated").when(is_late, "late")
        sheets = checkpoint(sheets.withColumn("reason", reason))
        self.set_aside.append(sheets.filter(isnotnull("reason")), label)

        valid_sheets = sheets.filter(isnull("reason")).withColumn(
            "taken_on", to_date("taken_at")
        )
        batch_means = checkpoint(field_means(valid_sheets, ["taken_on"]))
        existing_means = self.means.read_keys(batch_means)
        self.means.upsert(
            combine_means(batch_means.unionByName(existing_means), self.means.keys),
            label,
        )
