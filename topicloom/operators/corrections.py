"""A persistent table of score records that supports late-arriving corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    greatest,
    isnotnull,
    isnull,
    map_from_entries,
    map_zip_with,
    nvl2,
    size,
    struct,
)

from topicloom.functions.scores import drop_null_scores, sum_scores
from topicloom.operators.joins import lookup_join
from topicloom.operators.ordering import get_latest_records
from topicloom.runtime import checkpoint
from topicloom.sources.loads import KeyedTable
from topicloom.sources.tables import SCHEMAS

_FIXES_TYPE = "map<string,struct<fixed_at:timestamp_ntz,fix_id:bigint,score:bigint>>"


class ScoreTable:
    """Score records and their totals, keyed by ``sheet_id``.

    Each record stores the latest fix for each field, so loading fixes is idempotent and
    order-independent. A load rewrites only the affected records.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"sheet_id bigint, scores map<string,bigint>, total bigint, fixes {_FIXES_TYPE}"
        self.records = KeyedTable(spark, f"{path}/records", schema, ["sheet_id"])
        self.unmatched = KeyedTable(
            spark, f"{path}/unmatched", SCHEMAS["score_fixes"], ["fix_id"]
        )

    def add(self, sheets: DataFrame) -> None:
        """Insert the sheets that are not yet in the table and apply any pending fixes for them.

        Rows with the same ``sheet_id`` are treated as duplicates.
        """
        new_df = sheets.dropDuplicates(["sheet_id"]).join(
            self._sheet_ids(), "sheet_id", "left_anti"
        )
        self.records.upsert(
            _with_scores(
                new_df.withColumn("fixes", create_map().cast(_FIXES_TYPE)),
                col("scores"),
            )
        )
        if self.unmatched.loads():
            self.apply(self.unmatched.read())
            self.unmatched.replace(
                self.unmatched.read().join(self._sheet_ids(), "sheet_id", "left_anti")
            )

    def apply(self, fixes: DataFrame) -> None:
        """Upsert each field from its latest fix by ``fixed_at, fix_id``. A null score deletes the field.

        Fixes for sheets that are not in the table are stored in ``unmatched``.
        """
        fix_entry = struct("field_name", struct("fixed_at", "fix_id", "score"))
        fixes_by_sheet = (
            get_latest_records(
                fixes, ["sheet_id", "field_name"], ["fixed_at", "fix_id"]
            )
            .groupBy("sheet_id")
            .agg(map_from_entries(collect_list(fix_entry)).alias("incoming"))
            .join(
                fixes.groupBy("sheet_id").agg(count("*").alias("n_fixes")), "sheet_id"
            )
        )
        affected_df = checkpoint(
            fixes_by_sheet.join(self.records.read_keys(fixes), "sheet_id", "left")
        )
        unmatched_sheets = affected_df.filter(isnull("fixes")).select(
            "sheet_id", "n_fixes"
        )
        self.unmatched.upsert(
            lookup_join(fixes, unmatched_sheets, ["sheet_id"], "n_fixes")
        )

        latest_fixes = map_zip_with(
            "fixes", "incoming", lambda _, old, new: greatest(old, new)
        )
        merged_df = affected_df.filter(isnotnull("fixes")).withColumn(
            "fixes", latest_fixes
        )
        scores = map_zip_with(
            "scores", "fixes", lambda _, score, fix: nvl2(fix, fix["score"], score)
        )
        self.records.upsert(_with_scores(merged_df, scores))

    def read(self) -> DataFrame:
        """Return ``sheet_id, scores, total`` and ``n_fixed``, the number of corrected fields."""
        return self.records.read().select(
            "sheet_id", "scores", "total", size("fixes").alias("n_fixed")
        )

    def _sheet_ids(self) -> DataFrame:
        return self.records.read_with_load().select("sheet_id")


def _with_scores(records: DataFrame, scores: Column) -> DataFrame:
    return records.withColumn("scores", drop_null_scores(scores)).withColumn(
        "total", sum_scores("scores")
    )
