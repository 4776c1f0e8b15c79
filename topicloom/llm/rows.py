"""Shared handling of null and duplicate ids for operators that compare or order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, max_by, struct

from topicloom.operators.joins import broadcast_if_small
from topicloom.runtime import checkpoint


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    Duplicate detection reads only the key column, and only rows with duplicate keys are aggregated.
    """
    df = df.filter(isnotnull(key))
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return df
    duplicate_keys = broadcast_if_small(checkpoint(duplicate_keys))
    packed = df.select(key, order_by, struct("*").alias("row"))
    deduplicated = (
        packed.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_by("row", struct(order_by)))
    )
    unique_rows = packed.join(duplicate_keys, key, "left_anti").drop(order_by)
    return unique_rows.union(deduplicated).select("row.*")
