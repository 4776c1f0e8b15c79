"""Row numbering, running sums and top-N selection that avoid shuffling an entire group to one task."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    struct,
    to_json,
)

from topicloom.functions.arrays import mark_run_starts
from topicloom.runtime import checkpoint, shuffle_partition_count

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1
# The largest window group limit that Spark, by default, applies within each task before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each ``by`` group as ``output_col``.

    If set, ``total`` names an additional column containing the group's row count.
    """
    if by and total:
        return running_sum(df, lit(1), order_by, output_col, by, total)
    if by:
        return _number_within_groups(df, order_by, output_col, by)
    n_partitions = shuffle_partition_count(df.sparkSession)
    partitioned_df = checkpoint(
        df.repartitionByRange(n_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    offset, row_count = _range_offsets(partitioned_df, lit(1), n_partitions)
    partitioned_df = partitioned_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(_PARTITION_OFFSET_MASK)
    )
    return (
        partitioned_df.withColumn(total, row_count) if total else partitioned_df
    ).drop("_range")


def running_sum(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[str | Column],
    output_col: str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add the running sum of the integer ``amount`` within each ``by`` group, excluding the current row.

    Rows are range-partitioned into roughly equal partitions, regardless of group size. Each partition
    is summed locally and then offset by the group's sum over the preceding partitions. The partitioned
    data is checkpointed because the range bounds are sampled and must be identical for both steps.
    If set, ``total`` names an additional column containing the sum over the whole group.
    """
    n_partitions = shuffle_partition_count(df.sparkSession)
    partitioned_df = checkpoint(
        df.repartitionByRange(n_partitions, *by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_range", *by)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result_df = partitioned_df.repartitionById(n_partitions, "_range")
    if by:
        result_df = _with_group_offsets(
            result_df, _group_offsets(partitioned_df, amount, by), by
        )
        offset = coalesce("_earlier", lit(0))
        group_total = F.sum(amount).over(local_window) + coalesce("_elsewhere", lit(0))
    else:
        offset, group_total = _range_offsets(partitioned_df, amount, n_partitions)
    new_cols = [
        (offset + F.sum(amount).over(running_window) - amount).alias(output_col)
    ]
    return result_df.select(
        *df.columns, *new_cols, *([group_total.alias(total)] if total else [])
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a one-based ``rank``.

    The limit is applied within each input partition first, which keeps large groups cheap.
    """
    if limit > _MAX_PUSHDOWN_LIMIT:
        local_rank = F.row_number().over(
            Window.partitionBy(*by, "rank").orderBy(*order_by)
        )
        df = (
            df.withColumn("rank", spark_partition_id())
            .withColumn("rank", local_rank)
            .filter(col("rank") <= limit)
        )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def desc_rounded(score_col: str) -> Column:
    """Return a descending sort key rounded to nine decimals, so floating-point noise does not break ties."""
    return rint(col(score_col) * 1e9).desc()


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_cols``."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(df.columns)


def _number_within_groups(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, by: Sequence[str]
) -> DataFrame:
    """Number rows by scanning sorted range partitions, avoiding the second shuffle that a window needs."""

    def number_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, next_number = None, 0
        for keys in batches:
            positions = np.arange(len(keys))
            starts = np.maximum.accumulate(
                positions * mark_run_starts(keys.dictionary_encode().indices.to_numpy())
            )
            row_numbers = (
                positions
                - starts
                + (starts == 0) * (next_number if keys[0].as_py() == last_key else 0)
            )
            last_key = keys[-1].as_py()
            next_number = row_numbers[-1] + 1
            yield pa.array(row_numbers)

    partitioned_df = checkpoint(
        df.repartitionByRange(shuffle_partition_count(df.sparkSession), *by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    row_number = arrow_udf(number_partition, "bigint")(to_json(struct(*by))) + coalesce(
        "_earlier", lit(0)
    )
    joined_df = _with_group_offsets(
        partitioned_df, _group_offsets(partitioned_df, lit(1), by), by
    )
    return joined_df.select(*df.columns, row_number.alias(output_col))


def _range_offsets(
    partitioned_df: DataFrame, amount: Column, n_partitions: int
) -> tuple[Column, Column]:
    """Return the sum over preceding partitions and the grand total. Collects one value per partition."""
    sums = np.zeros(n_partitions, np.int64)
    for partition_id, partition_sum in (
        partitioned_df.groupBy("_range").agg(F.sum(amount)).collect()
    ):
        sums[partition_id] = partition_sum
    return get(lit(sums.cumsum() - sums), "_range"), lit(int(sums.sum())).cast("bigint")


def _group_offsets(
    partitioned_df: DataFrame, amount: Column, by: Sequence[str]
) -> DataFrame:
    """Sum each multi-partition group over preceding and all other partitions (at most two rows per partition)."""
    group_window = Window.partitionBy(*by)
    local_sum = col("_sum")
    return (
        partitioned_df.groupBy("_range", *by)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            struct("_range", *by).alias("_piece"),
            (F.sum(local_sum).over(group_window.orderBy("_range")) - local_sum).alias(
                "_earlier"
            ),
            (F.sum(local_sum).over(group_window) - local_sum).alias("_elsewhere"),
            count("*").over(group_window).alias("_ranges"),
        )
        .filter(col("_ranges") > 1)
    )


def _with_group_offsets(
    partitioned_df: DataFrame, offsets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    join_conditions = [
        col(key).eqNullSafe(col("_piece")[key]) for key in ("_range", *by)
    ]
    return partitioned_df.join(
        broadcast(offsets_df), reduce(and_, join_conditions), "left"
    )
