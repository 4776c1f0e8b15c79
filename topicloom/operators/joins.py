"""Broadcast and salted joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from topicloom.runtime import shuffle_partition_count

BROADCAST_LIMIT_KEY = "spark.topicloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# A hot key is salted until each salt bucket has at most this fraction of an average task's rows.
_HOT_KEY_FRACTION = 0.25


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum size, in bytes, of a table that the library will broadcast."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast limit. Map columns must be numeric."""
    n_bytes = df.agg(F.sum(_estimate_row_bytes(df))).first()[0]
    return (n_bytes or 0) <= broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit, or a sort-merge join hint otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def select_most_frequent(df: DataFrame, frequency_col: str) -> tuple[DataFrame, float]:
    """Return the most frequent rows that fit the broadcast limit, and their share of the total frequency."""
    bucket = floor(4 * log2(greatest(frequency_col, lit(1))))
    bucket_stats = df.groupBy(bucket).agg(
        F.sum(_estimate_row_bytes(df)), F.sum(col(frequency_col).cast("double"))
    )
    buckets = sorted(bucket_stats.collect(), reverse=True)
    remaining_bytes = broadcast_limit(df)
    covered_freq = 0.0
    for bucket_id, n_bytes, bucket_freq in buckets:
        if n_bytes > remaining_bytes:
            return df.filter(bucket > bucket_id), covered_freq / (
                sum(row[2] or 0 for row in buckets) or 1
            )
        remaining_bytes = remaining_bytes - n_bytes
        covered_freq = covered_freq + (bucket_freq or 0)
    return df, 1.0


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` with a stored or checkpointed ``lookup`` table that has one row per key.

    A small lookup table is broadcast. Otherwise, each key gets a salt count proportional to its frequency
    in ``df``, given by ``frequency_col``, so only the few hot keys are salted and replicated.
    """
    on = list(on)
    n_bytes, total_freq = lookup.agg(
        F.sum(_estimate_row_bytes(lookup)), F.sum(col(frequency_col).cast("double"))
    ).first()
    if (n_bytes or 0) <= broadcast_limit(lookup):
        return df.join(broadcast(lookup), on, how)
    n_buckets = shuffle_partition_count(df.sparkSession) / _HOT_KEY_FRACTION
    n_salts = greatest(ceil(col(frequency_col) * n_buckets / (total_freq or 1)), lit(1))
    # Fewer than n_buckets keys can have multiple salts, which bounds the size of this broadcast.
    hot_keys = broadcast(
        lookup.filter(n_salts > 1).select(*on, n_salts.alias("_salts"))
    )
    primitive_cols = [col(f"`{name}`") for name, dtype in df.dtypes if "<" not in dtype]
    salt = pmod(
        xxhash64(spark_partition_id(), *primitive_cols), coalesce("_salts", lit(1))
    )
    salted_df = df.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``large_df`` with a much smaller ``small_df`` that may have duplicate join keys.

    If ``small_df`` is too large to broadcast, it is replicated once per salt and ``large_df`` is
    salted by a hash of the ``salt_by`` column, which spreads each hot key across that many tasks.
    """
    if fits_broadcast(small_df):
        return large_df.join(broadcast(small_df), list(on), how)
    n_salts = min(shuffle_partition_count(large_df.sparkSession), 64)
    salted_df = large_df.withColumn("_salt", pmod(F.hash(salt_by), lit(n_salts)))
    replicated_df = small_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return sum(field_sizes, lit(8).cast("bigint"))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, (StringType, BinaryType)):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, ArrayType) and not isinstance(dtype.elementType, NumericType):
        n_bytes = aggregate(
            value,
            expr("16L"),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(n_bytes, lit(8))
    if isinstance(dtype, (ArrayType, MapType)):
        return 16 * (greatest(size(value), lit(0)) + 1).cast("bigint")
    if isinstance(dtype, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    return 8
