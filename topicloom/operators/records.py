"""Totals, means and distributions of score records.

Records have either a ``scores`` map or one column per field. Both forms are unpivoted to
``field_name, score`` rows. Every summary uses map-side partial aggregation before the shuffle,
so a field shared by all records does not become a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    covar_pop,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    posexplode_outer,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_sum,
    var_pop,
    when,
)

from topicloom.functions.scores import (
    TOTAL_FIELD,
    drop_null_scores,
    sum_scores,
    rounded_mean,
    fail_on_overflow,
    with_total,
)
from topicloom.operators.joins import lookup_join
from topicloom.operators.ordering import running_sum
from topicloom.runtime import checkpoint


def from_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace the ``fields`` columns with a single ``scores`` map."""
    scores = map_from_arrays(
        lit(list(fields)), array(*[col(f).cast("bigint") for f in fields])
    )
    return df.withColumn("scores", scores).drop(*fields)


def add_row_total(records: DataFrame, total_field: str = TOTAL_FIELD) -> DataFrame:
    """Add the sum of each record's scores to its ``scores`` map under ``total_field``."""
    return records.withColumn("scores", with_total("scores", total_field))


def melt(records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``scores`` into one row of ``keep_cols`` and ``field_name, score`` per non-null score."""
    exploded_df = records.select(
        *keep_cols, explode_outer("scores").alias("field_name", "score")
    )
    return exploded_df.filter(isnotnull("score"))


def melt_with_total(
    records: DataFrame, keep_cols: Sequence[str] = (), total_field: str = TOTAL_FIELD
) -> DataFrame:
    """Apply the equivalent of :func:`add_row_total` then :func:`melt`, without building intermediate maps."""
    # The total has a null key until any input field named total_field has been filtered out.
    total = array(
        struct(
            lit(None).cast("string").alias("key"), sum_scores("scores").alias("value")
        )
    )
    entries_df = records.select(
        *keep_cols, coalesce(concat(map_entries("scores"), total), total).alias("all")
    )
    return (
        entries_df.select(*keep_cols, inline_outer("all").alias("field_name", "score"))
        .filter(isnotnull("score") & ~col("field_name").eqNullSafe(total_field))
        .fillna(total_field, ["field_name"])
    )


def mean_by_key(scores: DataFrame, keys: Sequence[str], digits: int = 2) -> DataFrame:
    """Compute ``n, score_sum`` and the rounded ``mean`` of ``score`` for each key."""
    return scores.groupBy(*keys).agg(*_mean_columns(F.count("score"), "score", digits))


def combine_means(means: DataFrame, keys: Sequence[str], digits: int = 2) -> DataFrame:
    """Merge results of :func:`mean_by_key` using their sums and counts, rather than averaging the means."""
    return means.groupBy(*keys).agg(*_mean_columns(F.sum("n"), "score_sum", digits))


def field_means(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean of each field, including the total, over the records that contain it."""
    return mean_by_key(melt_with_total(records, by), [*by, "field_name"])


def roll_up_means(means: DataFrame, levels: dict[str, Sequence[str]]) -> DataFrame:
    """Roll up the finest-grained ``n, score_sum`` into per-field means for each named grouping set in ``levels``."""
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    grouping_sets = [
        struct(
            lit(level_name).alias("level"),
            *[when(lit(key in level_keys), col(key)).alias(key) for key in keys],
        )
        for level_name, level_keys in levels.items()
    ]
    expanded_df = means.select(
        inline(array(*grouping_sets)), "field_name", "n", "score_sum"
    )
    return combine_means(expanded_df, ["level", *keys, "field_name"])


def group_values(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's ``scores`` in ascending order. Only a count per distinct score is shuffled."""
    runs = sort_array(collect_list(struct("score", col("n").cast("int").alias("n"))))
    sorted_scores = flatten(
        transform(runs, lambda run: array_repeat(run["score"], run["n"]))
    )
    return (
        _histogram(scores, keys)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), sorted_scores.alias("scores"))
    )


def spread_by_key(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n, lowest, highest``, the exact ``median`` and the population standard ``deviation`` per key.

    The median comes from cumulative counts of distinct scores, so no task collects all of a key's scores.
    Scores are centered on the median before squaring, which keeps the variance numerically stable for large values.
    """

    def score_at(index_expr: str) -> Column:
        return expr(
            f"max(if({index_expr} BETWEEN below AND below + n - 1, double(score), null))"
        )

    cumulative_df = running_sum(
        _histogram(scores, keys), col("n"), ["score"], "below", keys, total="size"
    )
    cumulative_df = cumulative_df.withColumn("key", struct(*keys))
    median = (score_at("(size - 1) div 2") + score_at("size div 2")) / 2
    medians_df = checkpoint(
        cumulative_df.groupBy("key").agg(
            median.alias("median"), F.count("*").alias("distinct")
        )
    )
    variance_expr = "sum(n * pow(score - median, 2)) / sum(n) - pow(sum(n * (score - median)) / sum(n), 2)"
    return (
        lookup_join(cumulative_df, medians_df, ["key"], "distinct")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
            F.max("median").alias("median"),
            sqrt(expr(variance_expr)).alias("deviation"),
        )
    )


def with_rank_stats(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` with the ``rank`` and ``share_below`` of ``value_col`` in its group.

    The highest value has rank 1 and ties share a rank; ``share_below`` is the fraction of rows with a lower
    value. Ranks are computed on distinct values and joined back, which avoids sorting all rows of a large group.
    """
    join_key = struct(*by, value_col).alias("_key")
    histogram = df.groupBy(*by, value_col).agg(F.count("*").alias("_ties"))
    cumulative_df = running_sum(
        histogram, col("_ties"), [desc(value_col)], "above", by, total="size"
    )
    rank_stats = struct(
        (col("above") + 1).alias("rank"),
        ((col("size") - col("above") - col("_ties")) / col("size")).alias(
            "share_below"
        ),
    )
    ranks_df = checkpoint(
        cumulative_df.select(join_key, "_ties", rank_stats.alias(output_col))
    )
    return lookup_join(df.select("*", join_key), ranks_df, ["_key"], "_ties").drop(
        "_key", "_ties"
    )


def field_correlations(records: DataFrame) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of fields over the ``n`` records that have both.

    The correlation is null if either field is constant across those records. Pairs are generated
    within each record and partially aggregated before the shuffle.
    """
    entries_df = records.select(
        sort_array(map_entries(drop_null_scores("scores"))).alias("entries")
    )
    pairs_df = entries_df.select(
        "entries", posexplode_outer("entries").alias("pos", "a")
    ).select(
        "a", explode(F.slice("entries", col("pos") + 2, size("entries"))).alias("b")
    )
    x, y = col("a.value"), col("b.value")
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    clamped_coefficient = (
        when(F.abs(coefficient) < 1e-9, 0.0)
        .when(F.abs(coefficient) > 1, signum(coefficient))
        .otherwise(coefficient)
    )
    return pairs_df.groupBy(
        col("a.key").alias("field_a"), col("b.key").alias("field_b")
    ).agg(
        F.count("*").alias("n"),
        when(both_vary, clamped_coefficient).alias("correlation"),
    )


def _mean_columns(count: Column, sum_col: str, digits: int) -> list[Column]:
    total = fail_on_overflow(try_sum(sum_col))
    return [
        count.alias("n"),
        total.alias("score_sum"),
        rounded_mean(total, count, digits).alias("mean"),
    ]


def _histogram(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores.groupBy(*keys, "score").agg(F.count("*").alias("n"))
