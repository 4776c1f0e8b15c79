"""Approximate aggregations using fixed-size mergeable sketches, to avoid shuffling vocabularies or raw scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 registers give distinct counts a standard error below 1%.
HLL_BITS = 14
# This sketch size gives percentiles a rank error of about 0.05 percentage points.
KLL_SIZE = 4096
# Sketches are partially merged in this many tasks first, so that no single task merges them all.
MERGE_TASKS = 64


def vocabulary_growth(docs: DataFrame, day_col: str) -> DataFrame:
    """Return the document count and the estimated daily and cumulative distinct ``terms`` for each day.

    The cumulative union processes one small sketch per calendar day, regardless of corpus size.
    """
    # Terms are hashed first because the sketch would skip the empty string.
    term_hash = when(isnotnull("term"), xxhash64("term"))
    daily_sketches = (
        docs.select(
            day_col, _merge_bucket(), posexplode_outer("terms").alias("pos", "term")
        )
        .groupBy(day_col, "run")
        .agg(
            expr("count_if(coalesce(pos, 0) = 0) AS n"),
            hll_sketch_agg(term_hash, HLL_BITS).alias("sketch"),
        )
        .groupBy(day_col)
        .agg(F.sum("n").alias("n_docs"), hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(day_col))
    return daily_sketches.select(
        day_col,
        "n_docs",
        hll_sketch_estimate("sketch").alias("day_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("terms_so_far"),
    )


def frequent_terms(docs: DataFrame, min_support: float) -> DataFrame:
    """Return ``term, cf, n_total`` for all terms with at least ``min_support`` of the occurrences.

    Terms below half that fraction are never returned. A frequent-items sketch with ``m`` counters has
    an error of at most ``3.5 / m`` of the total, which is kept below a quarter of ``min_support``.
    """
    n_counters = int(16 / min_support)
    occurrences = docs.select(
        _merge_bucket(), explode_outer("terms").alias("term")
    ).filter(isnotnull("term"))
    sketch = (
        occurrences.groupBy("run")
        .agg(
            expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_support)})"))
    return sketch.select(estimates.alias("term", "cf"), "n_total").filter(
        col("cf") >= 0.75 * min_support * col("n_total")
    )


def score_percentiles(
    scores: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate ``pct, n, score`` per key and percentile; ``score`` is always a value observed for that key."""
    sketches = (
        scores.select(*keys, _merge_bucket(), "score")
        .groupBy(*keys, "run")
        .agg(
            count("score").alias("n"),
            kll_sketch_agg_bigint("score", KLL_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias("pct", "score")
    return sketches.select(*keys, "n", pairs).select(*keys, "pct", "n", "score")


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_TASKS).alias("run")
