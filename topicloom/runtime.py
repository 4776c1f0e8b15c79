"""Spark runtime helpers for session creation, shared storage, checkpointing and partitioning."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results. They clean up unreferenced checkpoints and reduce the
# per-query planning and codegen overhead, since each job runs many queries.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(app_name: str = "topicloom") -> SparkSession:
    """Get or create a session with the library defaults. Master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back on a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topicloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared directory."""
    if output:
        return output.rstrip("/")
    return f"{get_shared_dir(spark)}/topicloom/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    # toDF assigns new attribute ids, avoiding ambiguous columns when the result is joined to its source.
    return df.toDF(*df.columns).checkpoint()


def checkpoint_if_shuffled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` if its plan has a shuffle, to avoid recomputing it. Scans are cheaper to rerun than store."""
    return (
        checkpoint(df)
        if "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        else df
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that feed CPU-heavy work and must not be coalesced."""
    default_partitions = "1" if _is_local(spark) else "200"
    configured_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", default_partitions)
    )
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint. If the plan contains a shuffle, this triggers it."""
    return df.rdd.getNumPartitions()


def partition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` so that downstream aggregations and windows on them need no shuffle."""
    return df.repartition(shuffle_partition_count(df.sparkSession), *keys)


def repartition_if_needed(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan on ``keys`` only if it has too few splits to fully utilize the cluster."""
    return partition_by(scan_df, *keys) if _has_few_splits(scan_df) else scan_df


def distinct_rows(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_if_needed`, but deduplicate first so that duplicates do not cause skew."""
    return (
        partition_by(scan_df.distinct(), *keys)
        if _has_few_splits(scan_df)
        else scan_df.distinct()
    )


def _has_few_splits(scan_df: DataFrame) -> bool:
    return (
        partition_count(scan_df) <= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
