"""Plans for storing, listing, validating, reading and vectorizing text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
)

from topicloom import jobs
from topicloom.operators.chunks import CHUNK_SIZE
from topicloom.operators.file_vectors import FileVectorTable
from topicloom.operators.ordering import number_rows
from topicloom.plans import inputs
from topicloom.runtime import checkpoint, resolve_output_dir, partition_by
from topicloom.sources import buckets, text
from topicloom.sources.files import write_files
from topicloom.sources.loads import publish
from topicloom.sources.tables import read_table


def vectorize_stored_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = jobs.INPUT_PREFIX,
) -> DataFrame:
    """Extract the upload log to a directory and vectorize one input file per bucket.

    A bucket's input is its first file by name under ``prefix``. A separate topic model is fitted for
    each five-line chunk, and each line yields a row with its ``line_no`` and ``vector``. Buckets whose
    input is missing or cannot be decoded are listed in ``<output>/problems``.
    """
    output_dir = resolve_output_dir(spark, output, "vectorize_stored_files")
    root = inputs.unpack_files(spark, data_dir, output_dir)
    return jobs.vectorize_buckets(
        spark, root, prefix, output_dir, inputs.english_stop_words(spark, data_dir)
    )


def stage_and_vectorize(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Stage the ``corpus_lines`` table as text, then vectorize it in five-line chunks.

    The text is written to ``staging`` (default ``<output>/input``), replacing any previously staged text.
    Output rows correspond to the lines as read back, so an embedded line feed yields two rows.
    """
    output_dir = resolve_output_dir(spark, output, "stage_and_vectorize")
    staging = staging or f"{output_dir}/input"
    jobs.stage_lines(read_table(spark, data_dir, "corpus_lines"), staging)
    return jobs.vectorize_staged(
        spark, staging, output_dir, inputs.english_stop_words(spark, data_dir)
    )


def upload_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the upload log into a file store in batches, keeping the latest version of each file.

    Returns each file's latest upload with the size and SHA-256 of the bytes actually stored.
    """
    store = buckets.FileStore(spark, resolve_output_dir(spark, output, "upload_files"))
    for batch in inputs.split_into_loads(
        read_table(spark, data_dir, "stored_files"), "upload_id"
    ):
        store.upload(batch)
    return store.describe().drop("location")


def upload_by_path(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_path: str = "input",
) -> DataFrame:
    """Extract the upload log to a directory and upload each file from there to ``base_path``.

    When files in a bucket share a file name, the latest is kept; ``n_sources`` counts the candidates.
    Rows with invalid file names are quarantined in ``<output>/set_aside``, and the location of each
    stored file is recorded in ``<output>/locations``.
    """
    output_dir = resolve_output_dir(spark, output, "upload_by_path")
    name = buckets.file_name("source_name")
    current = buckets.current_files(read_table(spark, data_dir, "stored_files"))
    current = checkpoint(
        partition_by(current, "upload_id").withColumnRenamed(
            "object_name", "source_name"
        )
    )
    publish(current.filter(~buckets.is_file_name(name)), f"{output_dir}/set_aside")
    sources = current.filter(buckets.is_file_name(name)).withColumn(
        "source", concat_ws("/", "upload_id", name)
    )
    write_files(sources.withColumnRenamed("source", "path"), f"{output_dir}/sources")

    store = buckets.FileStore(spark, f"{output_dir}/store")
    uploads = store.upload_paths(
        sources.drop("payload"), f"{output_dir}/sources", base_path
    )
    latest_source = max_by("source_name", struct(*buckets.UPLOAD_VERSION)).alias(
        "source_name"
    )
    source_summary = uploads.groupBy(*buckets.FILE_KEY).agg(
        latest_source, count("*").alias("n_sources")
    )
    stored = publish(
        source_summary.join(store.describe(), list(buckets.FILE_KEY)),
        f"{output_dir}/locations",
    )
    return stored.select(*source_summary.columns, "n_bytes", "digest")


def refresh_file_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = inputs.CUTOFF,
) -> DataFrame:
    """Build a vector table from the uploads before the cutoff, then incrementally merge the rest.

    Only files with a newer upload are vectorized again. Returns the table, which holds the lines of
    all current files that can be decoded; the others are reported in ``<output>/invalid``.
    """
    output_dir = resolve_output_dir(spark, output, "refresh_file_vectors")
    uploads = read_table(spark, data_dir, "stored_files")
    stop_words = inputs.english_stop_words(spark, data_dir)
    table = FileVectorTable(spark, output_dir)
    table.merge(uploads.filter(~inputs.is_new("uploaded_at", cutoff)), stop_words)
    table.merge(uploads.filter(inputs.is_new("uploaded_at", cutoff)), stop_words)
    publish(table.invalid(), f"{output_dir}/invalid")
    return table.read()


def list_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = jobs.INPUT_PREFIX,
) -> DataFrame:
    """Extract the upload log to a directory and list the files whose names start with ``prefix``.

    ``pos`` is a file's index among its bucket's matches, ordered by name. Empty and hidden files are included.
    """
    root = inputs.unpack_files(
        spark, data_dir, resolve_output_dir(spark, output, "list_files")
    )
    files = buckets.list_files(spark, root, prefix).drop("path")
    numbered = number_rows(files, ["object_name"], "pos", ["bucket_name"])
    return numbered.select(*buckets.FILE_KEY, "pos", "n_bytes")


def first_file(
    spark: SparkSession, data_dir: str, prefix: str = jobs.INPUT_PREFIX
) -> DataFrame:
    """Return the file the vectorization job would select in each bucket, using only the upload log.

    A bucket with no matching file still gets a row, with ``n_matches`` 0 and null file columns.
    """
    uploads = read_table(spark, data_dir, "stored_files")
    metadata = uploads.withColumn("n_bytes", length("payload").cast("bigint")).drop(
        "payload"
    )
    first_matches = buckets.first_file(buckets.current_files(metadata), prefix)
    return first_matches.select(
        "bucket_name", "n_matches", "object_name", "upload_id", "n_bytes"
    )


def read_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the upload log to a directory and return every file's numbered lines.

    Files that cannot be decoded are skipped entirely and reported in ``<output>/invalid``.
    """
    output_dir = resolve_output_dir(spark, output, "read_lines")
    root = inputs.unpack_files(spark, data_dir, output_dir)
    files = text.TextFiles(buckets.list_files(spark, root), root, buckets.FILE_KEY)
    publish(files.invalid(), f"{output_dir}/invalid")
    return files.lines().drop("n_lines")


def write_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the lines as ordered text partitioned by source, and return the numbered lines as read back.

    Each source's directory is listed in ``<output>/locations``, and rows with null text are quarantined
    in ``<output>/set_aside``.
    """
    output_dir = resolve_output_dir(spark, output, "write_lines")
    lines = read_table(spark, data_dir, "corpus_lines")
    location = jobs.stage_lines(lines, output_dir, by="source_id")
    sources = lines.filter(isnotnull("text")).select("source_id").distinct()
    partition_path = concat(lit(f"{location}/source_id="), "source_id")
    publish(sources.withColumn("location", partition_path), f"{output_dir}/locations")
    stored = text.open_text(spark, f"{output_dir}/text").lines()
    return stored.select(
        col("part_of").cast("bigint").alias("source_id"), "line_no", "text"
    )


def check_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload of each current file to detect bad input before running a job.

    Returns each file's size, UTF-8 validity, counts of lines, empty lines, chunks and CRLF endings, and
    whether it starts with a byte-order mark.
    """
    files = buckets.current_files(
        text.describe_payloads(read_table(spark, data_dir, "stored_files"))
    )
    n_chunks = expr(f"(n_lines + {CHUNK_SIZE - 1}) div {CHUNK_SIZE}").alias("n_chunks")
    stat_cols = [
        "n_bytes",
        "is_utf8",
        "n_lines",
        "n_empty",
        n_chunks,
        "n_crlf",
        "has_bom",
    ]
    return files.select(*buckets.FILE_KEY, *stat_cols)
