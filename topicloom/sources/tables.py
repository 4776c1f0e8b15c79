"""Input table schemas and readers, and the sink for final results."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "corpus_lines": (
        "line_id bigint, source_id bigint, text string, "
        "written_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "stored_files": (
        "upload_id bigint, bucket_name string, object_name string, "
        "payload binary, uploaded_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string",
    "articles": "doc_id bigint, text string",
    "split_samples": "sample_id bigint, sentences array<string>",
    "token_docs": (
        "doc_id bigint, collection_id bigint, tokens array<string>, added_at timestamp_ntz"
    ),
    "doc_labels": "doc_id bigint, theme string",
    "saved_searches": "search_id bigint, tokens array<string>",
    "stop_words": "word string, list_name string",
    "score_sheets": (
        "sheet_id bigint, school_id bigint, exam_code string, scores map<string,bigint>, "
        "taken_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_fixes": (
        "fix_id bigint, sheet_id bigint, field_name string, score bigint, fixed_at timestamp_ntz"
    ),
    "score_grid": (
        "entry_id bigint, school_id bigint, "
        "reading bigint, arithmetic bigint, science bigint, civics bigint"
    ),
    "score_feed": "message_id bigint, payload string, received_at timestamp_ntz",
    "schools": "school_id bigint, district string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{escape_glob(data_dir)}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that picks up new Parquet files as they arrive."""
    # The file stream source rejects a plain path to a single file but accepts a glob that matches it.
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escape_glob(data_dir)}/{{{table_name}.parquet}}")
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, int]]
) -> DataFrame:
    """Create a ``record_id, scores`` DataFrame from in-memory records, assigning ids in input order."""
    rows = [(record_id, dict(record)) for record_id, record in enumerate(records)]
    return spark.createDataFrame(rows, "record_id bigint, scores map<string,bigint>")


def write_results(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``path``, which must not already exist, and read it back."""
    df.write.format(file_format).partitionBy(*partition_by).save(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .format(file_format)
        .load(escape_glob(path))
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
