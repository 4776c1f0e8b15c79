"""A persistent table of line vectors that is updated incrementally as files are replaced."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from topicloom.operators.chunk_lsi import VECTOR_SCHEMA, vectorize_chunked
from topicloom.operators.chunks import with_chunk_columns
from topicloom.operators.joins import lookup_join
from topicloom.runtime import checkpoint
from topicloom.sources.buckets import FILE_KEY, newer_uploads
from topicloom.sources.loads import AppendTable, KeyedTable
from topicloom.sources.text import is_utf8, explode_payload_lines

_VECTORS_SCHEMA = (
    "bucket_name string, object_name string, line_no bigint, upload_id bigint, "
    f"{VECTOR_SCHEMA}, merge_id string"
)
_CATALOG_SCHEMA = (
    "bucket_name string, object_name string, upload_id bigint, uploaded_at timestamp_ntz, "
    "n_bytes int, is_utf8 boolean, merge_id string"
)


def vectorize_payloads(
    files: DataFrame, stop_words: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the chunk-level topic vector of every line in the files whose ``payload`` is valid UTF-8."""
    return vectorize_chunked(
        with_chunk_columns(explode_payload_lines(files, keys)), stop_words, keys
    )


class FileVectorTable:
    """Line vectors for the current version of every file that is valid UTF-8.

    A merge appends vectors for the changed files only, then upserts the catalog to reference them.
    The upsert atomically publishes the new rows and logically deletes the replaced files' old rows,
    without rewriting the vectors of other files. :meth:`compact` reclaims the deleted rows' storage.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.vectors = AppendTable(spark, f"{path}/vectors", _VECTORS_SCHEMA)
        self.catalog = KeyedTable(spark, f"{path}/catalog", _CATALOG_SCHEMA, FILE_KEY)

    def merge(self, uploads: DataFrame, stop_words: Sequence[str]) -> None:
        """Vectorize and store the files in ``uploads`` that are new or newer than the stored version."""
        changed_files = checkpoint(newer_uploads(uploads, self.catalog.read()))
        if changed_files.isEmpty():
            return
        merge_id = lit(uuid.uuid4().hex)
        vectors = vectorize_payloads(
            changed_files, stop_words, [*FILE_KEY, "upload_id"]
        )
        self.vectors.append(vectors.withColumn("merge_id", merge_id))
        metadata_cols = {
            "n_bytes": length("payload"),
            "is_utf8": is_utf8(col("payload")),
            "merge_id": merge_id,
        }
        if self.catalog.upsert(changed_files.withColumns(metadata_cols)).is_full:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table without its deleted rows. Called by :meth:`merge` whenever the catalog is compacted."""
        self.vectors.replace(self._current())

    def read(self) -> DataFrame:
        """Return the vectors of the current files."""
        return self._current().drop("merge_id")

    def invalid(self) -> DataFrame:
        """Return the current files that have no vectors because they are not valid UTF-8."""
        return (
            self.catalog.read().filter(~col("is_utf8")).select(*FILE_KEY, "upload_id")
        )

    def _current(self) -> DataFrame:
        current_files = checkpoint(
            self.catalog.read().select("upload_id", "merge_id", "n_bytes")
        )
        current_vectors = lookup_join(
            self.vectors.read(), current_files, ["upload_id", "merge_id"], "n_bytes"
        )
        return current_vectors.select(self.vectors.schema.names)
