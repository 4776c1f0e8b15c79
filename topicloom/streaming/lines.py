"""Streaming jobs for incoming lines and uploaded text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from topicloom.operators.chunk_lsi import VECTOR_SCHEMA
from topicloom.operators.chunks import CHUNK_SIZE
from topicloom.operators.file_vectors import vectorize_payloads
from topicloom.operators.ordering import running_sum
from topicloom.operators.terms import normalize_terms
from topicloom.operators.tfidf import idf, term_counts
from topicloom.runtime import checkpoint
from topicloom.sources.loads import AppendTable, KeyedTable
from topicloom.sources.tables import SCHEMAS
from topicloom.sources.text import is_utf8
from topicloom.streaming.common import (
    deduplicate_stream,
    upsert_aggregates,
    start_foreach_batch,
)


class UploadVectors:
    """Write each upload's chunk vectors to ``vectors`` and route invalid UTF-8 to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str, stop_words: Sequence[str]):
        self.output = output
        self.stop_words = stop_words
        schema = f"upload_id bigint, line_no bigint, {VECTOR_SCHEMA}"
        self.vectors = AppendTable(spark, f"{output}/vectors", schema)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", SCHEMAS["stored_files"]
        )

    def start(self, uploads: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start vectorizing a stream of uploads, processing each upload independently."""
        return start_foreach_batch(uploads, self._add, self.output, interval)

    def _add(self, uploads: DataFrame, label: str) -> None:
        self.quarantine.append(uploads.filter(~is_utf8(col("payload"))), label)
        self.vectors.append(
            vectorize_payloads(uploads, self.stop_words, ["upload_id"]), label
        )


class TermCounts:
    """Maintain running document and collection frequencies per term in the ``counts`` table.

    A sentinel row with a null term holds the line count, so it updates atomically with the frequencies.
    """

    def __init__(self, spark: SparkSession, output: str, stop_words: Sequence[str]):
        self.output = output
        self.stop_words = stop_words
        self.counts = KeyedTable(
            spark, f"{output}/counts", "term string, df bigint, cf bigint", ["term"]
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start counting terms in a stream of lines, deduplicated by ``line_id``."""
        normalized = normalize_terms(
            deduplicate_stream(lines.select("line_id", "text"), "line_id"),
            self.stop_words,
        )
        with_sentinel = normalized.select(
            array_append("terms", lit(None).cast("string")).alias("terms")
        )
        counts = (
            term_counts(with_sentinel)
            .groupBy("term")
            .agg(count("*").alias("df"), F.sum("tf").alias("cf"))
        )
        return upsert_aggregates(counts, self.counts, self.output, interval)

    def read(self) -> DataFrame:
        """Return ``term, df, cf, idf``. IDF is computed on read, as each new line changes it for all terms."""
        counts = self.counts.read()
        n_lines = counts.filter(isnull("term")).agg(F.sum("df")).first()[0] or 0
        return counts.filter(isnotnull("term")).withColumn(
            "idf", idf(lit(n_lines), col("df"))
        )


class LineChunks:
    """Group each source's lines into fixed-size chunks in arrival order.

    Full chunks are appended to ``full``. The ``open`` table holds each source's current partial
    chunk. It is used instead of per-key streaming state, which would send all lines of a
    high-volume source through a single task.
    """

    def __init__(self, spark: SparkSession, output: str, size: int = CHUNK_SIZE):
        schema = "source_id bigint, chunk_id bigint, line_ids array<bigint>"
        self.output = output
        self.size = size
        self.full = AppendTable(spark, f"{output}/full", schema)
        self.open = KeyedTable(spark, f"{output}/open", schema, ["source_id"])

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start chunking a stream of lines, assigning each ``line_id`` to exactly one chunk."""
        deduplicated = deduplicate_stream(
            lines.select("line_id", "source_id", "received_at"), "line_id"
        )
        return start_foreach_batch(deduplicated, self._add, self.output, interval)

    def read(self) -> DataFrame:
        """Return ``source_id, chunk_id, n_lines, is_full, line_ids`` for both full and open chunks."""
        loads = self.full.loads()
        if loads and not self.open.holds(loads[-1].label):
            # Skip a batch that wrote ``full`` but not ``open``: some of its lines are still in open chunks.
            loads.pop()
        open_chunks = self.open.read().filter(F.size("line_ids") > 0)
        chunks = self.full.read_with_load(loads).drop("load").unionByName(open_chunks)
        size_exprs = [
            "size(line_ids) AS n_lines",
            f"size(line_ids) = {self.size:d} AS is_full",
        ]
        return chunks.selectExpr("source_id", "chunk_id", *size_exprs, "line_ids")

    def _add(self, lines: DataFrame, label: str) -> None:
        lines = checkpoint(lines)
        new_lines = lines.withColumns(
            {"line_ids": array("line_id"), "n": lit(1).cast("bigint")}
        )
        # An open chunk has a null ``received_at``, so it sorts first; its ``n`` counts all earlier lines.
        open_chunks = self.open.read_keys(lines).select(
            "source_id",
            "line_ids",
            (col("chunk_id") * self.size + F.size("line_ids")).alias("n"),
        )
        combined = new_lines.unionByName(open_chunks, allowMissingColumns=True)
        with_offsets = running_sum(
            combined,
            col("n"),
            ["received_at", "line_id"],
            "before",
            ["source_id"],
            "total",
        )
        position = col("before") + col("n") - F.size("line_ids")
        sorted_entries = sort_array(collect_list(struct("place", "line_ids")))
        chunks = checkpoint(
            with_offsets.withColumn("place", position)
            .groupBy(
                "source_id", expr(f"place div {self.size:d}").alias("chunk_id"), "total"
            )
            .agg(flatten(sorted_entries["line_ids"]).alias("line_ids"))
        )
        self.full.append(chunks.filter(F.size("line_ids") == self.size), label)
        updated_open_chunks = chunks.filter(
            (col("chunk_id") + 1) * self.size >= col("total")
        ).select(
            "source_id",
            expr(f"total div {self.size:d}").alias("chunk_id"),
            F.slice("line_ids", 1, (col("total") % self.size).cast("int")).alias(
                "line_ids"
            ),
        )
        self.open.upsert(updated_open_chunks, label)
