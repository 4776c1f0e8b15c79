"""Lossless reading and writing of line-oriented UTF-8 text.

Lines follow ``text.split("\\n")`` semantics: a file has at least one line, the last line is empty
if the file ends in a line feed, and no other character is special. Spark's text reader drops that
last line and a leading byte-order mark, so this module reads files in parallel byte-range splits.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    decode,
    explode,
    expr,
    greatest,
    is_valid_utf8,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    replace,
    size,
    spark_partition_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type

from topicloom.functions.arrays import Batches
from topicloom.operators.joins import broadcast_if_small
from topicloom.operators.ordering import running_sum
from topicloom.runtime import checkpoint, partition_by, shuffle_partition_count
from topicloom.sources.files import resolve_filesystem, qualify_path, list_files
from topicloom.sources.loads import LoadDirectory

SPLIT_BYTES_KEY = "spark.topicloom.rangeBytes"
DEFAULT_SPLIT_BYTES = 16 << 20

_BATCH_BYTES = 32 << 20
_LOOKAHEAD_BYTES = 64 << 10
_SPLIT_STATS_TYPE = pa.struct({"n_owned": pa.int64(), "is_utf8": pa.bool_()})


class TextFiles:
    """Line reader for the files under ``root`` listed in a ``path, n_bytes`` DataFrame.

    Files with the same ``by`` values are concatenated into one text, ordered by ``order_by``. The
    constructor scans the files once to count and validate the lines in each split. Line numbers
    are derived from those counts, so the text itself is never shuffled or sorted.
    """

    def __init__(
        self,
        files: DataFrame,
        root: str,
        by: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        spark = files.sparkSession
        self._root = qualify_path(spark, root)
        self._by = list(by)
        split_bytes = int(spark.conf.get(SPLIT_BYTES_KEY, str(DEFAULT_SPLIT_BYTES)))
        start_offsets = F.sequence(
            lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(split_bytes)
        )
        splits = files.select(
            *by, *order_by, "path", "n_bytes", explode(start_offsets).alias("start")
        )
        splits = splits.withColumn("stop", least(col("start") + split_bytes, "n_bytes"))
        self._order = [*order_by, "start"]
        self._ranges = checkpoint(
            self._read(splits, _compute_split_stats, _SPLIT_STATS_TYPE).select(
                *splits.columns, "content.*"
            )
        )

    def invalid(self) -> DataFrame:
        """Return the distinct ``by`` keys of texts that are not valid UTF-8."""
        return self._ranges.where(~col("is_utf8")).select(self._by).distinct()

    def lines(self) -> DataFrame:
        """Return ``by, line_no, n_lines, text`` for every line of the valid texts."""
        valid_splits = self._ranges.where("n_owned > 0").join(
            broadcast_if_small(self.invalid()), self._by, "anti"
        )
        with_offsets = running_sum(
            valid_splits, col("n_owned"), self._order, "first_line", self._by, "n_lines"
        )
        lines = self._read(with_offsets, lambda content: content, pa.binary())
        lines = lines.select("*", posexplode(_split_lines(col("content"))))
        line_no = col("first_line") + col("pos")
        return lines.select(
            *self._by, line_no.alias("line_no"), "n_lines", col("col").alias("text")
        )

    def count(self) -> int:
        """Return the total number of lines across all files."""
        return self._ranges.agg(F.sum("n_owned")).first()[0] or 0

    def _read(
        self,
        splits: DataFrame,
        transform: Callable[[bytes | None], object],
        result_type: pa.DataType,
    ) -> DataFrame:
        """Add a ``content`` column by applying ``transform`` to each split's complete lines, if any."""
        root = self._root

        def read_splits(batches: Batches) -> Batches:
            filesystem, base_path = resolve_filesystem(root)
            for batch in batches:
                results, buffered_bytes = [], 0
                batch_splits = batch.select(
                    ["path", "start", "stop", "n_bytes"]
                ).to_pylist()
                for n_processed, split in enumerate(batch_splits, 1):
                    with filesystem.open_input_file(
                        f"{base_path}/{split.pop('path')}"
                    ) as file:
                        content = _read_split_lines(file, **split)
                    results.append(transform(content))
                    buffered_bytes += len(content or b"")
                    if buffered_bytes > _BATCH_BYTES or n_processed == len(batch):
                        rows = batch.slice(n_processed - len(results), len(results))
                        yield rows.append_column(
                            "content", pa.array(results, result_type)
                        )
                        results, buffered_bytes = [], 0

        schema = splits.withColumn(
            "content", lit(None).cast(from_arrow_type(result_type))
        ).schema
        return partition_by(splits, "path", "start").mapInArrow(read_splits, schema)


def is_utf8(payload: Column) -> Column:
    """Check for valid UTF-8, rejecting overlong encodings, surrogates and truncated sequences."""
    return is_valid_utf8(payload.cast("string"))


def explode_payload_lines(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each valid UTF-8 ``payload`` into ``keys, line_no, n_lines, text`` rows."""
    with_lines = files.where(is_utf8(col("payload"))).withColumn(
        "lines", _split_lines(col("payload"))
    )
    lines = with_lines.withColumn("n_lines", size("lines")).select(
        *keys, "n_lines", posexplode_outer("lines")
    )
    return lines.select(
        *keys, expr("bigint(pos) AS line_no"), "n_lines", col("col").alias("text")
    )


def describe_payloads(files: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``n_bytes, is_utf8, n_lines, n_empty, n_crlf, has_bom``."""
    payload = col("payload")
    lines = F.split(decode(payload, "ISO-8859-1"), "\n", -1)
    stats = {
        "n_bytes": length(payload).cast("bigint"),
        "is_utf8": is_utf8(payload),
        "n_lines": _count_byte_sequence(payload, "\n") + 1,
        "n_empty": _count_byte_sequence(payload, "\n")
        + 1
        - size(array_remove(lines, "")),
        "n_crlf": _count_byte_sequence(payload, "\r\n"),
        "has_bom": substring(payload, 1, 3) == lit(b"\xef\xbb\xbf"),
    }
    return files.withColumns(stats).drop("payload")


def write_lines(
    df: DataFrame, path: str, order_by: Sequence[str], by: str | None = None
) -> str:
    """Write each row's ``text`` and a line feed in sorted order, and return the output location.

    The output is a directory of ordered part files, partitioned by ``by`` if given. It supersedes
    any previous output at ``path`` once the write completes. Nothing is escaped, and null text
    raises an error because it would be indistinguishable from an empty line.
    """
    spark = df.sparkSession
    partition_cols = [by] if by else []
    sort_keys = [*partition_cols, *order_by]
    text = coalesce("text", raise_error("null text cannot be stored as a line")).alias(
        "text"
    )
    # Break ties on the input partition ID so that even duplicate rows can span range partitions.
    sorted_df = (
        df.select(*sort_keys, text, spark_partition_id().alias("_origin"))
        .repartitionByRange(shuffle_partition_count(spark), *sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
    )
    writer = (
        sorted_df.select(*partition_cols, "text")
        .write.format("text")
        .option("lineSep", "\n")
    )
    writer = writer.option("compression", "none").partitionBy(*partition_cols)
    return LoadDirectory(spark, path).save(writer, is_full=True).location


def open_text(spark: SparkSession, path: str) -> TextFiles:
    """Open the latest output of :func:`write_lines`, with one line per line feed written.

    The ``part_of`` column holds the ``by`` value as a string, or is empty for unpartitioned output.
    """
    loads = LoadDirectory(spark, path).live_loads()
    if not loads:
        raise FileNotFoundError(f"no finished text at {path}")
    pattern = r"\A(?:[^=/]+=([^/]*)/)?part-(\d+)-[^/]*c(\d+)\.txt\z"
    part_files = (
        list_files(spark, loads[-1].location)
        .where(col("path").rlike(pattern) & (col("n_bytes") > 0))
        .select(
            "path",
            (col("n_bytes") - 1).alias("n_bytes"),
            regexp_extract("path", pattern, 1).alias("part_of"),
            regexp_extract("path", pattern, 2).cast("int").alias("task"),
            regexp_extract("path", pattern, 3).cast("int").alias("file"),
        )
    )
    return TextFiles(part_files, loads[-1].location, ["part_of"], ["task", "file"])


def _read_split_lines(
    file: pa.NativeFile, start: int, stop: int, n_bytes: int
) -> bytes | None:
    """Read the complete line after each line feed in a split; the first split also includes line 0."""
    content = file.read_at(stop - start, start) if stop > start else b""
    if start:
        _, line_feed, content = content.partition(b"\n")
        if not line_feed:
            return None
    chunks = [content]
    for offset in range(stop, n_bytes, _LOOKAHEAD_BYTES):
        lookahead = file.read_at(min(_LOOKAHEAD_BYTES, n_bytes - offset), offset)
        remainder, line_feed, _ = lookahead.partition(b"\n")
        chunks.append(remainder)
        if line_feed:
            break
    return b"".join(chunks)


def _compute_split_stats(content: bytes | None) -> tuple[int, bool]:
    """Return the number of lines in a split and whether they are valid UTF-8."""
    if content is None:
        return 0, True
    return content.count(b"\n") + 1, content.decode(errors="ignore").encode() == content


def _split_lines(payload: Column) -> Column:
    return F.split(payload.cast("string"), "\n", -1)


def _count_byte_sequence(payload: Column, sequence: str) -> Column:
    """Count occurrences of ``sequence``. Safe for invalid UTF-8 because ``replace`` compares bytes."""
    stripped = replace(payload.cast("string"), lit(sequence))
    return ((length(payload) - octet_length(stripped)) / len(sequence)).cast("bigint")
