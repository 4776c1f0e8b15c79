"""Distributed listing, reading and writing of plain files on executors.

Spark's built-in file sources list on one machine and skip empty files and names that start with ``_``
or ``.``. Here tasks produce the listing as a DataFrame, so it is complete and can be filtered and
joined like any table, and only the selected files are ever opened. Locations are local or
mounted paths, or URIs that Arrow supports (``s3``, ``gs``, ``hdfs``, ``abfs``).
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from topicloom.functions.arrays import Batches
from topicloom.runtime import checkpoint, partition_by

# Once a task has queued this many subdirectories, it stops descending and they are redistributed across tasks.
PARALLEL_LISTING_THRESHOLD = 32

_IN_PROGRESS_MARKER = ".unfinished"
_READ_BUFFER_BYTES = 1 << 20
_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "n_bytes": pa.int64(), "is_pending": pa.bool_()}
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for ``location`` and the path within that filesystem."""
    if "://" not in location or location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify ``location`` as Spark would, so that it resolves identically on every node."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def list_files(
    spark: SparkSession,
    root: str,
    dir_filter: Callable[[str], bool] = lambda directory: True,
) -> DataFrame:
    """Recursively list the files under ``root`` as ``path, n_bytes``, with paths relative to ``root``.

    Only directories accepted by ``dir_filter`` are traversed. Rejected and empty directories get a row with
    a null size. Pending directories are repartitioned wherever the tree fans out, at any depth.
    """
    root, listings = qualify_path(spark, root), []
    pending_dirs = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    while True:
        entries = checkpoint(_expand_dirs(pending_dirs, root, dir_filter))
        listings.append(entries.filter("NOT is_pending").drop("is_pending"))
        if not entries.filter("is_pending").count():
            return reduce(DataFrame.union, listings)
        pending_dirs = partition_by(entries.filter("is_pending"), "path")


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``payload`` to its ``path`` under ``root``.

    Each file is written atomically, so task retries and speculative execution are safe.
    """
    root = qualify_path(files.sparkSession, root)
    _create_dir(f"{root}/{_IN_PROGRESS_MARKER}")

    def write_partition(batches: Batches) -> Batches:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            for path, payload in zip(batch["path"].to_pylist(), batch["payload"]):
                _write_atomically(filesystem, base_path, path, [payload.as_buffer()])
            yield batch.select(["path"])

    files.select("path", "payload").mapInArrow(write_partition, "path string").count()


def copy_files(files: DataFrame, source_root: str, target_root: str) -> None:
    """Copy each row's ``source`` under ``source_root`` to its ``path`` under ``target_root``, in chunks.

    Rows without a path are only checked for existence. The job fails if a source is missing or not a file.
    """
    source_root, target_root = (
        qualify_path(files.sparkSession, location)
        for location in (source_root, target_root)
    )
    _create_dir(f"{target_root}/{_IN_PROGRESS_MARKER}")

    def copy_partition(batches: Batches) -> Batches:
        source_fs, source_base = resolve_filesystem(source_root)
        target_fs, target_base = resolve_filesystem(target_root)
        for batch in batches:
            sources = source_fs.get_file_info(
                [f"{source_base}/{source}" for source in batch["source"].to_pylist()]
            )
            for source, path in zip(sources, batch["path"].to_pylist()):
                if not source.is_file:
                    raise FileNotFoundError(f"no file at {source.path}")
                if path:
                    _write_atomically(
                        target_fs,
                        target_base,
                        path,
                        _read_chunks(source_fs, source.path),
                    )
            yield batch.select(["path"])

    files.select("source", "path").mapInArrow(copy_partition, "path string").count()


def with_file_digests(files: DataFrame, root: str) -> DataFrame:
    """Add ``n_bytes`` and the hexadecimal SHA-256 ``digest`` of the file at each ``path``."""
    root = qualify_path(files.sparkSession, root)

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_filesystem(root)
        for paths in batches:
            yield pa.array(
                [
                    _digest_file(filesystem, f"{base_path}/{path}")
                    for path in paths.to_pylist()
                ]
            )

    file_metadata = arrow_udf(compute_digests, "struct<n_bytes:bigint,digest:string>")(
        "path"
    )
    return files.withColumn("facts", file_metadata).select(*files.columns, "facts.*")


def _create_dir(location: str) -> None:
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path)


def _expand_dirs(
    dirs: DataFrame, root: str, dir_filter: Callable[[str], bool]
) -> DataFrame:
    def list_partition(batches: Batches) -> Batches:
        filesystem, base_path = resolve_filesystem(root)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in batched(
            (
                entry
                for path in paths
                for entry in _iter_entries(filesystem, base_path, path, dir_filter)
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))

    return dirs.mapInArrow(
        list_partition, "path string, n_bytes bigint, is_pending boolean"
    )


def _iter_entries(
    filesystem: fs.FileSystem,
    base_path: str,
    start_dir: str,
    dir_filter: Callable[[str], bool],
) -> Iterator[tuple]:
    """Yield ``path, n_bytes, is_pending`` under ``start_dir``, holding one directory listing in memory at a time."""
    pending_dirs = [start_dir]
    while 0 < len(pending_dirs) < PARALLEL_LISTING_THRESHOLD:
        directory = pending_dirs.pop(0)
        infos = filesystem.get_file_info(fs.FileSelector(f"{base_path}/{directory}"))
        if directory and not infos:
            yield directory, None, False
        for info in infos:
            path = info.path[len(base_path) :].lstrip("/")
            if path == _IN_PROGRESS_MARKER:
                continue
            if info.is_file or not dir_filter(path):
                yield path, info.size, False
            else:
                pending_dirs.append(path)
    yield from ((directory, None, True) for directory in pending_dirs)


def _read_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_READ_BUFFER_BYTES):
            yield chunk


def _write_atomically(
    filesystem: fs.FileSystem,
    base_path: str,
    path: str,
    chunks: Iterable[bytes | pa.Buffer],
) -> None:
    """Write to a temporary file and rename it. S3 and GCS commit on close, so they are written directly."""
    target_path = write_path = f"{base_path}/{path}"
    if filesystem.type_name not in ("s3", "gcs"):
        write_path = f"{base_path}/{_IN_PROGRESS_MARKER}/{uuid.uuid4().hex}"
        filesystem.create_dir(target_path.rpartition("/")[0])
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.writelines(chunks)
    if write_path != target_path:
        filesystem.move(write_path, target_path)


def _digest_file(filesystem: fs.FileSystem, path: str) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in _read_chunks(filesystem, path):
        digest.update(chunk)
        n_bytes += len(chunk)
    return {"n_bytes": n_bytes, "digest": digest.hexdigest()}
