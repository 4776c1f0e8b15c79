"""Versioned outputs, stored as a sequence of immutable writes.

Each write, or *load*, goes to its own subdirectory and is committed once Spark writes ``_SUCCESS``
there. Nothing is overwritten or deleted, so a failed job leaves the previous state intact and
readers never see a partial load. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct
from pyspark.sql.types import StructType

from topicloom.operators.joins import broadcast_if_small
from topicloom.operators.ordering import get_latest_records
from topicloom.sources.tables import escape_glob

# Parquet options for vectors. Values rarely repeat, so skip dictionary encoding; only entropy coding compresses them.
VECTOR_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

_LOAD_NAME_PATTERN = re.compile(r"(\d+)\.(full|part)\.([\w-]*)\.[0-9a-f]+")


class Load(NamedTuple):
    """A committed write. A full load supersedes all earlier loads."""

    number: int
    is_full: bool
    label: str
    location: str

    @property
    def name(self) -> str:
        """The name of the load's subdirectory."""
        return self.location.rpartition("/")[2]


class LoadDirectory:
    """A directory of sequentially numbered loads in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        return sorted(self._newest_first())

    def live_loads(self) -> list[Load]:
        """Return the latest full load and all subsequent loads, oldest first."""
        live_loads = []
        for load in self._newest_first():
            live_loads.append(load)
            if load.is_full:
                break
        return live_loads[::-1]

    def superseded(self) -> list[Load]:
        """Return the loads that new readers no longer use. A storage lifecycle policy can expire them."""
        return self.loads()[: -len(self.live_loads())]

    def holds(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return any(self._newest_first(label))

    def save(
        self, writer: DataFrameWriter, label: str = "", is_full: bool = False
    ) -> Load:
        """Run ``writer`` as the next load. Labeled writes are idempotent: each label is written only once."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if label and (existing_load := next(self._newest_first(label), None)):
            return existing_load
        load_number = next((load.number + 1 for load in self._newest_first()), 0)
        load_type = "full" if is_full else "part"
        location = (
            f"{self.path}/{load_number:08d}.{load_type}.{label}.{uuid.uuid4().hex[:12]}"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            location
        )
        return Load(load_number, is_full, label, location)

    def _newest_first(self, label: str = "*") -> Iterator[Load]:
        """Yield committed loads, newest first. Each is checked lazily, as a stream can produce thousands."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        pattern = hadoop_path(f"{escape_glob(self.path)}/*.*.{label}.*")
        filesystem = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        for status in reversed(filesystem.globStatus(pattern)):
            load_dir = status.getPath()
            match = _LOAD_NAME_PATTERN.fullmatch(load_dir.getName())
            if match and filesystem.exists(hadoop_path(load_dir, "_SUCCESS")):
                yield Load(
                    int(match[1]),
                    match[2] == "full",
                    match[3],
                    f"{self.path}/{match[0]}",
                )


class AppendTable(LoadDirectory):
    """A Parquet table where each append is an atomic load."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, label: str = "") -> Load:
        """Append ``df``, unless a load with the same label is already committed."""
        return self.save(df.select(self.schema.names).write.format("parquet"), label)

    def replace(self, df: DataFrame, label: str = "") -> Load:
        """Replace the table's contents by writing ``df`` as a full load."""
        return self.save(
            df.select(self.schema.names).write.format("parquet"), label, True
        )

    def read(self) -> DataFrame:
        """Read the table. Returns an empty DataFrame before the first load."""
        return self.read_with_load().drop("load")

    def read_with_load(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the given loads (default: the live loads), adding each row's load number as ``load``."""
        locations = [
            escape_glob(load.location)
            for load in (self.live_loads() if loads is None else loads)
        ]
        if not locations:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs, "id AS load").limit(0)
        load_number = regexp_extract(
            "_metadata.file_path", r"/(\d+)\.[^/]+/[^/]+$", 1
        ).cast("bigint")
        return (
            self.spark.read.schema(self.schema)
            .parquet(*locations)
            .withColumn("load", load_number)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Loads hold only changed rows; reads return the latest version.

    Once ``max_loads`` loads are live, the next upsert compacts the table into a full load, which bounds
    read cost. Older subdirectories are then unused and may be expired by a storage lifecycle policy,
    once their labels can no longer be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_loads: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_loads = max_loads

    def upsert(self, df: DataFrame, label: str = "") -> Load:
        """Insert or replace the rows in ``df``, which must not contain duplicate keys."""
        live_loads = self.live_loads()
        if len(live_loads) < self.max_loads:
            return self.append(df, label)
        changes_df = df.select(
            *self.schema.names, lit(live_loads[-1].number + 1).alias("load")
        )
        versions_df = self.read_with_load().unionByName(changes_df)
        return self.replace(get_latest_records(versions_df, self.keys, ["load"]), label)

    def read(self) -> DataFrame:
        """Return the latest row for each key. The base load is not shuffled if few keys have changed since."""
        live_loads = self.live_loads()
        df = self.read_with_load(live_loads[:1])
        if len(live_loads) > 1:
            changes_df = self.read_with_load(live_loads[1:])
            df = self._join_keys(df, changes_df, "left_anti").union(
                get_latest_records(changes_df, self.keys, ["load"])
            )
        return df.drop("load")

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key that appears in ``keys_df``."""
        versions_df = self._join_keys(self.read_with_load(), keys_df, "left_semi")
        return get_latest_records(versions_df, self.keys, ["load"]).drop("load")

    def _join_keys(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys)
        keys_df = broadcast_if_small(other_df.select(join_key.alias("_key")).distinct())
        return df.join(keys_df, join_key == col("_key"), how)


def publish(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as a new version at ``path`` and read it back. Versioning makes jobs safe to rerun."""
    table = AppendTable(df.sparkSession, path, df.schema)
    writer = df.write.format("parquet").options(**options or {})
    return table.read_with_load([table.save(writer, is_full=True)]).drop("load")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published at ``path``. Raises ``FileNotFoundError`` if there is none."""
    loads = LoadDirectory(spark, path).live_loads()
    if not loads:
        raise FileNotFoundError(f"no finished result at {path}")
    return spark.read.parquet(*(escape_glob(load.location) for load in loads))
