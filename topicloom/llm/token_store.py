"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each document's token ids are serialized as little-endian unsigned integers and compressed as an
independent zstandard frame. A shared dictionary trained on these arrays improves compression for
short documents. A store is a directory containing:

- ``dictionary.zdict``, the shared compression dictionary;
- ``shards/*.bin``, each a header (magic, bytes per id, the dictionary's SHA-256) followed by frames.
  Frames, and shards when sorted by name, are in ascending order of ``doc_id``;
- ``index/``, a Parquet table of ``doc_id, start, n_tokens, shard, offset, length``;
- ``manifest.json``, written last as the commit marker. A store without it is incomplete.

Shard names are unique per task attempt and only successful attempts add rows to the index, so files
left by failed or duplicate attempts are never read.
"""

import hashlib
import json
import math
import random
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from topicloom.functions.arrays import (
    Batches,
    list_lengths,
    build_list_array,
    mark_run_starts,
)
from topicloom.llm.rows import deduplicate_by_key
from topicloom.llm.texts import (
    MAX_SLICE_BYTES,
    to_binary_array,
    limit_batch_bytes,
    flatten_texts,
    lengths_to_offsets,
    slice_by_size,
)
from topicloom.llm.tokenizing import TextEncoder
from topicloom.llm.word_cache import CACHED_PIECE_BYTES, append_end_id
from topicloom.operators.joins import broadcast_if_small
from topicloom.operators.ordering import running_sum
from topicloom.runtime import checkpoint, partition_count, shuffle_partition_count
from topicloom.sources.files import resolve_filesystem, qualify_path
from topicloom.sources.tables import escape_glob

MAGIC = b"TLTOKENS"
DICTIONARY_BYTES = 110 << 10
SAMPLE_DOCUMENTS = 2_000
SHARD_BYTES = 32 << 20

# Maximum size of each dictionary training sample. Bounds the data collected to the driver.
_SAMPLE_BYTES = 8 << 10
_INDEX_SCHEMA = (
    "doc_id bigint, n_tokens bigint, shard string, offset bigint, length bigint"
)


@dataclass(frozen=True)
class TokenStore:
    """An open token store. The ``start`` column of ``index`` is each document's global token offset."""

    folder: str
    id_bytes: int
    dictionary: bytes
    index: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a committed store. Raises ``ValueError`` if the dictionary checksum does not match."""
        folder = qualify_path(spark, folder)
        manifest = json.loads(_read_file(folder, "manifest.json"))
        dictionary = _read_file(folder, "dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"{folder} was written with another dictionary")
        index = spark.read.schema(f"{_INDEX_SCHEMA}, start bigint").parquet(
            escape_glob(f"{folder}/index")
        )
        return cls(folder, manifest["id_bytes"], dictionary, index)

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Add an ``ids`` column to the given index entries (all by default), reading only their frames.

        ``ids`` is an integer array, or a binary value of little-endian 32-bit integers if ``packed``.
        """
        entries = self.index if entries is None else entries.select(self.index.columns)
        folder = self.folder
        id_bytes = self.id_bytes
        dictionary = self.dictionary

        def read_token_ids(batches: Batches) -> Batches:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in batches:
                for row_slice in slice_by_size(
                    batch["n_tokens"].to_numpy(), MAX_SLICE_BYTES
                ):
                    frames = _read_frames(
                        folder, _build_header(id_bytes, dictionary), batch[row_slice]
                    )
                    arrays = [decompressor.decompress(frame) for frame in frames]
                    ids = np.frombuffer(b"".join(arrays), f"<u{id_bytes}").astype("<i4")
                    counts = np.array([len(array) // id_bytes for array in arrays])
                    column = (
                        to_binary_array(ids, lengths_to_offsets(counts))
                        if packed
                        else build_list_array(ids, counts)
                    )
                    yield batch[row_slice].append_column("ids", column)

        n_partitions = max(
            math.ceil((entries.agg(F.sum("length")).first()[0] or 0) / SHARD_BYTES), 1
        )
        sort_keys = ("shard", "offset")
        partitioned = entries.repartitionByRange(
            max(n_partitions, shuffle_partition_count(entries.sparkSession)), *sort_keys
        )
        ids_schema = StructType.fromDDL("ids binary" if packed else "ids array<int>")
        return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            read_token_ids, StructType([*entries.schema, *ids_schema])
        )


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    sample_documents: int = SAMPLE_DOCUMENTS,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Tokenize each ``text`` in full without special tokens, append ``end_id``, and write the token ids.

    The dictionary is trained on at most ``sample_documents`` documents, selected by a hash of ``doc_id``.
    Long documents contribute a random 8 KB slice of their token ids. A null text is treated as empty and
    yields only ``end_id``. Documents are deduplicated with :func:`deduplicate_by_key`; other columns are
    ignored. Raises ``FileExistsError`` if the folder already contains an index.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    filesystem, base_path = resolve_filesystem(folder)
    if filesystem.get_file_info(f"{base_path}/index").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds a token store")
    filesystem.create_dir(f"{base_path}/shards")

    encoder = TextEncoder(tokenizer_file)
    id_bytes = (
        2 if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16 else 4
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def serialize(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, CACHED_PIECE_BYTES):
            ids = append_end_id(broadcast_encoder.value.encode(batch["text"]), end_id)
            arrays = to_binary_array(
                ids.values.to_numpy().astype(f"<u{id_bytes}"), ids.offsets.to_numpy()
            )
            n_tokens = list_lengths(ids).astype(np.int64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "array": arrays}
            )

    texts = deduplicate_by_key(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    dictionary = _train_dictionary(texts, serialize, sample_documents)
    _write_file(folder, "dictionary.zdict", dictionary)

    def write_shards(batches: Batches) -> Batches:
        header = _build_header(id_bytes, dictionary)
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _compress_into_shards(serialize(batches), dictionary, shard_bytes)
        ):
            name = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.bin"
            frames, offsets = flatten_texts(shard["frame"])
            _write_file(folder, f"shards/{name}", header, frames)
            locations = {
                "shard": [name] * len(shard),
                "offset": len(header) + offsets[:-1],
                "length": np.diff(offsets),
            }
            yield from pa.table(
                {"doc_id": shard["doc_id"], "n_tokens": shard["n_tokens"], **locations}
            ).to_batches()

    n_partitions = max(partition_count(docs), shuffle_partition_count(spark))
    sorted_texts = texts.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    entries = checkpoint(sorted_texts.mapInArrow(write_shards, _INDEX_SCHEMA))
    running_sum(entries, col("n_tokens"), ["doc_id"], "start").write.parquet(
        f"{folder}/index"
    )
    manifest = {
        "id_bytes": id_bytes,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    _write_file(folder, "manifest.json", json.dumps(manifest).encode())
    return TokenStore.open(spark, folder)


def _train_dictionary(
    texts: DataFrame, serialize: Callable[[Batches], Batches], sample_documents: int
) -> bytes:
    def extract_samples(batches: Batches) -> Batches:
        for batch in serialize(batches):
            arrays = list(
                map(
                    _extract_training_sample,
                    batch["doc_id"].to_pylist(),
                    batch["array"].to_pylist(),
                )
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "array": arrays})

    sampled_ids = checkpoint(
        texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(sample_documents)
    )
    samples = texts.join(broadcast_if_small(sampled_ids), "doc_id").mapInArrow(
        extract_samples, "doc_id bigint, array binary"
    )
    arrays = samples.toArrow().sort_by("doc_id")["array"].to_pylist()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, arrays, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so use them as a raw content dictionary.
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def _extract_training_sample(doc_id: int, array: bytes) -> bytes:
    """Return a random slice seeded by ``doc_id``, aligned to four bytes so it starts on a token boundary."""
    start = 4 * random.Random(doc_id).randint(
        0, math.ceil(max(len(array) - _SAMPLE_BYTES, 0) / 4)
    )
    return array[start : start + _SAMPLE_BYTES]


def _compress_into_shards(
    batches: Batches, dictionary: bytes, shard_bytes: int
) -> Iterator[pa.Table]:
    """Compress each ``array`` into a ``frame`` and group the rows into shards of about ``shard_bytes``."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    shard_batches = []
    for batch in batches:
        frames = pa.array(
            [compressor.compress(array) for array in batch["array"].to_pylist()],
            pa.binary(),
        )
        shard_batches.append(batch.drop_columns("array").append_column("frame", frames))
        if sum(part["frame"].nbytes for part in shard_batches) >= shard_bytes:
            yield pa.Table.from_batches(shard_batches)
            shard_batches = []
    if shard_batches:
        yield pa.Table.from_batches(shard_batches)


def _read_frames(
    folder: str, header: bytes, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the frames for the given index entries, coalescing adjacent frames into a single read."""
    filesystem, base_path = resolve_filesystem(folder)
    shards = entries["shard"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    is_run_start = mark_run_starts(shards) | mark_run_starts(
        offsets - lengths_to_offsets(lengths)[:-1]
    )
    for run_start, run_end in pairwise([*np.flatnonzero(is_run_start), len(entries)]):
        frame_offsets = lengths_to_offsets(lengths[run_start:run_end]).tolist()
        with filesystem.open_input_file(
            f"{base_path}/shards/{shards[run_start]}"
        ) as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(
                    f"shard {shards[run_start]} does not belong to the dictionary of {folder}"
                )
            buffer = file.read_at(frame_offsets[-1], offsets[run_start])
        yield from (buffer[start:stop] for start, stop in pairwise(frame_offsets))


def _build_header(id_bytes: int, dictionary: bytes) -> bytes:
    return MAGIC + bytes([id_bytes]) + hashlib.sha256(dictionary).digest()


def _read_file(folder: str, name: str) -> bytes:
    filesystem, base_path = resolve_filesystem(folder)
    with filesystem.open_input_stream(
        f"{base_path}/{name}", compression=None
    ) as stream:
        return stream.read()


def _write_file(folder: str, name: str, *parts: bytes) -> None:
    filesystem, base_path = resolve_filesystem(folder)
    with filesystem.open_output_stream(
        f"{base_path}/{name}", compression=None
    ) as stream:
        stream.writelines(parts)
