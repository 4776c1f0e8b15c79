"""Find duplicates in a very large collection of mostly unique hashes.

Entries are packed into binary packets, one per batch and bucket, to avoid shuffling one row per hash.
Each batch sends at most two entries per key to that key's bucket, which is enough to detect a duplicate.
The remaining entries are known duplicates and are spread across overflow buckets to avoid hot-key skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.functions.arrays import Batches, Key, flatten_binary, mark_run_starts
from topicloom.llm.texts import to_binary_array, mix64

ENTRIES_PER_BUCKET = 500_000
# Target packet size. As the bucket count grows, more batches are coalesced to keep packets near this size.
_ENTRIES_PER_PACKET = 64


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[Batches], Iterator[list[np.ndarray]]],
    columns: list[str],
    expected_entries: float,
) -> DataFrame:
    """Return all entries whose key occurs more than once.

    ``extract_entries`` maps a partition of ``df`` to lists of 64-bit arrays, one array per name in
    ``columns``. The first column is the key. ``expected_entries`` is only used to choose the bucket count.
    """
    n_buckets = max(
        math.ceil(expected_entries / ENTRIES_PER_BUCKET),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_entries(batches: Batches) -> Batches:
        for arrays in coalesce_entries(
            extract_entries(batches),
            min(n_buckets * _ENTRIES_PER_PACKET, ENTRIES_PER_BUCKET),
        ):
            buckets = _assign_buckets(arrays[0].view(np.uint64), n_buckets)
            order = np.argsort(buckets, kind="stable")
            bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
            packets = [
                to_binary_array(array[order], np.append(bucket_starts, len(order)))
                for array in arrays
            ]
            yield pa.record_batch(
                [buckets[order[bucket_starts]], *packets], ["bucket", *columns]
            )

    def select_duplicates(bucket: Key, packets: pa.Table) -> pa.Table:
        arrays = [flatten_binary(packets[name], np.int64)[0] for name in columns]
        table = pa.table(arrays, columns)
        return (
            table
            if bucket[0].as_py() >= n_buckets
            else table.filter(is_duplicate(arrays[0]))
        )

    packets = df.mapInArrow(
        pack_entries,
        ", ".join(["bucket bigint", *(f"{name} binary" for name in columns)]),
    )
    return packets.groupBy("bucket").applyInArrow(
        select_duplicates, ", ".join(f"{name} bigint" for name in columns)
    )


def coalesce_entries(
    batches: Iterator[list[np.ndarray]], min_entries: int
) -> Iterator[list[np.ndarray]]:
    """Merge batches so that each has at least ``min_entries`` entries, except possibly the last."""
    buffer, count = [], 0
    for arrays in batches:
        buffer.append(arrays)
        count += len(arrays[0])
        if count >= min_entries:
            yield [np.concatenate(parts) for parts in zip(*buffer)]
            buffer, count = [], 0
    if count:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    is_first = mark_run_starts(keys[order])
    duplicate_mask = np.empty(len(keys), bool)
    duplicate_mask[order] = ~(is_first & np.roll(is_first, -1))
    return duplicate_mask


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each entry's bucket id. Ids >= ``n_buckets`` are overflow buckets for known duplicates."""
    buckets = (mix64(keys) % n_buckets).view(np.int64)
    order = np.argsort(keys)
    overflow_indices = order[2:][keys[order[2:]] == keys[order[:-2]]]
    buckets[overflow_indices] = n_buckets + int(keys.sum()) % n_buckets
    return buckets
