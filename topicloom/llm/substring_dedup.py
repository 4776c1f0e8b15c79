"""Exact substring deduplication using a suffix array built only over candidate duplicates.

A *window* is the first ``length`` bytes of a suffix. The full suffix array is never materialized:

1. Bucket suffixes by their anchor, a q-gram of their window. Adjacent windows usually share an
   anchor, so they are shuffled together as a run. A run alone in its bucket needs no further work.
2. Fetch the bytes of the remaining runs. Split oversized buckets on longer q-grams until they fit.
3. Apply bucket-pointer refinement within each task until every bucket holds identical windows, and
   emit the earliest. All other windows from step 2 are duplicates.

Hashes are only used for bucketing; equality is decided by comparing bytes. A set of windows in a
document is stored as its sorted *edges*, the positions where membership changes.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from topicloom.functions.arrays import (
    Batches,
    list_lengths,
    build_list_array,
    concat_ranges,
    to_contiguous_array,
)
from topicloom.llm.repeats import is_duplicate, find_duplicate_entries
from topicloom.llm.rows import deduplicate_by_key
from topicloom.llm.suffixes import AnchoredRuns, compute_bucket_pointers
from topicloom.llm.texts import (
    MAX_SLICE_BYTES,
    to_binary_array,
    limit_batch_bytes,
    extract_byte_ranges,
    flatten_texts,
    lengths_to_offsets,
    slice_by_size,
)
from topicloom.operators.joins import broadcast_if_small
from topicloom.runtime import checkpoint, repartition_if_needed

# A bucket with more runs than this is split before a task sorts it.
MAX_RUNS_PER_BUCKET = 4096
_ANCHOR_BYTES = 24
_RUNS_SCHEMA = "bucket bigint, anchor bigint, bytes binary, doc_id bigint, start bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_runs_per_bucket: int = MAX_RUNS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document ID, then by offset. Matches may overlap, never cross document
    boundaries, and are computed on the original input. Returns ``doc_id, n_bytes, n_removed``, the
    maximal removed ``spans`` (zero-based, end-exclusive) and the ``kept`` bytes, which are binary
    because a span may split a multi-byte character. Null text is treated as empty. Duplicate IDs are
    resolved by :func:`deduplicate_by_key`; other columns are ignored.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    q = min(_ANCHOR_BYTES, length // 8 * 8)
    texts = deduplicate_by_key(
        repartition_if_needed(docs.select("doc_id", "text"), "doc_id")
    )
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    candidates = checkpoint(_find_candidate_windows(texts, length, q))
    runs = _extract_candidate_runs(
        texts.join(broadcast_if_small(candidates), "doc_id"), length, q
    )
    earliest = _find_earliest_windows(
        _split_oversized_buckets(runs, length, q, max_runs_per_bucket), length
    )
    duplicates = candidates.join(
        earliest.withColumnRenamed("edges", "earliest"), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce(_symmetric_difference(col("edges"), col("earliest")), "edges").alias(
            "edges"
        ),
    )
    texts_with_edges = texts.join(
        broadcast_if_small(checkpoint(duplicates.filter("size(edges) > 0"))),
        "doc_id",
        "left",
    )
    return texts_with_edges.mapInArrow(
        lambda batches: (
            _remove_spans(batch, length) for batch in limit_batch_bytes(batches)
        ),
        _RESULT_SCHEMA,
    )


def _find_candidate_windows(texts: DataFrame, length: int, q: int) -> DataFrame:
    """Return ``doc_id, edges`` for the windows that share an anchor with another run."""

    def extract_anchors(batches: Batches) -> Iterator[list[np.ndarray]]:
        for batch in limit_batch_bytes(batches, 4 * MAX_SLICE_BYTES):
            data, offsets = flatten_texts(batch["text"])
            runs = AnchoredRuns.find(data, offsets, length, q)
            packed_spans = (runs.starts - offsets[runs.rows]) * length + runs.counts
            yield [runs.keys, batch["doc_id"].to_numpy()[runs.rows], packed_spans]

    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    duplicate_anchors = find_duplicate_entries(
        texts,
        extract_anchors,
        ["anchor", "doc_id", "place"],
        2 * n_bytes / (length - q + 2),
    )
    start = expr(f"place div {length}")
    return _spans_to_edges(
        duplicate_anchors.select(
            "doc_id", start.alias("start"), (start + col("place") % length).alias("end")
        )
    )


def _extract_candidate_runs(candidates: DataFrame, length: int, q: int) -> DataFrame:
    """Return one row per candidate run, with its windows' ``bytes`` and the ``anchor`` offset in them.

    Runs are deduplicated within each batch, so a passage common to all documents adds little shuffle.
    """

    def extract_runs(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, 4 * MAX_SLICE_BYTES):
            data, offsets = flatten_texts(batch["text"])
            runs = AnchoredRuns.find(data, offsets, length, q)
            candidate_indices = np.flatnonzero(
                np.searchsorted(_flatten_edges(batch, offsets), runs.starts, "right")
                % 2
            )
            for chunk in slice_by_size(
                runs.counts[candidate_indices] + length, 4 * MAX_SLICE_BYTES
            ):
                indices = candidate_indices[chunk]
                starts = runs.starts[indices]
                rows = runs.rows[indices]
                candidate_runs = pa.table(
                    {
                        "bucket": runs.keys[indices],
                        "anchor": runs.anchors[indices] - starts,
                        "bytes": extract_byte_ranges(
                            data, starts, runs.counts[indices] + length - 1
                        ),
                        "doc_id": batch["doc_id"].take(rows),
                        "start": starts - offsets[rows],
                    }
                )
                yield from _deduplicate_runs(candidate_runs).to_batches()

    return candidates.mapInArrow(extract_runs, _RUNS_SCHEMA)


def _split_oversized_buckets(
    runs: DataFrame, length: int, q: int, max_runs_per_bucket: int
) -> DataFrame:
    """Split oversized buckets until none remain. Once ``q`` reaches ``length``, a bucket holds one run."""
    completed = []
    while True:
        runs = checkpoint(runs)
        oversized = checkpoint(
            runs.groupBy("bucket")
            .count()
            .filter(col("count") > max_runs_per_bucket)
            .drop("count")
        )
        if q == length or not oversized.count():
            return reduce(DataFrame.unionByName, completed, runs)
        oversized = broadcast_if_small(oversized)
        completed.append(runs.join(oversized, "bucket", "left_anti"))
        extension = math.ceil((length - q) / 2)
        q += extension
        runs = _extend_anchors(
            runs.join(oversized, "bucket", "left_semi"), length, q, extension
        )


def _extend_anchors(runs: DataFrame, length: int, q: int, extension: int) -> DataFrame:
    """Extend anchors to the left where the window has room, and to the right otherwise.

    Identical resulting runs are deduplicated, since only the earliest can contain a first occurrence.
    """
    n_windows = F.length("bytes") - length + 1
    n_left = greatest(least(col("anchor") - extension + 1, n_windows), lit(0))

    def slice_run(offset: Column, count: Column, anchor: Column) -> Column:
        content = substring("bytes", offset + 1, count + length - 1)
        return struct(
            anchor.alias("anchor"),
            content.alias("bytes"),
            (col("start") + offset).alias("start"),
        )

    left = slice_run(lit(0), n_left, col("anchor") - extension)
    right = slice_run(n_left, n_windows - n_left, col("anchor") - n_left)
    bucket = xxhash64(substring("bytes", col("anchor") + 1, lit(q)))
    return (
        runs.select("doc_id", inline(array(left, right)))
        .filter(F.length("bytes") >= length)
        .groupBy("anchor", "bytes")
        .agg(F.min(struct("doc_id", "start")).alias("place"))
        .select(bucket.alias("bucket"), "anchor", "bytes", "place.*")
    )


def _find_earliest_windows(runs: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id, edges`` for the first occurrence of each distinct window in ``runs``."""

    def find_earliest_spans(table: pa.Table) -> pa.Table:
        table = _deduplicate_runs(table)
        shares_bucket = is_duplicate(table["bucket"].to_numpy())
        counts = np.diff(flatten_texts(table["bytes"])[1]) - length + 1
        is_earliest = np.repeat(~shares_bucket, counts)
        is_earliest[~is_earliest] = _mark_first_occurrences(
            table.filter(shares_bucket), length
        )
        doc_ids = np.repeat(table["doc_id"].to_numpy(), counts)[is_earliest]
        starts = concat_ranges(table["start"].to_numpy(), counts)[is_earliest]
        is_span_start = np.append(
            True, (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) != 1)
        )
        return pa.table(
            {
                "doc_id": doc_ids[is_span_start],
                "start": starts[is_span_start],
                "end": starts[np.roll(is_span_start, -1)] + 1,
            }
        )

    n_shards = (
        runs.agg(F.sum(F.length("bytes"))).first()[0] or 0
    ) // MAX_SLICE_BYTES + 1
    sharded_runs = runs.drop("anchor").withColumn(
        "share", pmod(xxhash64("bucket"), lit(n_shards))
    )
    return _spans_to_edges(
        sharded_runs.groupBy("share").applyInArrow(
            find_earliest_spans, "doc_id bigint, start bigint, end bigint"
        )
    )


def _deduplicate_runs(runs: pa.Table) -> pa.Table:
    """Keep the earliest run per distinct ``bytes``, in corpus order. Later copies hold no first occurrence."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = to_contiguous_array(runs["bytes"]).dictionary_encode().indices.to_numpy()
    return runs.take(np.unique(codes, return_index=True)[1])


def _mark_first_occurrences(runs: pa.Table, length: int) -> np.ndarray:
    """Return a mask of the windows that are first occurrences. ``runs`` must be in corpus order."""
    data, offsets = flatten_texts(runs["bytes"])
    group_ids = np.unique(runs["bucket"].to_numpy(), return_inverse=True)[1]
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    pointers = compute_bucket_pointers(data, np.diff(offsets), group_ids, length)[
        window_starts
    ]
    first_positions = np.full(len(data), len(data))
    np.minimum.at(first_positions, pointers, window_starts)
    return first_positions[pointers] == window_starts


def _remove_spans(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Remove the bytes covered by the windows in ``edges`` from each text."""
    data, offsets = flatten_texts(batch["text"])
    starts, ends = (_flatten_edges(batch, offsets).reshape(-1, 2) + [0, length - 1]).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts, ends, rows = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        rows[is_span_start],
    )
    n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    kept_bytes = b"".join(
        data[end:start] for end, start in zip([0, *ends], [*starts, len(data)])
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": build_list_array(spans, np.bincount(rows, minlength=len(batch))),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(n_removed)
            ),
        }
    )


def _spans_to_edges(spans: DataFrame) -> DataFrame:
    """Aggregate ``doc_id, start, end`` rows into ``doc_id, edges``. Spans may be adjacent but not overlap."""
    return spans.groupBy("doc_id").agg(
        _symmetric_difference(collect_list("start"), collect_list("end")).alias("edges")
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted positions in exactly one array. For edges, this subtracts a subset from a set."""
    return sort_array(concat(array_except(left, right), array_except(right, left)))


def _flatten_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    return batch["edges"].flatten().to_numpy() + np.repeat(
        offsets[:-1], list_lengths(batch["edges"])
    )
