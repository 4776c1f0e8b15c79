"""Anchor selection (winnowing) and suffix sorting over the bytes within a single task."""

from dataclasses import dataclass

import numpy as np

from topicloom.functions.arrays import mark_run_starts
from topicloom.llm.texts import HASH_MULTIPLIER, sliding_uint64, lengths_to_offsets

# Small enough for a block's hashes to fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_INITIAL_DEPTH = 4


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of consecutive windows that share an anchor. Every window of a text belongs to one run.

    A window's anchor is its minimum-hash q-gram, the leftmost on a tie (Schleimer, Wilkerson and
    Aiken, 2003). Identical windows therefore have the same anchor at the same offset, and never share
    a run. ``starts`` and ``anchors`` are positions in the flattened bytes; ``keys`` are anchor hashes.
    """

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    @classmethod
    def find(
        cls, data: bytes, offsets: np.ndarray, length: int, q: int
    ) -> "AnchoredRuns":
        """Group all ``length``-byte windows into runs by anchor. ``q`` must be a multiple of eight."""
        uint64_view = sliding_uint64(data + bytes(length))
        blocks = [
            _find_anchor_changes(uint64_view, block_start, length, q)
            for block_start in range(0, len(data) + 1, _WINDOWS_PER_BLOCK)
        ]
        changes, anchors, keys = map(np.concatenate, zip(*blocks))
        is_new_anchor = mark_run_starts(anchors)
        changes = changes[is_new_anchor]
        anchors = anchors[is_new_anchor]
        keys = keys[is_new_anchor]
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([changes, offsets, start_limits]))
        boundaries = boundaries[mark_run_starts(boundaries)]
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[rows])
        change_indices = np.searchsorted(changes, boundaries[valid_runs], "right") - 1
        return cls(
            rows[valid_runs],
            boundaries[valid_runs],
            np.diff(boundaries)[valid_runs],
            anchors[change_indices],
            keys[change_indices],
        )


def compute_bucket_pointers(
    data: bytes, lengths: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of concatenated strings by group ID and their first ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2005). Suffixes are first bucketed by
    their leading four bytes, and each points to its bucket's position in the suffix array. A bucket
    is split by sorting its suffixes on the pointers at a later offset. The next split uses the updated
    pointers, doubling the compared prefix length. Singleton buckets need no further refinement.

    Returns each position's pointer, valid only if at least ``depth`` bytes remain in its string.
    """
    remaining = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(data)
    )
    prefixes = np.ndarray(len(data), ">u4", data + bytes(_INITIAL_DEPTH), strides=1)
    pointers = np.zeros(len(data), np.int64)
    suffixes = np.arange(len(data))
    keys = np.repeat(group_ids.astype(np.int64), lengths) << 32 | prefixes
    sorted_depth = _INITIAL_DEPTH
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = mark_run_starts(keys[order])
        pointers[suffixes] += _last_marked_index(is_bucket_start) - _last_marked_index(
            mark_run_starts(pointers[suffixes])
        )
        offset = min(sorted_depth, depth - sorted_depth)
        if not offset:
            return pointers
        sorted_depth += offset
        suffixes = suffixes[
            ~(is_bucket_start & np.roll(is_bucket_start, -1))
            & (remaining[suffixes] >= sorted_depth)
        ]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def _find_anchor_changes(
    uint64_view: np.ndarray, block_start: int, length: int, q: int
) -> tuple[np.ndarray, ...]:
    """Return the windows in one block where the anchor changes, with each anchor's position and hash."""
    uint64_view = uint64_view[
        block_start : block_start + _WINDOWS_PER_BLOCK + length - 1
    ].copy()
    hashes = np.zeros(len(uint64_view) - q + 1, np.uint64)
    for offset in range(0, q, 8):
        hashes ^= hashes >> 29
        hashes += uint64_view[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - q + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    changes = np.flatnonzero(mark_run_starts(rolling_min))
    anchors = (rolling_min[changes] & _POSITION_MASK).view(np.int64)
    return block_start + changes, block_start + anchors, hashes[anchors].view(np.int64)
