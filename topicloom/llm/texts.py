"""Task-side helpers for converting text batches to flat byte buffers, words and 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.functions.arrays import (
    Batches,
    concat_ranges,
    mark_run_starts,
    to_contiguous_array,
)

# Texts are processed in slices of roughly this size; a longer text is never split across slices.
MAX_SLICE_BYTES = 1 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(mark_run_starts((np.cumsum(sizes) - sizes) // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_text_bytes(
    texts: pa.Array, limit: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte lengths of ``texts``."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def limit_batch_bytes(batches: Batches, limit: int = MAX_SLICE_BYTES) -> Batches:
    """Split the input into non-empty batches of up to roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (batch[chunk] for chunk in slice_by_text_bytes(batch["text"], limit))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = to_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_texts`. If ``data`` is an array, ``offsets`` count elements, not bytes."""
    itemsize = data.itemsize if isinstance(data, np.ndarray) else 1
    offsets_buffer = pa.array(offsets * itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def extract_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the given byte ranges of ``data`` as a binary array. Ranges may overlap."""
    return to_binary_array(
        np.frombuffer(data, np.uint8)[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_byte_classes(separators: bytes, punctuation: bytes = b"") -> bytes:
    """Build a byte class table for :meth:`Words.split`. Runs of ``punctuation`` form separate words."""
    return bytes(
        0 if byte in separators else 1 + (byte in punctuation) for byte in range(256)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, with their byte ranges in ``data`` and their hashes.

    Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray, byte_classes: bytes) -> "Words":
        """Lowercase ASCII letters and tokenize into runs of same-class bytes, dropping separators."""
        data, offsets = flatten_texts(texts)
        data = data.lower()
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.append(mark_run_starts(class_ids), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets),
            _hash_byte_ranges(data, starts, ends - starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``shingle_size``-word shingle within each text."""
        start_indices = concat_ranges(
            self.offsets[:-1], (self.counts - shingle_size + 1).clip(min=0)
        )
        return start_indices, self.phrase_hashes(start_indices, shingle_size)

    def phrase_hashes(self, start_indices: np.ndarray, n_words: int) -> np.ndarray:
        """Hash the ``n_words`` consecutive words beginning at each of ``start_indices``."""
        hashes = np.full(len(start_indices), n_words, np.uint64)
        for offset in range(n_words):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes[offset:][start_indices]
        return mix64(hashes)


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of any length in eight-byte blocks. Most words fit in the first block."""
    uint64_view = sliding_uint64(data)
    hashes = mix64(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[lengths.clip(max=8)]
    ) + lengths.view(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    blocks = (
        uint64_view[starts[range_indices] + block_offsets]
        & _BYTE_PREFIX_MASKS[(lengths[range_indices] - block_offsets).clip(max=8)]
    )
    np.add.at(
        hashes, range_indices, mix64(mix64(blocks) + block_offsets.view(np.uint64))
    )
    return mix64(hashes)
