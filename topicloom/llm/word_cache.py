"""A word-level token cache that avoids re-encoding repeated words within a partition."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.texts import MAX_SLICE_BYTES, to_binary_array

# Each lookup scans the whole cache, so pass texts in batches of about this size to amortize the cost.
CACHED_PIECE_BYTES = 4 * MAX_SLICE_BYTES
_MAX_BYTES = 64 << 20


class WordCache:
    """A cache of token ids by word, cleared when it exceeds its size limit."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: bytes, word_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``, given the byte offsets of its words and texts.

        Every text offset must also be a word offset.
        """
        if self._words.nbytes + self._ids.nbytes > _MAX_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        words = to_binary_array(data, word_offsets).dictionary_encode()
        matches = pc.index_in(self._words, words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.dictionary.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[-len(misses) :])]
            )
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to each list of token ids."""
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )
