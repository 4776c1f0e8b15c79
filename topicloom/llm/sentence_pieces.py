"""SentencePiece BPE encoding and decoding with vectorized merge rounds.

The distinct words in a batch are concatenated into one symbol array. Each round merges the
leftmost lowest-ranked pair of every word simultaneously, then compacts the array. The sentencepiece
library is only used to load the vocabulary; executors do not need it.
"""

import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from topicloom.functions.arrays import list_lengths, build_list_array, concat_ranges
from topicloom.llm.texts import (
    flatten_texts,
    lengths_to_offsets,
    slice_by_size,
    mark_run_starts,
    slice_by_text_bytes,
)
from topicloom.llm.word_cache import CACHED_PIECE_BYTES, WordCache, append_end_id

SPACE_MARKER = "▁"
# Each merge takes one round, so the cost is quadratic in word length. Longer words use a heap.
ROUND_SYMBOLS = 256

_SYMBOL_BITS = 24
_NO_RANK = 1 << 30
_ROUND_BYTES = 1 << 18
_VALIDATION_TEXT = " Two  spaces,\ta ﬁne Ａ, é, 2025 <s> unbelievably\n\U0001f9ff "


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no input normalization.

    A symbol is a piece ID or, for an out-of-vocabulary character, the vocabulary size plus its code
    point. ``pairs`` holds the sorted mergeable symbol pairs, terminated by a sentinel; ``ranks`` and
    ``merged`` are parallel arrays. ``spellings`` holds the decoded bytes of every ID, followed by
    the variants used at the start of a text.
    """

    characters: np.ndarray
    character_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    end_id: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file, raising ``ValueError`` if the model type is unsupported."""
        processor = SentencePieceProcessor(model_file=path)
        all_ids = range(processor.get_piece_size())
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        vocab = {
            processor.id_to_piece(i): i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab):
            raise ValueError(f"{path} has pieces that span several words")
        ranks = np.unique(
            [-processor.get_score(i) for i in all_ids], return_inverse=True
        )[1]
        merges = sorted(
            (
                vocab[piece[:split]] << _SYMBOL_BITS | vocab[piece[split:]],
                ranks[merged_id],
                merged_id,
            )
            for piece, merged_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        characters = sorted(
            (ord(piece), i) for piece, i in vocab.items() if len(piece) == 1
        )
        model = cls(
            *np.array(characters).T.copy(),
            *np.array([*merges, (1 << 62, _NO_RANK, 0)]).T.copy(),
            np.array([processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]),
            pa.array(
                [
                    _piece_to_bytes(processor, i, at_start)
                    for at_start in (False, True)
                    for i in all_ids
                ]
            ),
            processor.eos_id(),
        )
        validation_ids = model.encode(
            pa.array([_VALIDATION_TEXT]), WordCache(model.encode_words)
        )
        if validation_ids.to_pylist() != processor.encode([_VALIDATION_TEXT]):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalization"
            )
        return model

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.ListArray:
        """Encode each text as token IDs. A word is a run of spaces plus the non-space bytes after it."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        prefixed = [
            b" " + text.replace(SPACE_MARKER.encode(), b" ") if text else b""
            for text in raw_texts
        ]
        data = b"".join(prefixed)
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.append(is_space & mark_run_starts(is_space), True)
        is_boundary[offsets] = True
        return cache.encode(data, np.flatnonzero(is_boundary), offsets)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token IDs. Words must be non-empty."""
        return pa.concat_arrays(
            [
                self._encode_some(words[chunk])
                for chunk in slice_by_text_bytes(words, _ROUND_BYTES)
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, replacing each invalid UTF-8 byte with U+FFFD."""
        is_valid = id_lists.flatten().is_valid().to_numpy(zero_copy_only=False)
        ids = id_lists.flatten().drop_null().to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(list_lengths(id_lists))
        ]
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError("an id lies outside the vocabulary")
        non_empty = np.append(
            np.flatnonzero(np.diff(flatten_texts(self.spellings)[1])[ids] > 0), len(ids)
        )
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += self._size
        data, byte_offsets = flatten_texts(self.spellings.take(ids))
        # An empty piece still terminates a run of byte pieces, even in the middle of a character.
        return _decode_texts(
            data,
            byte_offsets[offsets],
            breaks=byte_offsets[:-1][np.diff(byte_offsets) == 0],
        )

    @property
    def _size(self) -> int:
        return len(self.spellings) // 2

    def _encode_some(self, words: pa.Array) -> pa.ListArray:
        decoded_words = [_decode_utf8(word) for word in words.to_pylist()]
        lengths = np.array([len(word) for word in decoded_words])
        code_points = np.frombuffer(
            "".join(decoded_words).replace(" ", SPACE_MARKER).encode("utf-32-le"),
            np.int32,
        )
        indices = np.searchsorted(self.characters, code_points) % len(self.characters)
        symbols = np.where(
            self.characters[indices] == code_points,
            self.character_ids[indices],
            self._size + code_points,
        )
        word_indices = np.repeat(np.arange(len(words)), lengths)
        offsets = lengths_to_offsets(lengths)
        is_short = lengths[word_indices] <= ROUND_SYMBOLS
        results = list(self._merge_in_rounds(symbols[is_short], word_indices[is_short]))
        for word in np.flatnonzero(lengths > ROUND_SYMBOLS):
            merged = self._merge_by_heap(symbols[offsets[word] : offsets[word + 1]])
            results.append((merged, np.full(len(merged), word)))
        symbols, word_indices = map(np.concatenate, zip(*results))
        order = np.argsort(word_indices, kind="stable")
        ids, id_counts = self._fall_back_on_bytes(symbols[order])
        return build_list_array(
            ids.astype(np.int32),
            np.bincount(word_indices[order], id_counts).astype(np.int64),
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in ``pairs``, or -1 (the sentinel) if it is not mergeable."""
        keys = left << _SYMBOL_BITS | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, indices, -1)

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Apply BPE merges, yielding the symbols and word indices of fully merged words each round."""
        merges = np.full(len(symbols), -1)
        stale = np.arange(len(symbols))
        while len(symbols):
            is_word_start = mark_run_starts(word_indices)
            merges[stale] = -1
            stale = stale[~np.roll(is_word_start, -1)[stale]]
            merges[stale] = self._look_up(symbols[stale], symbols[stale + 1])

            word_starts = np.flatnonzero(is_word_start)
            best_pairs = np.minimum.reduceat(
                self.ranks[merges] << 32 | np.arange(len(symbols)), word_starts
            )
            can_merge = best_pairs >> 32 < _NO_RANK
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(symbols)))
            yield symbols[~is_active], word_indices[~is_active]

            merge_positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self.merged[merges[merge_positions]]
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            merges = merges[is_active]
            merge_positions = np.cumsum(is_active)[merge_positions] - 1
            stale = np.concatenate([merge_positions - 1, merge_positions])

    def _merge_by_heap(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word using a heap, in the same order as :meth:`_merge_in_rounds`.

        Consumed symbols are marked with -1.
        """
        merges = self._look_up(symbols[:-1], symbols[1:])
        candidates = np.flatnonzero(merges >= 0)
        heap = sorted((self.ranks[merges[candidates]] << 32 | candidates).tolist())
        symbols = np.append(symbols, -1)
        merges = np.append(merges, [-1, -1])
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if self.ranks[merges[left]] != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right], merges[right] = (
                self.merged[merges[left]],
                -1,
                -1,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (int(prev_pos[left]), left):
                merges[pos] = self._look_up(
                    symbols[pos], symbols[next_pos[pos] % len(symbols)]
                )
                if merges[pos] >= 0:
                    heapq.heappush(heap, int(self.ranks[merges[pos]]) << 32 | pos)
        return symbols[symbols >= 0]

    def _fall_back_on_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand out-of-vocabulary characters to UTF-8 byte IDs; return all IDs and the count per symbol."""
        is_unknown = symbols >= self._size
        code_points = symbols[is_unknown] - self._size
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, id_counts)
        utf8_bytes = np.frombuffer(
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[
            concat_ranges(
                lengths_to_offsets(id_counts)[:-1][is_unknown], id_counts[is_unknown]
            )
        ] = self.byte_ids[utf8_bytes]
        return ids, id_counts


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_eos: bool = True, output_col: str = "ids"
) -> DataFrame:
    """Encode the full ``text`` as token IDs in ``output_col``, matching the sentencepiece library.

    All rows and other columns are preserved. Null text is treated as empty and yields at most the EOS ID.
    """
    return docs.withColumn(
        output_col,
        _build_encoded_column(docs, model, add_eos, lambda _, ids: ids, "array<int>"),
    )


def round_trip(
    docs: DataFrame, model: PieceModel, add_eos: bool = True, output_col: str = "pieces"
) -> DataFrame:
    """Like :func:`encode_pieces`, but output a struct of the ``ids`` and their ``decoded`` text.

    This uses one Python worker per task, whereas encoding and decoding separately uses two.
    """

    def add_decoded_text(piece_model: PieceModel, ids: pa.ListArray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids, piece_model.decode(ids)], ["ids", "decoded"]
        )

    return docs.withColumn(
        output_col,
        _build_encoded_column(
            docs,
            model,
            add_eos,
            add_decoded_text,
            "struct<ids: array<int>, decoded: string>",
        ),
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode ``ids_col`` to text in ``output_col``. Null lists and null IDs decode to empty text.

    All rows and other columns are preserved. An out-of-vocabulary ID raises an error.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                broadcast_model.value.decode(id_lists[chunk])
                for chunk in slice_by_size(list_lengths(id_lists), _ROUND_BYTES)
            )

    return df.withColumn(output_col, arrow_udf(decode, "string")(ids_col))


def _build_encoded_column(
    docs: DataFrame,
    model: PieceModel,
    add_eos: bool,
    postprocess: Callable[[PieceModel, pa.ListArray], pa.Array],
    return_type: str,
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(broadcast_model.value.encode_words)
        for texts in batches:
            for text_chunk in slice_by_text_bytes(texts, CACHED_PIECE_BYTES):
                ids = broadcast_model.value.encode(texts[text_chunk], cache)
                ids = (
                    append_end_id(ids, broadcast_model.value.end_id) if add_eos else ids
                )
                yield from (
                    postprocess(broadcast_model.value, ids[chunk])
                    for chunk in slice_by_size(list_lengths(ids), _ROUND_BYTES)
                )

    # Mark the UDF nondeterministic, or Catalyst may re-evaluate it for each reference to its output.
    return arrow_udf(encode, return_type).asNondeterministic()("text")


def _piece_to_bytes(
    processor: SentencePieceProcessor, piece_id: int, at_start: bool
) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return (
        (piece.removeprefix(SPACE_MARKER) if at_start else piece)
        .replace(SPACE_MARKER, " ")
        .encode()
    )


def _decode_texts(data: bytes, offsets: np.ndarray, breaks: np.ndarray) -> pa.Array:
    """Decode the texts delimited by ``offsets``. Characters cannot span an offset or a break."""
    boundaries = np.union1d(offsets, breaks)
    segments = [
        _decode_utf8(data[start:end]) for start, end in pairwise(boundaries.tolist())
    ]
    texts = [
        "".join(segments[start:end])
        for start, end in pairwise(np.searchsorted(boundaries, offsets).tolist())
    ]
    return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
