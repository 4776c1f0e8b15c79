"""Executor-side tokenization with the tokenizers library, using a per-word cache where that is safe."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topicloom.functions.arrays import build_list_array, to_single_list
from topicloom.llm.texts import flatten_texts, slice_by_text_bytes
from topicloom.llm.word_cache import WordCache

# Uncached words are joined with this rare separator and encoded in chunks of about _JOINED_BYTES.
_SEPARATOR = b" \x01 "
_JOINED_BYTES = 2048
_VALIDATION_TEXT = (
    " It's  2025,\nand\u0301 \u0301a . e.g., b... 3.5 www.a.com\n\n(c)\t d "
)


class TextEncoder:
    """A tokenizer wrapper that encodes texts without truncation, padding or special tokens.

    When broadcast, its word cache persists for as long as the Python worker retains the instance.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        return (
            self._encode_by_words(texts)
            if self._isolates_words
            else self._encode_whole(texts)
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _isolates_words(self) -> bool:
        """Whether the tokenizer drops whitespace and splits letters from a following period or comma."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        validation_texts = pa.array([_VALIDATION_TEXT])
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        return (
            pre_tokenizer is not None
            and [piece for piece, _ in pre_tokenizer.pre_tokenize_str(" a.b,c \nd")]
            == list("a.b,cd")
            and set(" \n.,").isdisjoint("".join(added_tokens))
            and self._encode_by_words(validation_texts).equals(
                self._encode_whole(validation_texts)
            )
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [self._ids(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
        return build_list_array(
            np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_texts(texts)
        data = data.replace(b"\n", b" ")
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.append(byte_values == ord(" "), True)
        punctuation_indices = np.flatnonzero(
            (byte_values == ord(".")) | (byte_values == ord(","))
        )
        is_boundary[punctuation_indices] = (
            byte_values[punctuation_indices - 1] | 0x20
        ) - ord("a") < 26
        is_boundary[offsets] = True
        return self._cache.encode(data, np.flatnonzero(is_boundary), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = (
            pc.binary_join(to_single_list(words[word_slice]), _SEPARATOR)
            for word_slice in slice_by_text_bytes(words, _JOINED_BYTES)
        )
        ids = np.concatenate(
            [self._ids(chunk[0].as_py() + _SEPARATOR) for chunk in chunks]
        )
        separator_indices = np.flatnonzero(np.isin(ids, self._ids(_SEPARATOR)))
        if len(separator_indices) != len(words):
            return self._encode_whole(words)
        return build_list_array(
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)
