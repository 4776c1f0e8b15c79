"""Document shingle sets and size-bounded groups of them, used within a Jaccard join task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topicloom.functions.arrays import (
    binary_to_matrix,
    build_list_array,
    to_single_binary,
    mark_run_starts,
)
from topicloom.functions.sparse import SparseRows
from topicloom.llm.texts import Words, build_byte_classes, lengths_to_offsets

_WORD_BYTE_CLASSES = build_byte_classes(b" \t\n\v\f\r")
_MEMBER_FIELDS = ("id", "copies", "size")
_FIELD_TYPES = dict.fromkeys((*_MEMBER_FIELDS, "tokens", "lengths"), np.int64) | {
    "columns": np.int32
}
GROUP_TYPE = f"struct<{', '.join(f'{name}: binary' for name in _FIELD_TYPES)}>"


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus per-text offsets.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words, or none
    if it has no words.
    """
    words = Words.split(texts, _WORD_BYTE_CLASSES)
    lengths = np.where(
        words.counts < shingle_size, words.counts > 0, words.counts - shingle_size + 1
    )
    offsets = lengths_to_offsets(lengths)
    tokens = np.empty(offsets[-1], np.uint64)
    tokens[np.repeat(words.counts >= shingle_size, lengths)] = words.shingles(
        shingle_size
    )[1]
    for n_words in range(1, shingle_size):
        short_rows = np.flatnonzero(words.counts == n_words)
        tokens[offsets[short_rows]] = words.phrase_hashes(
            words.offsets[short_rows], n_words
        )
    tokens = tokens.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.append(mark_run_starts(tokens), True)
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first)
    return tokens[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class Group:
    """Shingle sets stored as the sorted union of their ``tokens`` and a set-by-token ``matrix``.

    ``members`` holds each set's ``id``, number of ``copies`` and original ``size``. The size still
    includes tokens that were pruned because they cannot occur in any candidate match.
    """

    members: pa.Table
    tokens: np.ndarray
    matrix: SparseRows

    @classmethod
    def of_documents(cls, docs: pa.Table, shingle_size: int) -> "Group":
        """Build a group from a table with columns ``id, copies, text``."""
        shingle_hashes, offsets = build_shingle_sets(docs["text"], shingle_size)
        tokens, columns = np.unique(shingle_hashes, return_inverse=True)
        members = pa.table(
            [docs["id"], docs["copies"], np.diff(offsets)], _MEMBER_FIELDS
        )
        return cls(
            members,
            tokens,
            SparseRows(np.diff(offsets), columns, np.ones(len(columns)), len(tokens)),
        )

    @classmethod
    def unpack(cls, packed: pa.StructArray) -> "Group":
        """Deserialize a group from a single-row column of :data:`GROUP_TYPE`."""
        fields = (
            binary_to_matrix(packed.field(name), dtype)[0]
            for name, dtype in _FIELD_TYPES.items()
        )
        *members, tokens, lengths, columns = fields
        matrix = SparseRows(lengths, columns, np.ones(len(columns)), len(tokens))
        return cls(pa.table(members, _MEMBER_FIELDS), tokens, matrix)

    def pack(self) -> pa.StructArray:
        """Serialize the group; the inverse of :meth:`unpack`."""
        arrays = (
            *self.members.columns,
            self.tokens,
            self.matrix.lengths,
            self.matrix.columns,
        )
        fields = [
            to_single_binary(np.asarray(array, dtype))
            for array, dtype in zip(arrays, _FIELD_TYPES.values())
        ]
        return pa.StructArray.from_arrays(fields, list(_FIELD_TYPES))

    def qualifying(
        self,
        token_union: np.ndarray,
        threshold_pct: int,
        row_mask: np.ndarray | bool = True,
    ) -> "Group":
        """Return the sets in ``row_mask`` that overlap ``token_union`` enough to match a subset of it.

        Tokens outside ``token_union`` are pruned from the result.
        """
        in_union = np.isin(self.tokens, token_union, assume_unique=True)
        matrix = self.matrix.keep_columns(in_union)
        rows = np.flatnonzero(
            (matrix.lengths >= self._least_overlap(threshold_pct)) & row_mask
        )
        matrix = matrix.take_rows(rows)
        is_used = np.bincount(matrix.columns, minlength=matrix.n_columns) > 0
        return Group(
            self.members.take(rows),
            self.tokens[in_union][is_used],
            matrix.keep_columns(is_used),
        )

    def probes(
        self, frequencies: np.ndarray, threshold_pct: int, labels: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Select the rarest tokens of each set for prefix filtering.

        A prefix has one more token than a matching set can be missing, so every match contains at
        least one. Returns each prefix token once, with the distinct ``labels`` of the sets that
        selected it.
        """
        frequency_order = np.argsort(frequencies, kind="stable")
        rows = self.matrix.rows
        n_tokens = len(self.tokens)
        ranks = (
            np.sort(rows * n_tokens + np.argsort(frequency_order)[self.matrix.columns])
            % n_tokens
        )
        prefix_last = (
            self.matrix.starts
            + self.matrix.lengths
            - self._least_overlap(threshold_pct)
        )
        unique_labels, label_codes = np.unique(labels, return_inverse=True)
        pairs = np.unique(
            (ranks * len(unique_labels) + label_codes[rows])[
                np.arange(len(rows)) <= prefix_last[rows]
            ]
        )
        prefix_ranks, n_labels = np.unique(
            pairs // len(unique_labels), return_counts=True
        )
        return self.tokens[frequency_order[prefix_ranks]], build_list_array(
            unique_labels[pairs % len(unique_labels)], n_labels
        )

    def links(self, other: "Group", threshold_pct: int) -> np.ndarray:
        """Return a boolean matrix of the set pairs across both groups that meet the Jaccard threshold.

        ``other.tokens`` must be a superset of this group's tokens.
        """
        columns = np.searchsorted(other.tokens, self.tokens)[self.matrix.columns]
        aligned = SparseRows(
            self.matrix.lengths, columns, self.matrix.values, len(other.tokens)
        )
        intersection_sizes = aligned.dot_rows(other.matrix)
        size_sums = np.add.outer(
            self.members["size"].to_numpy(), other.members["size"].to_numpy()
        )
        return 100 * intersection_sizes >= threshold_pct * (
            size_sums - intersection_sizes
        )

    def _least_overlap(self, threshold_pct: int) -> np.ndarray:
        return -(-threshold_pct * self.members["size"].to_numpy() // 100)
