"""Vectorized fitting of exact topic models for thousands of small chunks in one batch.

A five-line chunk has at most five topics, and its line vectors can be derived from the 5 x 5 cosine
similarity matrix, regardless of vocabulary size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicloom.functions.arrays import list_lengths, to_contiguous_array
from topicloom.functions.topics import EPSILON, count_retained_topics, eigh_descending


@dataclass(frozen=True)
class ChunkModels:
    """Per-chunk topic models, stored as arrays zero-padded to the size of the longest chunk."""

    n_lines: np.ndarray
    n_weighted: np.ndarray
    sigmas: np.ndarray
    points: np.ndarray

    @classmethod
    def fit(cls, terms: pa.ChunkedArray, positions: np.ndarray) -> "ChunkModels":
        """Fit one model per chunk.

        The input must contain complete chunks in line order. ``positions`` is each line's index in its chunk.
        """
        chunk_ids = np.cumsum(positions == 0) - 1
        n_lines = np.bincount(chunk_ids)
        gram = _compute_line_dot_products(
            to_contiguous_array(terms), chunk_ids, positions, n_lines
        )
        norms = np.sqrt(np.einsum("cii->ci", gram))
        divisors = np.where(norms > 0, norms, np.inf)
        eigenvalues, eigenvectors = eigh_descending(
            gram / divisors[:, :, None] / divisors[:, None, :]
        )
        sigmas = np.sqrt(eigenvalues) * (
            np.arange(n_lines.max()) < count_retained_topics(eigenvalues)[:, None]
        )
        # Resolve the sign ambiguity by making each topic's first non-zero line coordinate positive.
        first_nonzero = (np.abs(eigenvectors) > 1e-6).argmax(axis=1, keepdims=True)
        line_vectors = (
            eigenvectors
            * np.sign(np.take_along_axis(eigenvectors, first_nonzero, axis=1))
            * sigmas[:, None, :]
        )
        line_vectors[np.abs(line_vectors) <= EPSILON] = 0.0
        return cls(n_lines, np.count_nonzero(norms, axis=1), sigmas, line_vectors)

    @property
    def first_rows(self) -> np.ndarray:
        """Row offset of each chunk's first line in the input."""
        return np.cumsum(self.n_lines) - self.n_lines

    @property
    def is_line(self) -> np.ndarray:
        """Boolean mask by chunk and position: True for lines, False for padding."""
        return np.arange(self.n_lines.max()) < self.n_lines[:, None]


def _compute_line_dot_products(
    terms: pa.ListArray,
    chunk_ids: np.ndarray,
    positions: np.ndarray,
    n_lines: np.ndarray,
) -> np.ndarray:
    """Return each chunk's Gram matrix of TF-IDF line vectors, with IDF computed within the chunk."""
    max_lines = n_lines.max()
    lengths = list_lengths(terms)
    encoded = terms.flatten().dictionary_encode()
    n_terms = max(len(encoded.dictionary), 1)
    keys, key_indices = np.unique(
        chunk_ids.repeat(lengths) * n_terms + encoded.indices.to_numpy(),
        return_inverse=True,
    )
    key_chunk_ids = keys // n_terms
    counts = np.bincount(
        positions.repeat(lengths) * len(keys) + key_indices,
        minlength=max_lines * len(keys),
    )
    counts = counts.reshape(max_lines, len(keys))
    weights = counts * np.log2(
        n_lines[key_chunk_ids] / np.count_nonzero(counts, axis=0)
    )
    gram = np.zeros((len(n_lines), max_lines, max_lines))
    for i, j in zip(*np.triu_indices(max_lines)):
        gram[:, i, j] = gram[:, j, i] = np.bincount(
            key_chunk_ids, weights[i] * weights[j], len(n_lines)
        )
    return gram
