"""Local dense linear algebra and the topic vector schema shared by all topic models."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from topicloom.functions.arrays import build_list_array

MAX_TOPICS = 300
# Drop trailing topics that together account for at most this fraction of the squared singular values.
MAX_DISCARDED_ENERGY_RATIO = 1e-3
# Coordinates and norms up to this magnitude are treated as zero.
EPSILON = 1e-9
# Extra dimensions tracked by iterative fits to speed up convergence of the requested topics.
OVERSAMPLING_DIMENSIONS = 100

# Convergence tolerances. Each topic is measured by its relative residual |Gv - σ²v| / σ² under
# the true Gram matrix G, which bounds the distance from σ² to an exact eigenvalue.
LEADING_TOPICS = 10
MAX_LEADING_RESIDUAL = 0.02
MAX_RESIDUAL = 0.15
MAX_MEAN_RESIDUAL = 0.07
MAX_PASSES = 60
# Spectral shifts for successive passes, as fractions of the smallest tracked eigenvalue. Together
# they damp all smaller eigenvalues, similar to a Chebyshev polynomial filter.
_SHIFTS = (0.0, 0.5, 0.15, 0.7, 0.3, 0.85)
# The random initial basis gives no estimate of the spectrum, so the second pass is also unshifted.
UNSHIFTED_PASSES = 2
# Number of rows upcast to double precision per block.
_UPCAST_BLOCK_ROWS = 16_384

VECTOR_TYPE = "array<struct<topic:int,value:double>>"


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge within tolerance."""


def eigh_descending(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the descending eigenvalues and the eigenvectors of a Gram matrix or a batch of them."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric)
    return np.maximum(eigenvalues[..., ::-1], 0.0), eigenvectors[..., ::-1]


def count_retained_topics(energies: np.ndarray) -> np.ndarray:
    """Return the number of topics to retain, given squared singular values in descending order."""
    tail_energy = np.cumsum(energies[..., ::-1], axis=-1)
    return (tail_energy > MAX_DISCARDED_ENERGY_RATIO * tail_energy[..., -1:]).sum(
        axis=-1
    )


def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compute the pairwise dot products of the columns in double precision."""
    blocks = np.split(
        matrix, range(_UPCAST_BLOCK_ROWS, len(matrix), _UPCAST_BLOCK_ROWS)
    )
    return sum(
        upcast.T @ upcast
        for upcast in (block.astype(np.float64, copy=False) for block in blocks)
    )


def initialize_basis(
    squared_norms: np.ndarray, n_top_terms: int, n_topics: int, seed: int = 0
) -> np.ndarray:
    """Generate random initial basis rows, biased toward the ``n_top_terms`` with the largest squared norms."""
    threshold = np.sort(squared_norms)[-n_top_terms:][0].clip(min=1e-30)
    scales = (squared_norms / threshold).clip(0.15, 1) ** 2.5 / np.sqrt(
        squared_norms.clip(min=1e-6 * threshold)
    )
    shape = (len(squared_norms), n_topics + OVERSAMPLING_DIMENSIONS)
    basis = np.random.default_rng(seed).random(shape, np.float32) - np.float32(0.5)
    return basis * scales.astype(np.float32)[:, None]


@dataclass(frozen=True)
class Spectrum:
    """The result of one pass of shifted subspace iteration on the weight matrix A (Saad, 2011, ch. 5).

    Given a term-space basis V, the pass computes Y = AV and W = AᵀY - shift · V. The best topic
    estimates in that basis are V · ``axes``, with singular values ``sigmas``. They have converged
    if ``error``, expressed as a multiple of the tolerance, is at most 1. Otherwise, the next pass
    uses the basis W · ``rotation`` and the given ``shift``.
    """

    sigmas: np.ndarray
    axes: np.ndarray
    error: float
    rotation: np.ndarray
    shift: float

    @classmethod
    def after(
        cls,
        pass_index: int,
        y_gram: np.ndarray,
        w_gram: np.ndarray,
        shift: float,
        n_topics: int,
    ) -> "Spectrum":
        """Estimate the spectrum after the zero-based ``pass_index`` from ``y_gram`` (YᵀY) and ``w_gram`` (WᵀW)."""
        eigenvalues, axes = eigh_descending(y_gram)
        is_significant = eigenvalues > eigenvalues[0] * 1e-10
        eigenvalues = eigenvalues[is_significant]
        axes = axes[:, is_significant]
        w_gram = axes.T @ w_gram @ axes

        retained = eigenvalues[: count_retained_topics(eigenvalues[:n_topics])]
        residuals = (
            np.sqrt(
                (w_gram.diagonal()[: len(retained)] - (retained - shift) ** 2).clip(
                    min=0
                )
            )
            / retained
        )
        error = max(
            residuals[:LEADING_TOPICS].max() / MAX_LEADING_RESIDUAL,
            residuals.max() / MAX_RESIDUAL,
            np.average(residuals, weights=retained) / MAX_MEAN_RESIDUAL,
        )

        # Ignore early residuals: the first basis is random and the second is only roughly orthonormal.
        error = error if pass_index >= 2 else np.inf
        norms = np.sqrt(
            np.maximum(w_gram.diagonal(), 1e-15 * w_gram.max())
            if pass_index
            else eigenvalues
        )
        rotation = (
            axes / norms @ _compute_whitening_matrix(w_gram / np.outer(norms, norms))
        )
        return cls(
            np.sqrt(eigenvalues),
            axes,
            error,
            rotation,
            _SHIFTS[pass_index % len(_SHIFTS)] * eigenvalues[-1],
        )

    @classmethod
    def after_rounding(
        cls,
        pass_index: int,
        y_gram: np.ndarray,
        w_gram: np.ndarray,
        shift: float,
        n_topics: int,
        v_gram: np.ndarray,
    ) -> "Spectrum":
        """Apply :meth:`after` to an approximately orthonormal basis with Gram matrix ``v_gram`` (VᵀV).

        The resulting topics are still orthonormal because the axes include a whitening correction.
        """
        whitening = _compute_whitening_matrix(v_gram)
        spectrum = cls.after(
            pass_index,
            whitening.T @ y_gram @ whitening,
            whitening.T @ w_gram @ whitening,
            shift,
            n_topics,
        )
        return replace(
            spectrum,
            axes=whitening @ spectrum.axes,
            rotation=whitening @ spectrum.rotation,
        )


def truncate_singular_values(sigmas: np.ndarray, n_topics: int) -> np.ndarray:
    """Return the first ``n_topics`` singular values, excluding negligible trailing values."""
    return sigmas[: count_retained_topics(sigmas[:n_topics] ** 2)]


def to_sparse_vectors(coordinates: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
    """Return each row as a list of non-negligible ``(topic, value)`` entries, along with its squared norm.

    Rows are projections of unit vectors, so a norm above 1 is rounding error and is scaled back to 1.
    """
    squared_norms = np.einsum("ij,ij->i", coordinates, coordinates)
    if (squared_norms > 1).any():
        coordinates = coordinates / np.sqrt(np.maximum(squared_norms, 1.0))[:, None]
    is_nonzero = np.abs(coordinates) > EPSILON
    topics = np.broadcast_to(
        np.arange(is_nonzero.shape[1], dtype=np.int32), is_nonzero.shape
    )
    entries = pa.StructArray.from_arrays(
        [topics[is_nonzero], coordinates[is_nonzero]], ["topic", "value"]
    )
    return build_list_array(entries, is_nonzero.sum(axis=1)), np.minimum(
        squared_norms, is_nonzero.any(axis=1)
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows with a negligible norm become zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms < EPSILON, np.inf, norms)[:, None]


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Compute the transform that orthonormalizes columns with this Gram matrix, dropping dependent ones.

    At full rank, use symmetric (ZCA) whitening, which changes the columns least and limits rounding error.
    """
    eigenvalues, eigenvectors = eigh_descending(gram)
    is_significant = eigenvalues > eigenvalues[0] * 1e-9
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    return whitening @ eigenvectors.T if is_significant.all() else whitening
