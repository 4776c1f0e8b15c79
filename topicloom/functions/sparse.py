"""Sparse matrix multiplication for the matrix block held by a single task."""

from dataclasses import dataclass

import numpy as np

from topicloom.functions.arrays import concat_ranges

# Number of dense rows gathered per block, small enough to fit in the CPU cache.
_GATHER_BLOCK_ROWS = 192
# Use dense multiplication for a column that contributes to more than this fraction of all row pairs.
_DENSITY_THRESHOLD = 1 / 400


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix with entries stored in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def from_entries(
        cls, rows, columns, values, shape: tuple[int, int]
    ) -> "SparseRows":
        """Build the matrix from coordinate (COO) entries in any order."""
        order = np.argsort(rows.astype(np.int64) * shape[1] + columns)
        return cls(
            np.bincount(rows, minlength=shape[0]),
            columns[order],
            values[order],
            shape[1],
        )

    @property
    def n_rows(self) -> int:
        return len(self.lengths)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return np.cumsum(self.lengths) - self.lengths

    def transposed(self) -> "SparseRows":
        return self.from_entries(
            self.columns, self.rows, self.values, (self.n_columns, self.n_rows)
        )

    def take_rows(self, rows: np.ndarray) -> "SparseRows":
        entry_indices = concat_ranges(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows],
            self.columns[entry_indices],
            self.values[entry_indices],
            self.n_columns,
        )

    def keep_columns(self, column_mask: np.ndarray) -> "SparseRows":
        """Select columns with a boolean mask and reindex them from 0."""
        entry_mask = column_mask[self.columns]
        lengths = np.bincount(self.rows[entry_mask], minlength=self.n_rows)
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        return SparseRows(
            lengths, columns, self.values[entry_mask], int(column_mask.sum())
        )

    def scale_columns(self, factors: np.ndarray) -> "SparseRows":
        """Multiply each column by its factor and drop entries that become zero."""
        values = self.values * factors[self.columns]
        is_nonzero = values != 0
        lengths = np.bincount(self.rows[is_nonzero], minlength=self.n_rows)
        return SparseRows(
            lengths, self.columns[is_nonzero], values[is_nonzero], self.n_columns
        )

    def unit_rows(self) -> "SparseRows":
        rows = self.rows
        values = self.values / np.sqrt(np.bincount(rows, self.values**2))[rows]
        return SparseRows(self.lengths, self.columns, values, self.n_columns)

    def column_squares(self) -> np.ndarray:
        """Return the squared L2 norm of each column."""
        return np.bincount(self.columns, self.values**2, self.n_columns).astype(
            np.float64
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.n_rows, self.n_columns))
        matrix[self.rows, self.columns] = self.values
        return matrix

    def times(
        self,
        dense: np.ndarray,
        dtype: type = np.float32,
        accumulator: np.ndarray | None = None,
    ) -> np.ndarray:
        """Multiply by a dense matrix, adding the result to ``accumulator`` in place if provided.

        Rows with the same number of entries are multiplied as a batch.
        """
        product = (
            np.zeros((self.n_rows, dense.shape[1]), dtype)
            if accumulator is None
            else accumulator
        )
        values = self.values.astype(dtype)
        starts = self.starts
        order = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        for length, rows in zip(lengths, np.split(order, group_starts[1:])):
            if not length:
                continue
            entry_indices = starts[rows, None] + np.arange(length)
            factors = values[entry_indices]
            columns = self.columns[entry_indices]
            block_size = max(1, _GATHER_BLOCK_ROWS // length)
            for block in (
                slice(i, i + block_size) for i in range(0, len(rows), block_size)
            ):
                gathered = dense.take(columns[block], axis=0).astype(dtype, copy=False)
                product[rows[block]] += np.einsum(
                    "re,rek->rk", factors[block], gathered
                )
        return product

    def dot_rows(self, other: "SparseRows") -> np.ndarray:
        """Return the pairwise dot products between the rows of this matrix and those of ``other``."""
        postings = other.transposed()
        pair_counts = (
            np.bincount(self.columns, minlength=self.n_columns) * postings.lengths
        )
        is_dense_column = pair_counts > max(
            self.n_rows * other.n_rows * _DENSITY_THRESHOLD, 1
        )
        is_sparse_entry = ~is_dense_column[self.columns]
        counts = postings.lengths[self.columns[is_sparse_entry]]
        matches = concat_ranges(postings.starts[self.columns[is_sparse_entry]], counts)
        flat_indices = (
            np.repeat(self.rows[is_sparse_entry] * other.n_rows, counts)
            + postings.columns[matches]
        )
        products = (
            self.keep_columns(is_dense_column).dense()
            @ other.keep_columns(is_dense_column).dense().T
        )
        np.add.at(
            products.ravel(),
            flat_indices,
            np.repeat(self.values[is_sparse_entry], counts) * postings.values[matches],
        )
        return products
