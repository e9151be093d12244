"""Inverted multi-index (Babenko and Lempitsky, 2012) and exact cosine similarity for verification."""

from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 8
_MAX_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per half of a unit vector. Each grid cell is a codeword pair."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_codewords: int) -> "MultiIndex":
        """Run k-means on each half of the vectors, initialized from the first ``n_codewords`` rows."""
        return cls(
            *(
                _fit_codebook(half, n_codewords)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) * len(self.second)

    def nearest_cells(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells in order, by multi-sequence traversal.

        Vectors are truncated or zero-padded to the index dimension, which only affects recall.
        """
        dim = self.first.shape[1] + self.second.shape[1]
        resized = np.pad(
            unit_vectors[:, :dim], [(0, 0), (0, max(0, dim - unit_vectors.shape[1]))]
        )
        blocks = row_blocks(len(unit_vectors), max(len(self.first), n_probes))
        return np.concatenate(
            [self._traverse(resized[block], n_probes) for block in blocks]
        )

    def _traverse(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Sort both codebooks by distance, then k-way merge the resulting sorted grid rows."""
        left, right = np.array_split(unit_vectors, 2, axis=1)
        rows, row_distances = _find_nearest_codewords(left, self.first, n_probes)
        columns, column_distances = _find_nearest_codewords(
            right, self.second, n_probes
        )
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )

        vector_indices = np.arange(len(unit_vectors))
        cursors = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(unit_vectors), n_probes), np.int64)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            column = cursors[vector_indices, row]
            cells[:, step] = (
                rows[vector_indices, row] * len(self.second)
                + columns[vector_indices, column]
            )
            cursors[vector_indices, row] = column + 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )
        return cells

    def probes_for(
        self, unit_vectors: np.ndarray, threshold: float, target_recall: float
    ) -> int:
        """Estimate the probes needed to reach ``target_recall`` for pairs exactly at the threshold.

        Each vector gets a synthetic neighbor in a random direction. Closer pairs have higher recall.
        """
        noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
        orthogonal = l2_normalize(
            noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
        )
        neighbor_cells = self.nearest_cells(
            threshold * unit_vectors + np.sqrt(1 - threshold**2) * orthogonal, 1
        )
        n_probes = 1
        while n_probes < self.cell_count:
            n_probes = min(2 * n_probes, self.cell_count)
            cumulative_hits = (
                (self.nearest_cells(unit_vectors, n_probes) == neighbor_cells)
                .sum(axis=0)
                .cumsum()
            )
            if cumulative_hits[-1] >= target_recall * len(unit_vectors):
                return (
                    int(np.argmax(cumulative_hits >= target_recall * len(unit_vectors)))
                    + 1
                )
        return n_probes


def row_blocks(n_rows: int, n_cols: int) -> list[slice]:
    """Split an ``n_rows`` by ``n_cols`` matrix into row slices to bound memory use."""
    block_rows = max(1, _MAX_DISTANCES_PER_BATCH // max(n_cols, 1))
    return [slice(start, start + block_rows) for start in range(0, n_rows, block_rows)]


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares finite and cosines unchanged."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of two matrices."""
    squared_norms = [np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)]
    return left @ right.T / np.sqrt(np.outer(*squared_norms))


def _partial_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, minus each point's own squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_codewords(points: np.ndarray, codebook: np.ndarray, k: int):
    distances = _partial_squared_distances(points, codebook)
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(distances, order, axis=1)


def _fit_codebook(points: np.ndarray, n_codewords: int) -> np.ndarray:
    codebook = points[:n_codewords].copy()
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.zeros_like(codebook)
        counts = np.zeros(len(codebook))
        for block in row_blocks(len(points), n_codewords):
            nearest = _partial_squared_distances(points[block], codebook).argmin(axis=1)
            np.add.at(sums, nearest, points[block])
            np.add.at(counts, nearest, 1)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook
