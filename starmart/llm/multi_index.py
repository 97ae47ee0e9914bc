"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and each pair of codewords defines a cell. Two small
codebooks thus produce a fine grid, and the distance to a cell is the sum of two precomputed distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_LLOYD_STEPS = 12
_ROWS_AT_ONCE = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """An index with two codebooks of equal size, one for each half of a vector."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> "MultiIndex":
        """Run k-means on each half of the sample vectors, which must be in random order."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(tuple(_k_means(half, num_codewords) for half in halves))

    def nearest_cells(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at a time, in order of increasing distance.

        This is the multi-sequence algorithm, vectorized over all inputs. With both codebooks sorted
        by distance, each grid row's first unvisited cell is a candidate, and the nearest is selected.
        """
        distances = list(
            map(_distances, np.array_split(vectors, 2, axis=1), self.codebooks)
        )
        row_codes, column_codes = codes = [
            dists.argsort(kind="stable") for dists in distances
        ]
        row_dists, column_dists = (
            np.take_along_axis(*pair, axis=1) for pair in zip(distances, codes)
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        num_codewords = row_dists.shape[1]
        vector_ids = np.arange(len(vectors))
        candidate_dists = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, int)
        for _ in range(num_codewords * num_codewords):
            row = candidate_dists.argmin(axis=1)
            column = next_column[vector_ids, row]
            yield row_codes[vector_ids, row] * num_codewords + column_codes[
                vector_ids, column
            ]
            next_column[vector_ids, row] += 1
            candidate_dists[vector_ids, row] = (
                row_dists[vector_ids, row] + column_dists[vector_ids, column + 1]
            )

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest cells, starting with its assigned cell."""
        return np.column_stack(list(islice(self.nearest_cells(vectors), num_probes)))

    def probes_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the minimum number of probes per vector that reaches ``recall`` on the given pairs.

        A pair is found when the vector with the lower assigned cell id probes the other's cell.
        """
        left_cells, right_cells = (
            next(self.nearest_cells(side)) for side in (left, right)
        )
        queries = np.where((left_cells <= right_cells)[:, None], left, right)
        found, num_probes = np.zeros(len(left), bool), 0
        for num_probes, cells in enumerate(self.nearest_cells(queries), start=1):
            found |= cells == np.maximum(left_cells, right_cells)
            if found.sum() >= recall * len(found):
                break
        return num_probes


def _distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each vector's constant squared norm."""
    return (codebook**2).sum(axis=1) - 2 * vectors @ codebook.T


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    batches = np.array_split(points, len(points) // _ROWS_AT_ONCE + 1)
    for _ in range(_LLOYD_STEPS):
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
