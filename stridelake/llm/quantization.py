"""An inverted-file index with product-quantized residuals (Jégou et al., 2011) for unit vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

CODEWORDS = 256
_SUBSPACE_DIMENSIONS, _MAX_SUBSPACES = 4, 64
_ROWS_PER_CODEWORD = 24

# Allows for float32 rounding error in list assignment and encoding.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer for finding the vectors within ``radius`` of a query.

    Each vector is assigned to its nearest centroid's inverted list, with its residual encoded as one byte
    per subspace. A query probes every list whose boundary is within ``margin`` of it.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    radius: float
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float, seed: int = 0
    ) -> Quantizer:
        """Fit on unit vectors, calibrating the probe margin to reach ``recall`` for pairs at the ``cosine`` threshold.

        Closer pairs have higher recall. A ``recall`` of 1 probes every list that could contain a neighbour.
        """
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists, rng)
        subsample = sample[: CODEWORDS * _ROWS_PER_CODEWORD]
        num_subspaces = min(
            math.ceil(sample.shape[1] / _SUBSPACE_DIMENSIONS), _MAX_SUBSPACES
        )
        residuals = _split_subspaces(
            subsample - centroids[_nearest_centroids(subsample, centroids)],
            num_subspaces,
        )
        radius = math.sqrt(2 - 2 * cosine)
        exhaustive = cls(
            centroids,
            np.stack(
                [_k_means(subvectors, CODEWORDS, rng) for subvectors in residuals]
            ),
            radius,
            radius,
        )
        if recall >= 1:
            return exhaustive
        neighbours = _synthesize_neighbors(subsample, cosine, rng)
        required_margins = exhaustive._border_distances(subsample)[1][
            np.arange(len(subsample)), _nearest_centroids(neighbours, centroids)
        ]
        return replace(
            exhaustive,
            margin=float(np.quantile(required_margins, recall, method="higher")),
        )

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id, probe mask, PQ code and minimum score against a true neighbour.

        The minimum score accounts for the vector's quantization error, so encoding adds no false negatives.
        """
        vectors = vectors.astype(np.float32)
        list_ids, distances = self._border_distances(vectors)
        residuals = _split_subspaces(
            vectors - self.centroids[list_ids], len(self.codebooks)
        )
        codes = np.stack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ],
            axis=1,
        )
        decoded = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(vectors), -1
        )
        reconstructed = self.centroids[list_ids] + decoded[:, : vectors.shape[1]]
        max_distances = self.radius + np.linalg.norm(vectors - reconstructed, axis=1)
        min_scores = (
            1 + (reconstructed**2).sum(axis=1) - max_distances**2
        ) / 2 - _TOLERANCE
        return (
            list_ids,
            distances <= self.margin + _TOLERANCE,
            codes.astype(np.uint8),
            min_scores,
        )

    def tables(self, queries: np.ndarray) -> np.ndarray:
        """Build inner-product lookup tables for unquantized queries, indexed by subspace, query and codeword."""
        return _split_subspaces(
            queries.astype(np.float32), len(self.codebooks)
        ) @ self.codebooks.transpose(0, 2, 1)

    def scores(
        self,
        queries: np.ndarray,
        tables: np.ndarray,
        query_indices: np.ndarray,
        list_id: int,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Compute inner products between the selected queries and one list's quantized vectors by table lookup."""
        scores = np.repeat(
            (queries[query_indices] @ self.centroids[list_id]).astype(np.float32)[
                :, None
            ],
            len(codes),
            axis=1,
        )
        row_offsets = query_indices[:, None] * tables.shape[2]
        for table, code in zip(tables, codes.T):
            scores += table.take(row_offsets + code)
        return scores

    def _border_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's list id and its distance to the boundary with every other list.

        A boundary is the hyperplane halfway between the two lists' centroids.
        """
        distances = _squared_distances(vectors, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids).clip(1e-6)
        )
        return list_ids, (distances - distances.min(axis=1, keepdims=True)) / (
            2 * centroid_distances
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in float64, even if their squares would overflow or underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _synthesize_neighbors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour for each vector at exactly the given cosine similarity.

    Each vector is rotated towards a randomly chosen one, so the directions follow the data distribution.
    """
    targets = vectors[rng.permutation(len(vectors))] + rng.normal(
        0, 1e-3, vectors.shape
    )
    orthogonal = targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    return (cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal).astype(np.float32)


def _split_subspaces(vectors: np.ndarray, num_subspaces: int) -> np.ndarray:
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % num_subspaces)))
    return np.ascontiguousarray(
        padded.reshape(len(vectors), num_subspaces, -1).transpose(1, 0, 2)
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1, keepdims=True)
        + (centroids**2).sum(axis=1)
        - 2 * vectors @ centroids.T
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(vectors, math.ceil(len(vectors) / 1024))
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _k_means(
    points: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
    num_iterations: int = 8,
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(num_iterations):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
