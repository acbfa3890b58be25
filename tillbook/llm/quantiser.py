"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_LIST = -1

_SAMPLE_ROWS_PER_CENTROID = 16
_SUBSPACE_WIDTH = 4
_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 6
_CALIBRATION_TRIALS = 2048
# Minimum number of near-duplicates in the sample for a cluster to get its own dense list.
_MIN_DENSE_CLUSTER_SIZE = 8
# Margin for float32 rounding error, always applied conservatively so that no match is lost.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class InvertedMultiIndex:
    """Coarse quantiser using an inverted multi-index (Babenko and Lempitsky, 2012), for vectors of even dimension.

    Each inverted list pairs a front-half centroid with a back-half centroid. With k centroids per half this gives
    k² lists, so a small training sample is enough to keep the lists short even for a very large table.
    """

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, rng: np.random.Generator
    ) -> InvertedMultiIndex:
        n_centroids = max(
            1,
            min(
                math.ceil(math.sqrt(n_lists)), len(sample) // _SAMPLE_ROWS_PER_CENTROID
            ),
        )
        return cls(
            *(_fit_kmeans(half, n_centroids, rng) for half in np.hsplit(sample, 2))
        )

    def __len__(self) -> int:
        return len(self.front) * len(self.back)

    def centroids(self, list_ids: np.ndarray) -> np.ndarray:
        rows, columns = np.divmod(list_ids, len(self.back))
        return np.hstack([self.front[rows], self.back[columns]])

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's ``k`` nearest lists, closest first."""
        front_scores, back_scores = self._half_scores(vectors)
        # The list pairing the i-th nearest front centroid with the j-th nearest back centroid has rank i * j at best.
        ranks = np.arange(1, min(k, len(self.front)) + 1)
        front_ranks, back_ranks = (np.outer(ranks, ranks) <= k).nonzero()
        rows = np.argsort(-front_scores)[:, front_ranks]
        columns = np.argsort(-back_scores)[:, back_ranks]
        scores = np.take_along_axis(front_scores, rows, 1) + np.take_along_axis(
            back_scores, columns, 1
        )
        return np.take_along_axis(
            rows * len(self.back) + columns,
            np.argsort(-scores, kind="stable")[:, :k],
            1,
        )

    def probes_needed(self, vectors: np.ndarray, neighbours: np.ndarray) -> list[int]:
        """Return the number of probes each vector needs to reach the list containing its paired neighbour."""
        rows, columns = np.divmod(self.nearest(neighbours, 1)[:, 0], len(self.back))
        return [
            np.count_nonzero(
                np.add.outer(front_scores, back_scores)
                >= front_scores[row] + back_scores[column]
            )
            for front_scores, back_scores, row, column in zip(
                *self._half_scores(vectors), rows, columns
            )
        ]

    def _half_scores(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.hsplit(vectors, 2)
        return _score_centroids(front, self.front), _score_centroids(back, self.back)


@dataclass(frozen=True)
class Quantiser:
    """A trained IVF-PQ model: a coarse quantiser, one codebook per subspace, and the number of lists to probe.

    Lists with ids from ``n_ordinary`` upward are dense: each holds the vectors within half the threshold angle of a
    near-duplicate cluster centroid in ``crowds``. By the triangle inequality, any two vectors in such a list match.
    """

    threshold: float
    grid: InvertedMultiIndex
    crowds: np.ndarray
    n_probes: int
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> Quantiser:
        """Train on unit vectors, calibrating ``n_probes`` to reach ``recall`` on synthetic pairs at the threshold."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1] + sample.shape[1] % 2
        dense_centroids, deduplicated = _find_dense_clusters(
            _pad_or_truncate(sample, dim), threshold
        )
        coarse_index = InvertedMultiIndex.fit(deduplicated, n_lists, rng)
        residuals = deduplicated - coarse_index.centroids(
            coarse_index.nearest(deduplicated, 1)[:, 0]
        )
        codebooks = [
            _fit_kmeans(subvectors[: 32 * _CODEBOOK_SIZE], _CODEBOOK_SIZE, rng)
            for subvectors in _split_subspaces(residuals)
        ]
        queries = deduplicated[
            rng.integers(len(deduplicated), size=_CALIBRATION_TRIALS)
        ]
        probe_counts = coarse_index.probes_needed(
            queries, _generate_neighbours(queries, threshold, rng)
        )
        return cls(
            threshold,
            coarse_index,
            dense_centroids,
            int(np.quantile(probe_counts, recall, method="higher")),
            codebooks,
        )

    @property
    def n_ordinary(self) -> int:
        return len(self.grid)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad vectors to the index dimension. This never increases pairwise distances."""
        return _pad_or_truncate(unit_vectors, self.crowds.shape[1])

    def centroids(self, list_ids: np.ndarray) -> np.ndarray:
        centroids = self.grid.centroids(list_ids % self.n_ordinary)
        is_dense = list_ids >= self.n_ordinary
        centroids[is_dense] = self.crowds[list_ids[is_dense] - self.n_ordinary]
        return centroids

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list id and a row of list ids to probe, with ``NO_LIST`` in unused slots.

        A pair is only searched from the lower of its two list ids, so it is found at most once.
        """
        nearest = self.grid.nearest(vectors, self.n_probes)
        dense_ids = self.n_ordinary + np.arange(len(self.crowds))
        cosines = vectors @ self.crowds.T
        angle = np.arccos(self.threshold)
        dense_matches = np.where(
            cosines >= np.cos(angle / 2) + _TOLERANCE, dense_ids, NO_LIST
        )
        dense_probes = np.where(
            cosines >= np.cos(min(1.5 * angle, np.pi)) - _TOLERANCE, dense_ids, NO_LIST
        )
        list_ids = np.hstack([nearest[:, :1], dense_matches]).max(axis=1)
        probes = np.hstack([nearest, dense_probes])
        min_probe_ids = list_ids + (list_ids >= self.n_ordinary)
        return list_ids, np.where(probes >= min_probe_ids[:, None], probes, NO_LIST)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and each vector's L2 reconstruction error."""
        subspaces = list(
            zip(_split_subspaces(vectors - self.centroids(list_ids)), self.codebooks)
        )
        codes = [
            _score_centroids(subvectors, codebook).argmax(axis=1)
            for subvectors, codebook in subspaces
        ]
        squared_errors = sum(
            ((subvectors - codebook[code]) ** 2).sum(axis=1)
            for (subvectors, codebook), code in zip(subspaces, codes)
        )
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def shortlist(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of candidate (list member, query) matches, using distance lookup tables.

        The true distance is at least the asymmetric distance minus the reconstruction error, so no match is pruned.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = queries - self.centroids(np.array([list_id]))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            table = (
                (subvectors**2).sum(axis=1)
                + (codebook**2).sum(axis=1)[:, None]
                - 2 * codebook @ subvectors.T
            )
            distances += table[code]
        return (
            distances
            <= (np.sqrt(2 - 2 * self.threshold) + errors[:, None]) ** 2 + _TOLERANCE
        )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, avoiding overflow on large values. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))]
    ).astype(np.float32)


def _score_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each vector against each centroid. A higher score means a smaller Euclidean distance."""
    scores = vectors @ centroids.T
    scores -= (centroids**2).sum(axis=1) / 2
    return scores


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return [
        vectors[:, start : start + _SUBSPACE_WIDTH]
        for start in range(0, vectors.shape[1], _SUBSPACE_WIDTH)
    ]


def _fit_kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _score_centroids(points, centroids).argmax(axis=1)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids


def _find_dense_clusters(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of near-duplicate clusters and the sample with each cluster reduced to one vector."""
    centroids = []
    keep_mask = np.ones(len(sample), bool)
    for start in range(0, min(len(sample), _CALIBRATION_TRIALS), 128):
        for index, is_similar in enumerate(
            sample[start : start + 128] @ sample.T >= threshold, start
        ):
            if (
                keep_mask[index]
                and (is_similar & keep_mask).sum() >= _MIN_DENSE_CLUSTER_SIZE
            ):
                centroids.append(
                    l2_normalise(
                        sample[is_similar & keep_mask].mean(axis=0, keepdims=True)
                    )
                )
                keep_mask &= ~is_similar
                keep_mask[index] = True
    return np.vstack([sample[:0], *centroids]), sample[keep_mask]


def _generate_neighbours(
    vectors: np.ndarray, similarity: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour for each vector at the given cosine similarity, in a direction in which the data varies."""
    noise = (
        rng.permutation(vectors)
        - rng.permutation(vectors)
        + _TOLERANCE * rng.normal(size=vectors.shape)
    )
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return similarity * vectors + np.sqrt(1 - similarity**2) * orthogonal
