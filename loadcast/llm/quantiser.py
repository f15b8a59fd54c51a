"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from typing import NamedTuple

import numpy as np

CODEBOOK_SIZE = 256


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with one row per point and one column per centre."""
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(centres).sum(
        axis=1
    )
    return np.maximum(squared_norm_sums - 2 * points @ centres.T, 0)


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    chunks = (points[start : start + 256] for start in range(0, len(points), 256))
    return np.concatenate(
        [(chunk @ centres.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, num_iterations: int = 8
) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first ``num_clusters`` points. The points must be shuffled."""
    centres = points[:num_clusters].copy()
    for _ in range(num_iterations):
        assignments = _find_nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        cluster_sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        np.add.at(sums, assignments, points)
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        )
    return centres


def _order_centres_by_locality(centres: np.ndarray) -> np.ndarray:
    """Order the centres by recursively bisecting them along a direction of high variance."""
    if len(centres) <= 2:
        return centres
    offsets = centres - centres.mean(axis=0)
    farthest = offsets[np.square(offsets).sum(axis=1).argmax()]
    order = np.argsort(offsets @ (offsets.T @ (offsets @ farthest)))
    return np.vstack(
        [_order_centres_by_locality(centres[half]) for half in np.array_split(order, 2)]
    )


class Quantiser(NamedTuple):
    """Inverted list centres ordered by locality, and up to ``CODEBOOK_SIZE`` residual centres per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, num_subspaces: int) -> "Quantiser":
        """Fit the coarse and product quantisers to a shuffled sample. ``num_subspaces`` must divide its dimension."""
        centres = _order_centres_by_locality(_k_means(sample, num_lists))
        residuals = (sample - centres[_find_nearest_centres(sample, centres)])[
            : 32 * CODEBOOK_SIZE
        ]
        return cls(
            centres,
            np.stack(
                [
                    _k_means(part, CODEBOOK_SIZE)
                    for part in np.hsplit(residuals, num_subspaces)
                ]
            ),
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ code (one byte per subspace) and reconstruction error."""
        list_ids = _find_nearest_centres(points, self.centres)
        residuals = points - self.centres[list_ids]
        codes = [
            _find_nearest_centres(*pair)
            for pair in zip(np.hsplit(residuals, len(self.codebooks)), self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return (
            list_ids,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def probes(
        self,
        points: np.ndarray,
        list_ids: np.ndarray,
        radius: float,
        max_probes: int | None,
    ) -> np.ndarray:
        """Return a mask of the lists to probe per point: its own and any whose boundary is within ``radius / 2``.

        If two points in different lists are within ``radius``, one is within ``radius / 2`` of the boundary between
        them, so these probes find every pair from at least one side. ``max_probes`` keeps only the nearest lists.
        """
        rows = np.arange(len(points))
        distances = squared_distances(points, self.centres)
        centre_distances = np.sqrt(
            squared_distances(self.centres[list_ids], self.centres)
        )
        margins = (distances - distances[rows, list_ids][:, None]) / np.maximum(
            2 * centre_distances, 1e-9
        )
        margins[rows, list_ids] = -np.inf
        if max_probes is not None:
            np.put_along_axis(
                margins, np.argsort(margins, axis=1)[:, max_probes:], np.inf, axis=1
            )
        return margins <= radius / 2

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from exact queries to a list's encoded vectors, by one table lookup per subspace."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = np.hsplit(queries - self.centres[list_id], len(self.codebooks))
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += squared_distances(codebook, subvector).astype(np.float32)[code]
        return distances.T
