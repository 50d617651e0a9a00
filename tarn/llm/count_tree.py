"""An R-tree over the count vectors of sets, used to prune pairs that cannot meet a Jaccard similarity threshold.

As in Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search" (TKDE 2020), tokens are hashed into
buckets, and each set is represented by its per-bucket token counts. The sum of the element-wise minimum of two vectors
is an upper bound on their sets' overlap. Using a bounding box's upper corner gives a bound for every set in the box.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tarn.llm.arrays import parent_indices, concat_ranges

_FANOUT = 8


def count_vectors(
    tokens: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return a vector of per-bucket counts for each set of hashed tokens."""
    flat_indices = parent_indices(offsets) * num_buckets + (
        tokens % np.uint64(num_buckets)
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=(len(offsets) - 1) * num_buckets)
        .astype(np.int32)
        .reshape(-1, num_buckets)
    )


def reaches(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Return whether Jaccard similarity is at least ``threshold``, compared exactly. ``size_sum`` is ``|A| + |B|``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """A packed R-tree. Each node stores the upper corner of its bounding box and the size of its smallest set."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1)
        self._order = _tile_order(
            np.column_stack((sizes, points)), np.arange(len(points))
        )
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of candidate matches for ``point``, sorted by descending similarity upper bound."""
        nodes = np.zeros(1, np.int64)
        query_size = point.sum()
        for corners, min_sizes in self._levels:
            nodes = concat_ranges(
                nodes * _FANOUT, np.minimum(_FANOUT, len(min_sizes) - nodes * _FANOUT)
            )
            overlap_bounds = np.minimum(corners[nodes], point).sum(axis=1)
            size_sums = query_size + np.maximum(min_sizes[nodes], overlap_bounds)
            is_candidate = reaches(overlap_bounds, size_sums, threshold)
            nodes = nodes[is_candidate]
            scores = (overlap_bounds / size_sums)[is_candidate]
        return self._order[nodes[np.argsort(-scores, kind="stable")]]


def _tile_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so that each subtree is contiguous, recursively splitting along the axis with the widest range."""
    if len(indices) <= _FANOUT:
        return indices
    axis = np.ptp(coordinates[indices], axis=0).argmax()
    indices = indices[np.argsort(coordinates[indices, axis], kind="stable")]
    capacity = _FANOUT
    while capacity * _FANOUT < len(indices):
        capacity *= _FANOUT
    children = np.split(indices, range(capacity, len(indices), capacity))
    return np.concatenate([_tile_order(coordinates, child) for child in children])
