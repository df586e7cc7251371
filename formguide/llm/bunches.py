"""Detect dense clusters of near-duplicate vectors to skip pairwise comparisons within them.

By the triangle inequality for angles, all vectors within half the threshold angle of a centroid match each
other and form a dense cluster. Centroids are estimated from a bounded sample, which affects only performance:
any cluster the sample misses falls back to pairwise comparison, with the same result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from formguide.llm.subspaces import unit_vectors

NO_CLUSTER = -1

_SAMPLE_ROWS = 2_048
_SAMPLE_VALUES = 2**21
_MIN_CLUSTER_SAMPLES = 4

# Well above cosine rounding error, so a cluster never contains a pair that would fail the exact similarity check.
_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit centroids keyed by dimension, and the minimum cosine similarity between a member and its centroid."""

    centres: dict[int, np.ndarray]
    min_cosine: float

    def of(self, unit_matrix: np.ndarray) -> np.ndarray:
        """Return each unit vector's cluster index among the centroids of the same dimension, or ``NO_CLUSTER``."""
        centroids = self.centres.get(unit_matrix.shape[1], ())
        if not len(centroids):
            return np.full(len(unit_matrix), NO_CLUSTER, np.int32)
        cosines = unit_matrix @ centroids.T
        return np.where(
            cosines.max(axis=1) >= self.min_cosine, cosines.argmax(axis=1), NO_CLUSTER
        ).astype(np.int32)


def find_dense_clusters(
    vectors: DataFrame, min_cosine: float, max_dim: int
) -> DenseClusters:
    """Find centroids of dense clusters containing more than about 1 in 500 of the (``id``, ``vector``) rows.

    Vectors must have at most ``max_dim`` dimensions. This bounds the sample to 2,048 rows and about two million
    values, and the centroids to a quarter of that.
    """
    sample_size = min(_SAMPLE_ROWS, _SAMPLE_VALUES // max(max_dim, 1))
    sample = (
        vectors.orderBy(xxhash64("id"))
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    lengths = pc.list_value_length(sample)
    centroids = {
        dim: _find_dense_centroids(
            to_unit_matrix(sample.filter(pc.equal(lengths, dim))), min_cosine
        )
        for dim in lengths.unique().to_pylist()
    }
    return DenseClusters(centroids, math.sqrt((1 + min_cosine) / 2) + _MARGIN)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack non-zero vectors of the same dimension into a matrix with L2-normalized rows."""
    return unit_vectors(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _find_dense_centroids(unit_matrix: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily select disjoint neighbourhoods, densest first, and return their unit centroids."""
    adjacency = unit_matrix @ unit_matrix.T >= max(min_cosine, 0)
    unassigned = np.ones(len(unit_matrix), bool)
    cluster_sums = []
    for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        neighbours = adjacency[seed] & unassigned
        if unassigned[seed] and neighbours.sum() >= _MIN_CLUSTER_SAMPLES:
            cluster_sums.append(unit_matrix[neighbours].sum(axis=0))
            unassigned &= ~neighbours
    return unit_vectors(np.reshape(cluster_sums, (-1, unit_matrix.shape[1])))
