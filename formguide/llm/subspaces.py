"""Geometry helpers for the subspace pigeonhole join.

Unit vectors with cosine similarity >= ``c`` have a squared distance of at most ``2 - 2c``. A rotation preserves
that distance and spreads it over all axes. If the axes are then split into blocks, at least one block contributes
no more than its proportional share of the distance.

Rotated coordinates are quantized to small integers so that matrix products are exact. All tasks
therefore agree on the first block in which a pair is close, and only that block emits the pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from statistics import NormalDist

import numpy as np

from formguide.llm.workers import expand_runs

_CODE_SCALE = 2**10
_EXACT_SCALE = 2**24
_STRIP_ROWS = 64


@dataclass(frozen=True)
class Subspaces:
    """Blocks of ``block_size`` rotated axes, each with a grid of ``2 ** grid_bits`` cells."""

    dimensions: int
    min_cosine: float
    block_size: int
    grid_bits: int

    @cached_property
    def blocks(self) -> list[slice]:
        starts = range(0, self.dimensions, self.block_size)
        return [
            slice(start, min(start + self.block_size, self.dimensions))
            for start in starts
        ]

    def budget(self, block: slice) -> int:
        """Return the block's share of the squared distance threshold, allowing for rounding error on every axis."""
        radius = _CODE_SCALE * math.sqrt(2 - 2 * self.min_cosine) + 1.01 * math.sqrt(
            self.dimensions
        )
        return math.floor(radius**2 * (block.stop - block.start) / self.dimensions)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors and quantize them to integer values."""
        rotated = np.rint(vectors * _EXACT_SCALE) @ _rotation(self.dimensions)
        return np.rint(rotated * (_CODE_SCALE / _EXACT_SCALE**2)).astype(np.float32)

    def are_close(
        self, left: np.ndarray, right: np.ndarray, block: slice
    ) -> np.ndarray:
        """Return a pairwise mask of the left and right codes whose squared distance is within the block's budget."""
        left, right = left[:, block], right[:, block]
        products = left @ right.T
        products -= np.einsum("ij,ij->i", right, right) / 2
        return (
            products
            >= (np.einsum("ij,ij->i", left, left)[:, None] - self.budget(block)) / 2
        )

    def sweep(
        self, codes: np.ndarray, is_probe: np.ndarray, block: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe row indices, each with the rows within the block's budget of any of its probes.

        Rows are sorted along the grid's coarsest axis, so each batch scans only the range that the budget allows.
        """
        order = np.argsort(codes[:, block.stop - 1], kind="stable")
        budget = self.budget(block)
        points = codes[order, block]
        half_sq = np.einsum("ij,ij->i", points, points) / 2
        ones = np.ones(len(points), np.float32)

        # The dot product of a left row and a right row equals (budget - squared distance) / 2.
        left = np.column_stack([points, budget / 2 - half_sq, ones])
        right = np.column_stack([points, ones, -half_sq])
        coords = points[:, -1].astype(np.int64)
        radius = math.isqrt(budget)
        probes = np.flatnonzero(is_probe[order])
        for start in range(0, len(probes), _STRIP_ROWS):
            batch = probes[start : start + _STRIP_ROWS]
            low, high = coords.searchsorted(
                [coords[batch[0]] - radius, coords[batch[-1]] + radius + 1]
            )
            yield order[batch], order[low:high][
                (left[batch] @ right[low:high].T).max(axis=0) >= 0
            ]

    def cells(
        self, codes: np.ndarray, block: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, cell, is_home) arrays for each row's home cell and all higher-numbered cells within the budget.

        This guarantees that two close vectors are co-located in the higher-numbered of their home cells.
        """
        points = codes[:, block].astype(np.float64)
        budget = self.budget(block)
        width = points.shape[1]
        row = np.arange(len(points))
        cell = np.zeros_like(row)
        home_cell = np.zeros_like(row)
        sq_dist = np.zeros(len(row))
        for axis in range(min(width, self.grid_bits)):
            num_bins = 1 << len(range(axis, self.grid_bits, width))
            distribution = NormalDist(0, _CODE_SCALE / math.sqrt(self.dimensions))
            splits = np.rint(
                [distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)]
            )
            bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
            home_cell = home_cell * num_bins + np.searchsorted(
                splits, points[:, axis], "right"
            )

            coords = points[row, axis]
            radius = np.sqrt(budget - sq_dist)
            first_bin = np.searchsorted(splits, coords - radius, "right")
            src, bin_offset = expand_runs(
                np.searchsorted(splits, coords + radius, "right") - first_bin + 1
            )
            bin_index = first_bin[src] + bin_offset
            coords = coords[src]
            gap = coords - np.clip(
                coords, bin_edges[bin_index], bin_edges[bin_index + 1]
            )
            row = row[src]
            cell = cell[src] * num_bins + bin_index
            sq_dist = np.minimum(sq_dist[src] + gap**2, budget)
        mask = cell >= home_cell[row]
        return row[mask], cell[mask], (cell == home_cell[row])[mask]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


@lru_cache(maxsize=4)
def _rotation(dimensions: int) -> np.ndarray:
    """Build a fixed-point orthogonal matrix: random sign flips, then a discrete cosine transform with permuted axes."""
    rng = np.random.RandomState(0)
    midpoints = np.arange(dimensions) + 0.5
    dct = np.cos(
        np.outer(midpoints, rng.permutation(midpoints)) * np.pi / dimensions
    ) * math.sqrt(2 / dimensions)
    return np.rint(rng.choice([-1, 1], (dimensions, 1)) * dct * _EXACT_SCALE)
