"""Cross-polytope LSH with pseudo-random rotations and multiprobe (Andoni et al. 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. A table's bucket id
concatenates several such hashes, the last of which may use fewer axes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along axis 0 (a power of two in length)."""
    width, shape = len(columns), columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> (level + 1), 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(shape) / np.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """`n_tables` hash tables of `2**bits` buckets for vectors of up to `dimension` components."""

    dimension: int
    n_tables: int
    bits: int
    seed: int = 0

    @property
    def width(self) -> int:
        return 1 << (self.dimension - 1).bit_length()

    @property
    def axes(self) -> list[int]:
        """The number of axes used by each hash function in a table."""
        n_full_hashes, remaining_bits = divmod(self.bits, self.width.bit_length())
        return [self.width] * n_full_hashes + [2**remaining_bits // 2] * (
            remaining_bits > 0
        )

    @cached_property
    def signs(self) -> np.ndarray:
        shape = self.n_tables, len(self.axes), ROUNDS, self.width, 1
        return np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the bucket each vector hashes to in the given table."""
        buckets = np.zeros(len(vectors), np.int64)
        for projections in self._along_signed_axes(vectors, table_idx):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table_idx: int, n_probes: int) -> np.ndarray:
        """Return the `n_probes` lowest-cost buckets for each vector, starting with its own bucket.

        The cost of a signed axis is the squared difference between the vector's projection onto it
        and the vector's largest projection.
        """
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for projections in self._along_signed_axes(vectors, table_idx):
            axes = np.argsort(-projections, axis=1, kind="stable")
            projections = np.take_along_axis(projections, axes, 1)
            # Prune candidates: the i-th bucket with the j-th axis ranks behind i * j - 1 cheaper pairs.
            ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(projections.shape[1]) + 1
            )
            i, j = np.nonzero(ranks <= n_probes)
            costs = costs[:, i] + (projections[:, :1] - projections[:, j]) ** 2
            best = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            buckets = np.take_along_axis(
                buckets[:, i] * projections.shape[1] + axes[:, j], best, 1
            )
            costs = np.take_along_axis(costs, best, 1)
        return buckets

    def _along_signed_axes(
        self, vectors: np.ndarray, table_idx: int
    ) -> list[np.ndarray]:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).T[
            : self.width
        ]
        unit_vectors = np.pad(
            unit_vectors, ((0, self.width - len(unit_vectors)), (0, 0))
        )
        projections = []
        for round_signs, n_axes in zip(self.signs[table_idx], self.axes):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard_transform(signs * rotated)
            projections.append(np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T)
        return projections
