"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed
to the nearest signed axis. Each table combines several such hashes into a bucket id. Multiprobe
also checks the closest alternatives to this home bucket, which reduces the number of tables needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from clickspark.llm.arrays import HASH_MULTIPLIER, random_bits, mix64

# In fewer dimensions, sign flips and Hadamard transforms approximate a random rotation poorly.
_MIN_WIDTH = 64
_BUCKETS_PER_VECTOR = 16
_ROTATION_BATCH_SIZE = 1 << 17
_TRIAL_PAIRS, _TRIAL_TABLES = 400, 8


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform on axis 0, whose length must be a power of 2."""
    shape = values.shape
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        values = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=values[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=values[:, 1])
    return values.reshape(shape)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables that each use `n_hashes` hashes and probe `n_probes` buckets per vector."""

    n_tables: int
    n_hashes: int
    n_probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        dim: int,
        cosine: float,
        miss_rate: float,
        n_probes: int,
        seed: int,
    ) -> CrossPolytopeTables:
        """Size tables for sparse buckets and a false negative rate near `miss_rate` at `cosine`.

        The per-table collision probability has no closed form, so it is estimated from random
        pairs at that angle.
        """
        n_hashes = math.log(
            _BUCKETS_PER_VECTOR * max(1, n_vectors), 2 * _padded_width(dim)
        )
        trial = cls(_TRIAL_TABLES, math.ceil(n_hashes), n_probes, seed)
        samples = np.random.default_rng(seed).normal(
            size=(_TRIAL_PAIRS, max(2, dim), 2)
        )
        base, orthogonal = np.linalg.qr(samples).Q.transpose(2, 0, 1)
        left_buckets = trial.buckets(base)
        right_buckets = trial.buckets(
            cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        )
        hits = (
            (left_buckets == right_buckets[..., :1])
            | (right_buckets == left_buckets[..., :1])
        ).any(axis=2)
        hit_rate = (hits.sum() + 1) / (hits.size + 2)
        return replace(
            trial, n_tables=math.ceil(math.log(miss_rate) / math.log1p(-hit_rate))
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, by likelihood, home bucket first."""
        width = _padded_width(unit_vectors.shape[1])
        n_rotations = self.n_tables * self.n_hashes
        signs = np.where(random_bits(3 * width * n_rotations, self.seed) & 1, 1, -1)
        signs = signs.astype(np.float32).reshape(3, width, 1, n_rotations)
        batch_size = max(1, _ROTATION_BATCH_SIZE // (width * n_rotations))
        bucket_batches = []
        for start in range(0, len(unit_vectors), batch_size):
            padded = np.pad(
                unit_vectors[start : start + batch_size],
                ((0, 0), (0, width - unit_vectors.shape[1])),
            )
            rotated = padded.T.astype(np.float32, order="C")[:, :, None]
            for flips in signs:
                rotated = hadamard(rotated * flips)
            rotated = rotated.reshape(width, -1, self.n_hashes).T
            bucket_batches.append(
                self._likeliest_buckets(np.ascontiguousarray(rotated))
            )
        buckets = np.concatenate(bucket_batches).reshape(
            len(unit_vectors), self.n_tables, self.n_probes
        )
        # Salt the ids so that buckets are never shared across tables or vector dimensions.
        salts = (
            np.arange(self.n_tables, dtype=np.uint64)[:, None] << 32
            | unit_vectors.shape[1]
        )
        return (buckets + mix64(salts)).view(np.int64)

    def _likeliest_buckets(self, rotations: np.ndarray) -> np.ndarray:
        """Select the lowest-cost buckets by beam search.

        An axis's cost is its squared gap to the largest magnitude. A bucket's cost is the sum
        over its axes.
        """
        n_rows = rotations.shape[1]
        buckets = np.zeros((n_rows, 1), np.uint64)
        costs = np.zeros((n_rows, 1), np.float32)
        for rotated in rotations:
            axes = np.argsort(-np.abs(rotated))[:, : self.n_probes]
            values = np.take_along_axis(rotated, axes, 1)
            vertices = (2 * axes + (values < 0) + 1).astype(np.uint64) * HASH_MULTIPLIER
            axis_costs = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            buckets = (buckets[:, :, None] + vertices[:, None, :]).reshape(n_rows, -1)
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(n_rows, -1)
            best_indices = np.argsort(costs, kind="stable")[:, : self.n_probes]
            buckets = mix64(np.take_along_axis(buckets, best_indices, 1))
            costs = np.take_along_axis(costs, best_indices, 1)
        return buckets


def _padded_width(dim: int) -> int:
    return max(_MIN_WIDTH, 1 << (dim - 1).bit_length())
