"""Cross-polytope hashing with fast Hadamard rotations and multiprobe (Andoni et al., 2015)."""

from dataclasses import dataclass
from math import acos, ceil, comb, log, pi

import numpy as np

from stockloom.llm.arrays import mix64

# Rotated coordinates per polytope, regardless of the vector dimension. A polytope has twice this many vertices.
AXES = 64
HADAMARD_ROUNDS = 3

BUCKETS_PER_VECTOR = 16
TRIAL_PAIRS = 2_000

# Allowed fraction of pairs at the cosine threshold whose sketch Hamming distance exceeds `max_sketch_distance`.
SKETCH_MISS_RATE = 1e-6


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multiprobe LSH with `tables` hash tables and `probes` probes per table.

    Each bucket corresponds to a tuple of vertices, one from each of `polytopes` cross-polytopes.
    """

    tables: int
    polytopes: int
    probes: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, n_vectors: int, cosine: float, recall: float, probes: int, seed: int
    ) -> "CrossPolytopeHash":
        """Choose enough polytopes to make random collisions rare, and enough tables to reach `recall` at `cosine`.

        Rotation makes the collision probability depend only on the angle, so it is estimated from random pairs.
        """
        polytopes = max(1, ceil(log(max(n_vectors, 1) * BUCKETS_PER_VECTOR, 2 * AXES)))
        single_table = cls(1, polytopes, probes, seed)
        base, ortho = np.random.default_rng(seed).normal(
            size=(2, TRIAL_PAIRS, 4 * AXES)
        )
        base = normalize_rows(base)
        ortho = normalize_rows(ortho - base * (base * ortho).sum(axis=1, keepdims=True))
        a, b = (
            single_table.buckets(side)[:, 0]
            for side in (base, cosine * base + (1 - cosine**2) ** 0.5 * ortho)
        )
        collision_prob = np.clip(
            (probes_home_bucket(a, b) | probes_home_bucket(b, a)).mean(),
            1 / TRIAL_PAIRS,
            recall,
        )
        return cls(
            ceil(log(1 - recall) / log(1 - collision_prob)), polytopes, probes, seed
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors of equal dimension to bucket ids per (vector, table, probe). Probe 0 is the home bucket."""
        n, dim = vectors.shape
        padded = _to_padded_columns(vectors)
        shape = self.tables, self.polytopes, HADAMARD_ROUNDS, len(padded), 1
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)

        table_buckets = []
        for table, rotations in enumerate(signs):
            codes = mix64(np.full((n, 1), dim << 32 | table, np.uint64))
            costs = np.zeros((n, 1), np.float32)
            for rotation in rotations:
                vertices, gaps = _nearest_vertices(
                    rotate(padded, rotation)[:AXES].T, self.probes
                )
                codes = mix64(codes[:, :, None] + vertices[:, None, :]).reshape(n, -1)
                costs = (costs[:, :, None] + gaps[:, None, :]).reshape(n, -1)
                best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                codes = np.take_along_axis(codes, best_probes, 1)
                costs = np.take_along_axis(costs, best_probes, 1)
            table_buckets.append(codes)
        return np.stack(table_buckets, axis=1).view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Sketch unit vectors of equal dimension as one sign bit per axis, using a rotation that no hash table uses."""
        padded = _to_padded_columns(vectors)
        signs = np.random.default_rng([self.seed, 1]).choice(
            np.float32([-1, 1]), (HADAMARD_ROUNDS, len(padded), 1)
        )
        return np.packbits(rotate(padded, signs)[:AXES].T > 0).view(np.uint64)


def max_sketch_distance(cosine: float) -> int:
    """Return the sketch Hamming distance cutoff for pairs at `cosine`. Each bit differs with probability angle / pi."""
    flip_prob = max(acos(cosine) / pi, 1 / AXES)
    pmf = [
        comb(AXES, bits) * flip_prob**bits * (1 - flip_prob) ** (AXES - bits)
        for bits in range(AXES + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - SKETCH_MISS_RATE))


def probes_home_bucket(
    query_probes: np.ndarray, indexed_probes: np.ndarray
) -> np.ndarray:
    """For each pair, return whether the query vector probes the indexed vector's home bucket in a single table."""
    return (query_probes == indexed_probes[:, :1]).any(axis=1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply the Walsh-Hadamard transform to each column, once per row of signs."""
    for flips in signs:
        columns = columns * (flips / len(columns) ** 0.5)
        for stage in range(len(columns).bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, columns.shape[1] << stage).swapaxes(
                0, 1
            )
            upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _to_padded_columns(vectors: np.ndarray) -> np.ndarray:
    """Transpose the vectors into columns and zero-pad their dimension to a power of two."""
    n, dim = vectors.shape
    padded = np.zeros((max(AXES, 1 << (dim - 1).bit_length()), n), np.float32)
    padded[:dim] = vectors.T
    return padded


def _nearest_vertices(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest vertices and their squared gaps to the nearest one. Ties go to the lowest axis."""
    magnitudes = np.abs(rotated, order="C")
    axes = np.empty((len(rotated), min(count, AXES)), np.int64)
    for nearest in axes.T:
        nearest[:] = magnitudes.argmax(axis=1)
        magnitudes[np.arange(len(magnitudes)), nearest] = -1
    coords = np.take_along_axis(rotated, axes, 1)
    return (2 * axes + (coords < 0)).astype(np.uint64), (
        np.abs(coords[:, :1]) - np.abs(coords)
    ) ** 2
