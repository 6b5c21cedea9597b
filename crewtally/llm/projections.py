"""Random-projection LSH keys that sort similar vectors together, and sketches that prune pairs.

A key concatenates the sign bits of a unit vector against random hyperplanes. Real embeddings share
a mean direction, so hyperplanes through the origin would give most of them the same signs. The
hyperplanes therefore pass through a *centre* near the mean. Measured from the centre, the angle
between two vectors at the threshold grows as they get closer to it, so each vector's number of
passes depends on its distance from the centre. The choice of centre and prefix length thus affects
only the cost, not the false negative rate.
"""

import math
from dataclasses import dataclass

import numpy as np

from crewtally.llm.support.arrays import sizes_to_offsets

KEY_BITS = 48
#: Passes per cycle. For fractional prefix lengths, the later passes in a cycle use one extra bit.
CYCLE = 4
SKETCH_BYTES = 64
# Sketches quantise standard normal projections to steps of 1/32 and get this share of miss_rate.
_SKETCH_STEPS, _SKETCH_SHARE = 32, 0.01
# Minimum distance from the centre to any unit vector, as a multiple of the threshold distance.
_CLEARANCE = 1.5


@dataclass(frozen=True)
class Projections:
    min_cosine: float
    window: int
    miss_rate: float

    @property
    def distance(self) -> float:
        """Euclidean distance between two unit vectors at the cosine threshold."""
        return math.sqrt(2 - 2 * self.min_cosine)

    def fit(self, sample: np.ndarray, n_vectors: int) -> tuple[np.ndarray, float]:
        """Estimate the centre and prefix length for ``n_vectors`` unit vectors from a sample.

        The minimum prefix length gives buckets of a quarter window for uniformly distributed
        vectors. Bits are added while the comparisons saved outweigh the cost of the extra passes.
        """
        mean = sample.mean(axis=0)
        max_norm = max(1 - _CLEARANCE * self.distance, 0)
        mean_norm = np.linalg.norm(mean)
        centre = mean if mean_norm <= max_norm else mean * (max_norm / mean_norm)
        radii = np.linalg.norm(sample - centre, axis=1)
        directions = (sample - centre) / radii[:, None]
        cosines = (directions @ directions.T)[np.triu_indices(len(sample), 1)].clip(
            -1, 1
        )
        collision_probs, pair_counts = np.unique(
            (1 - np.arccos(cosines) / np.pi).round(3), return_counts=True
        )

        def estimate_comparisons(prefix_bits: float) -> float:
            expected_collisions = (
                n_vectors
                * (pair_counts @ collision_probs**prefix_bits)
                / max(len(cosines), 1)
            )
            return self._passes(radii, prefix_bits).mean() * (
                self.window + expected_collisions
            )

        min_bits_per_cycle = min(
            math.ceil(CYCLE * math.log2(4 * n_vectors / self.window)), CYCLE * KEY_BITS
        )
        return centre, min(
            np.arange(min_bits_per_cycle, CYCLE * KEY_BITS + 1) / CYCLE,
            key=estimate_comparisons,
        )

    def keys(
        self, centred_vectors: np.ndarray, prefix_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-vector offsets and the flattened LSH keys for centred unit vectors."""
        n_passes = self._passes(
            np.linalg.norm(centred_vectors, axis=1), prefix_bits
        ).astype(np.int64)
        offsets = sizes_to_offsets(n_passes)
        dimensions = centred_vectors.shape[1]
        keys = np.empty(offsets[-1], np.int64)
        for pass_index in range(n_passes.max()):
            rows = np.flatnonzero(n_passes > pass_index)
            signs = (
                centred_vectors[rows]
                @ _random_hyperplanes(dimensions, KEY_BITS, seed=pass_index + 1)
                > 0
            )
            keys[offsets[rows] + pass_index] = signs @ (1 << np.arange(KEY_BITS))
        return offsets, keys

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors to compact int8 sketches that approximately preserve distances."""
        projected = (
            _SKETCH_STEPS
            * vectors
            @ _random_hyperplanes(vectors.shape[1], SKETCH_BYTES, seed=0)
        )
        return projected.round().clip(-127, 127).astype(np.int8)

    def may_be_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the (left, right) sketch pairs whose vectors may meet the threshold.

        The cutoff is the chi-squared tail bound of Laurent and Massart (2000), plus rounding error.
        """
        tail_exponent = -math.log(_SKETCH_SHARE * self.miss_rate)
        max_distortion = math.sqrt(
            SKETCH_BYTES
            + 2 * math.sqrt(SKETCH_BYTES * tail_exponent)
            + 2 * tail_exponent
        )
        max_distance = _SKETCH_STEPS * self.distance * max_distortion + math.sqrt(
            SKETCH_BYTES
        )
        a = left.astype(np.float32)
        b = right.astype(np.float32)
        return (a * a).sum(axis=1)[:, None] + (b * b).sum(
            axis=1
        ) - 2 * a @ b.T <= max_distance**2

    def _passes(self, radii: np.ndarray, prefix_bits: np.ndarray | float) -> np.ndarray:
        """Return the passes needed to meet the miss rate at each distance from the centre."""
        sines = self.distance / radii
        # The threshold distance can only reach the radius when the centre is the origin.
        angles = np.where(
            sines < 1, np.arcsin(sines.clip(0, 1)), math.acos(self.min_cosine)
        )
        prefix_lengths = np.floor(prefix_bits + np.arange(CYCLE)[:, None] / CYCLE)
        with np.errstate(divide="ignore"):
            log_miss_prob = np.log1p(-((1 - angles / np.pi) ** prefix_lengths)).mean(
                axis=0
            )
        return np.maximum(
            np.ceil(math.log((1 - _SKETCH_SHARE) * self.miss_rate) / log_miss_prob), 1
        )


def _random_hyperplanes(dimensions: int, n_planes: int, seed: int) -> np.ndarray:
    return np.random.default_rng([dimensions, seed]).standard_normal(
        (dimensions, n_planes)
    )
