"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021).

Each set element generates an exponentially distributed value for each register. A register stores the minimum,
quantized to a power of `BASE`, which takes two bytes where MinHash needs four or eight. The register collision
probability of two sets is at least their Jaccard similarity, and the sketch of their union is the
element-wise maximum of their registers.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Registers of unrelated sets collide with a probability of about ln(BASE) / 4. A coarser base would fit in one byte,
# but with billions of documents, random collisions would then fill every bucket of an LSH band.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_sketches(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Build one row of registers for each set of 64-bit hashes. An empty set produces all zeros.

    Each element seeds an increasing sequence of exponentially spaced points, each assigned to a random register.
    Sampling stops once its points exceed all of the set's minima, so a large set costs one point per element.
    """
    minima = np.full((len(sets), n_registers), np.inf)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    last_points, drawn = np.zeros(len(elements)), 0
    while len(elements):
        count = 1 + drawn // 4
        bits = splitmix64(
            elements
            + _SPLITMIX_INCREMENT
            * np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64)[:, None]
        )
        gaps = -np.log(((bits >> np.uint64(16)).view(np.int64) + 0.5) / 2**48) / (
            RATE * n_registers
        )
        points = last_points + np.cumsum(gaps, axis=0)
        flat_indices = set_ids * n_registers + (
            (bits.view(np.int64) & 0xFFFF) * n_registers >> 16
        )
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        drawn = drawn + count
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class Comparison(NamedTuple):
    """Counts of greater, less and equal registers per sketch pair, and the left set's share of the combined size."""

    greater: np.ndarray
    less: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "Comparison":
        greater = (left > right).sum(axis=1)
        less = (left < right).sum(axis=1)
        return cls(
            greater,
            less,
            left.shape[1] - greater - less,
            left_sizes / (left_sizes + right_sizes),
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_exceeds(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            return np.maximum(
                -np.log1p(-(share - other_share * similarity) * (1 - 1 / BASE))
                / math.log(BASE),
                1e-300,
            )

        p_greater = prob_exceeds(self.share, 1 - self.share)
        p_less = prob_exceeds(1 - self.share, self.share)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-300)
        return (
            self.greater * np.log(p_greater)
            + self.less * np.log(p_less)
            + self.equal * np.log(p_equal)
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity by bisecting on the slope of the concave log-likelihood."""
        low = np.zeros(len(self.share))
        high = np.minimum(self.share / (1 - self.share), (1 - self.share) / self.share)
        for _ in range(16):
            middle = (low + high) / 2
            step = (high - low) / 1000
            is_increasing = self.log_likelihood(middle + step) > self.log_likelihood(
                middle
            )
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test for similarity >= `threshold`, with a false negative rate <= `miss_rate`."""
        mle = self.similarity()
        return (mle >= threshold) | (
            self.log_likelihood(threshold) - self.log_likelihood(mle)
            >= math.log(miss_rate)
        )


class Banding(NamedTuple):
    """LSH banding parameters. Sketches are a candidate pair if all `width` registers match in any of the `bands`."""

    bands: int
    width: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the widest band with collision probability >= 0.3 at `threshold`, and enough bands for `miss_rate`."""
        width = max(
            (width for width in range(1, 17) if threshold**width >= 0.3), default=1
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-min(threshold**width, 0.9))),
            width,
        )

    @property
    def registers(self) -> int:
        return self.bands * self.width
