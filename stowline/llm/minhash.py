"""MinHash signatures with LSH banding, so that similar sets are likely to share a band key."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from stowline.llm.arrays import mix_hash, combine_hashes, sizes_to_offsets


class Banding(NamedTuple):
    """LSH parameters: ``bands`` keys per set, each combining ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 96) -> Banding:
        """Return the most selective banding that reaches ``recall`` for pairs at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            collision_prob = similarity**rows
            bands = (
                1
                if collision_prob == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a row of band keys for each set of 64-bit hashes. Sets must be non-empty."""
        seeds = mix_hash(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        high_bits = (hashes >> 32).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1]
        keys = np.tile(seeds[: self.bands], (len(sizes), 1))
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                min_hashes = np.minimum.reduceat(high_bits * multiplier, starts)
                keys[:, band] = combine_hashes(keys[:, band], min_hashes)
        return keys
