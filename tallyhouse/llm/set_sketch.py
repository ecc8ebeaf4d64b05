"""SetSketch (Ertl, 2021): one-byte registers that support merging, LSH banding and similarity estimation."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_RATIO_64, mix64, parent_row_indices

# Search grid for the likelihood, as fractions of the maximum similarity that the two cardinalities allow.
GRID = np.linspace(0, 1, 51, dtype=np.float32)[:, None]


@dataclass(frozen=True)
class SetSketch:
    """Each register holds ``floor(1 - log_base(m))``, clipped to a byte, where ``m`` is the minimum over one
    exponential sample per element. The defaults support sets of up to a billion elements.
    """

    size: int = 256
    base: float = 1.125
    rate: float = 20.0

    def registers(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set from the concatenated 64-bit element hashes of all sets.

        Each element assigns an ascending sequence of exponentially spaced points to random registers, and stops once
        its points exceed all register minima of its set. This takes about one sample per element for any sketch size.
        """
        minima = np.full((len(set_sizes), self.size), np.inf)
        set_ids = parent_row_indices(set_sizes)
        last_points = np.zeros(len(hashes))
        num_drawn = 0
        while len(hashes):
            num_active_sets = 1 + np.count_nonzero(np.diff(set_ids))
            steps = max(1, 2 * self.size * num_active_sets // len(hashes))
            random_bits = mix64(
                hashes
                + np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_RATIO_64
            )
            points = np.log(((random_bits >> 16) + 0.5) / 2.0**48) / (
                -self.rate * self.size
            )
            points[0] += last_points
            np.cumsum(points, axis=0, out=points)
            register_ids = ((random_bits & 0xFFFF).view(np.int64) * self.size) >> 16
            np.minimum.at(
                minima.reshape(-1),
                (set_ids * self.size + register_ids).ravel(),
                points.ravel(),
            )
            active = points[-1] < minima.max(axis=1)[set_ids]
            hashes = hashes[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            num_drawn = num_drawn + steps
        return np.clip(np.floor(1 - np.log(minima) / np.log(self.base)), 0, 255).astype(
            np.uint8
        )

    @staticmethod
    def merge(registers: np.ndarray) -> np.ndarray:
        """Return the registers for the union of the sets."""
        return registers.max(axis=0)

    def band_width(self, similarity: float, max_miss_rate: float) -> int:
        """Return the largest LSH band width whose false negative rate at ``similarity`` is within ``max_miss_rate``."""
        widths = range(1, self.size + 1)
        return max(
            (
                w
                for w in widths
                if (1 - similarity**w) ** (self.size // w) <= max_miss_rate
            ),
            default=1,
        )

    def share_band(
        self, query: np.ndarray, candidates: np.ndarray, width: int
    ) -> np.ndarray:
        num_bands = self.size // width
        return (
            (candidates == query)[:, : num_bands * width]
            .reshape(-1, num_bands, width)
            .all(axis=2)
            .any(axis=1)
        )

    def similarity(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of the query to each candidate by maximum likelihood, from the
        cardinalities and the counts of greater, smaller and equal registers.
        """
        num_greater = (query > candidates).sum(axis=1, dtype=np.float32)
        num_less = (query < candidates).sum(axis=1, dtype=np.float32)
        query_frac = (query_size / (query_size + candidate_sizes)).astype(np.float32)
        candidate_frac = 1 - query_frac
        grid = (
            GRID
            * np.minimum(query_frac, candidate_frac)
            / np.maximum(query_frac, candidate_frac)
        )
        p_greater = self._chance_to_exceed(query_frac - candidate_frac * grid)
        p_less = self._chance_to_exceed(candidate_frac - query_frac * grid)
        log_likelihood = num_greater * np.log(p_greater) + num_less * np.log(p_less)
        log_likelihood += (self.size - num_greater - num_less) * np.log1p(
            -p_greater - p_less
        )
        return grid[log_likelihood.argmax(axis=0), np.arange(len(candidates))]

    def _chance_to_exceed(self, exclusive_frac: np.ndarray) -> np.ndarray:
        """Return the probability that a set's register is greater, given the fraction of the union unique to it."""
        return np.log1p(
            np.maximum(exclusive_frac, 1e-6) * (1 / self.base - 1)
        ) / -float(np.log(self.base))
