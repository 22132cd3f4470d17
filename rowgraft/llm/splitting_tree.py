"""Randomly assign exact per-source block quotas to equal-sized shards, as a global shuffle would.

The root of a binary tree holds every source's quota. Each node assigns a multivariate
hypergeometric sample of its blocks to the left half of its shards, and the rest to the right. Each
leaf therefore receives a disjoint range of draw indices per source, and a permutation maps draws to
blocks. Nodes are seeded independently, so any task can compute any subtree and the full tree is
never materialized.
"""

from dataclasses import dataclass
from math import gcd
from typing import Self

import numpy as np


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, without numpy's limit on population size.

    Bernoulli sampling gives an unbiased sample of approximately the requested size. The small
    surplus or shortfall is then corrected by sampling individual items without replacement.
    """
    sample_counts = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    excess = int(sample_counts.sum()) - sample_size
    pool = sample_counts if excess > 0 else counts - sample_counts
    item_indices = rng.choice(int(pool.sum()), abs(excess), replace=False)
    categories = np.searchsorted(np.cumsum(pool), item_indices, side="right")
    return sample_counts - np.sign(excess) * np.bincount(
        categories, minlength=len(counts)
    )


@dataclass(frozen=True)
class SplittingTree:
    """Assigns blocks to shards. A source's block ``b`` is draw ``(step * b + shift) % quota``."""

    quotas: np.ndarray
    steps: np.ndarray
    shifts: np.ndarray
    shards: int
    seed: int

    @classmethod
    def of(cls, quotas: list[int], shards: int, seed: int) -> Self:
        """Build a tree from the number of blocks in each source."""
        rng, steps = np.random.default_rng(seed), []
        for quota in quotas:
            # Bound the step so that step * block fits in 64 bits.
            step = int(rng.integers(1, max(min(quota, 2**62 // max(quota, 1)), 2)))
            while gcd(step, quota) > 1:
                step += 1
            steps.append(step)
        quota_array = np.array(quotas, np.int64)
        shifts = rng.integers(0, np.maximum(quota_array, 1))
        return cls(quota_array, np.array(steps, np.int64), shifts, shards, seed)

    def shards_of(self, sources: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return each block's shard id, evaluating only the branches that lead to these blocks."""
        draws = (self.steps[sources] * blocks + self.shifts[sources]) % self.quotas[
            sources
        ]
        total_blocks = int(self.quotas.sum())
        shard_ids = np.zeros(len(blocks), np.int64)
        stack = [(0, self.shards, self.quotas, np.arange(len(blocks)))]
        while stack:
            low, high, quotas, indices = stack.pop()
            if high - low == 1 or not len(indices):
                shard_ids[indices] = low
                continue
            middle = (low + high) // 2
            left_capacity = (
                middle * total_blocks // self.shards - low * total_blocks // self.shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_quotas = sample_hypergeometric(quotas, left_capacity, rng)
            is_left = draws[indices] < left_quotas[sources[indices]]
            right_indices = indices[~is_left]
            draws[right_indices] -= left_quotas[sources[right_indices]]
            stack.append((low, middle, left_quotas, indices[is_left]))
            stack.append((middle, high, quotas - left_quotas, right_indices))
        return shard_ids
