"""Sample how many items each sender sends to each receiver in a uniform random shuffle.

See Gustedt, "Efficient Sampling of Random Permutations" (2008).
"""

from typing import NamedTuple

import numpy as np


def sample_multivariate(
    rng: np.random.Generator, colors: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw `num_draws` items without replacement and return the count for each color.

    Each round selects every item with equal probability. If too many are selected, they become the
    new pool; otherwise all are accepted. No round favours any item, so the result is exactly
    multivariate hypergeometric, even beyond the billion-item limit of NumPy's own sampler.
    """
    drawn, pool = np.zeros_like(colors), colors
    while num_draws:
        selected = rng.binomial(pool, num_draws / pool.sum())
        if selected.sum() > num_draws:
            pool = selected
        else:
            drawn = drawn + selected
            pool = pool - selected
            num_draws = num_draws - selected.sum()
    return drawn


class CommunicationMatrix(NamedTuple):
    """A random matrix with row sums `sent` and column sums `received`, determined by `seed`.

    The full matrix is never materialized. The senders are bisected recursively, and each split has
    its own seeded generator, so tasks that compute different rows agree on all shared splits.
    """

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, sender: int) -> np.ndarray:
        """Return the number of items that `sender` sends to each receiver."""
        low = 0
        high = len(self.sent)
        counts = self.received
        while high - low > 1:
            middle = (low + high) // 2
            first_half = sample_multivariate(
                self._rng(low, high), counts, self.sent[low:middle].sum()
            )
            if sender < middle:
                high, counts = middle, first_half
            else:
                low, counts = middle, counts - first_half
        return counts

    def destinations(self, sender: int) -> np.ndarray:
        """Assign the sender's items to receivers uniformly at random, matching its `row` counts."""
        receivers = np.repeat(
            np.arange(len(self.received), dtype=np.int32), self.row(sender)
        )
        return self._rng(sender, sender + 1).permutation(receivers)

    def _rng(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([low, high, self.seed % 2**64])
