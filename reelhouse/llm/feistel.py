"""A keyed permutation of the integers 0 to n - 1 that needs no lookup table or sort.

A Feistel network permutes all integers of a given even bit length. Reapplying it until the result
is below n (cycle-walking) restricts the permutation to that range; see Black and Rogaway, "Ciphers
with Arbitrary Finite Domains" (2002). The network's domain is under 4n, so few iterations suffice.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from reelhouse.llm.batches import splitmix64_hash

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of `range(size)`, determined by `key`."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse of `forward`."""
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        indices = np.array(indices).astype(np.uint64)
        if (indices >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64_hash(right ^ round_key) & mask)
            # Swap the halves back so that the same network with reversed keys is the inverse.
            indices[pending] = (right << half_bits) | left
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)
