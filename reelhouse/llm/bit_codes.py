"""One-bit vector quantization with guaranteed bounds on inner products.

Based on Gao and Long, "RaBitQ" (2024), but with a deterministic error bound. Each vector is rotated
and quantized to its signs. Let c be the unit vector of those signs, and a the *alignment*: the
cosine similarity between c and the vector. The normalized vector is then a * c plus a residual of
norm sqrt(1 - a^2) orthogonal to c. By Cauchy-Schwarz, its cosine similarity with a unit vector q
lies within

    a * <q, c> +/- sqrt(1 - a^2) * sqrt(1 - <q, c>^2).

<q, c> is computed from popcounts against a few bit planes of q. The quantization error of q widens
the interval.
"""

from typing import NamedTuple

import numpy as np

_NUM_BIT_PLANES = 6
_MAX_QUANTIZATION_LEVEL = (1 << _NUM_BIT_PLANES) - 1
_ROTATION_ROUNDS = 3
# Well above the accumulated floating-point error of a cosine, even after taking a square root.
_TOLERANCE = 1e-6


class QuantizedQuery(NamedTuple):
    """A query vector with L2 norm `norm`. Its unit vector is within `error` of the sum of its sign
    `planes` weighted by `step`, 2 * `step`, 4 * `step` and so on."""

    planes: np.ndarray
    step: float
    error: float
    norm: float


class InnerProductBounds(NamedTuple):
    """Inner product estimates with guaranteed lower and upper bounds."""

    estimate: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


class Codes(NamedTuple):
    """Each vector's rotated sign bits (packed into a row of 64-bit words), norm and alignment."""

    bits: np.ndarray
    norm: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, seed: int) -> "Codes":
        """Encode the rows of `vectors` using the random rotation determined by `seed`."""
        unit_vectors, norms = _rotate_and_normalize(vectors, seed)
        alignment = np.abs(unit_vectors).sum(axis=1) / np.sqrt(unit_vectors.shape[1])
        return cls(
            _pack_bits(unit_vectors > 0),
            norms,
            np.where(norms > 0, alignment.clip(max=1), 1),
        )

    def take(self, rows: np.ndarray) -> "Codes":
        return Codes(*(array[rows] for array in self))

    def intervals(self, query: QuantizedQuery) -> InnerProductBounds:
        """Estimate and bound the inner product of each encoded vector with `query`."""
        num_bits = 64 * self.bits.shape[1]
        weighted_hamming = sum(
            np.bitwise_count(self.bits ^ plane).sum(axis=1, dtype=np.int64) << shift
            for shift, plane in enumerate(query.planes)
        )
        projection = (_MAX_QUANTIZATION_LEVEL * num_bits - 2 * weighted_hamming) * (
            query.step / np.sqrt(num_bits)
        )
        orthogonal_squared = 1 - np.clip(np.abs(projection) - query.error, 0, 1) ** 2
        residual = np.sqrt((1 - self.alignment**2) * orthogonal_squared)
        norm_products = self.norm * query.norm
        centre = norm_products * self.alignment * projection
        radius = norm_products * (residual + self.alignment * query.error + _TOLERANCE)
        return InnerProductBounds(
            norm_products * projection / self.alignment,
            centre - radius,
            centre + radius,
        )


def probes(vectors: np.ndarray, seed: int) -> list[QuantizedQuery]:
    """Quantize the rows of `vectors` as queries against codes built with the same `seed`."""
    unit_vectors, norms = _rotate_and_normalize(vectors, seed)
    steps = (
        np.where(norms > 0, np.abs(unit_vectors).max(axis=1), 1)[:, None]
        / _MAX_QUANTIZATION_LEVEL
    )
    levels = np.rint((unit_vectors / steps + _MAX_QUANTIZATION_LEVEL) / 2).astype(
        np.uint8
    )
    errors = np.linalg.norm(
        unit_vectors - steps * (2.0 * levels - _MAX_QUANTIZATION_LEVEL), axis=1
    )
    planes = np.stack(
        [_pack_bits(levels >> shift & 1) for shift in range(_NUM_BIT_PLANES)], axis=1
    )
    return [
        QuantizedQuery(*fields) for fields in zip(planes, steps[:, 0], errors, norms)
    ]


def apply_random_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Zero-pad each row to a power-of-two dimension and apply a random orthogonal transform.

    Alternating sign flips with Hadamard transforms avoids storing or broadcasting a matrix.
    """
    num_vectors, dimension = vectors.shape
    padded_dim = max(1 << (dimension - 1).bit_length(), 64)
    rotated = np.zeros((padded_dim, num_vectors))
    rotated[:dimension] = vectors.T
    rng = np.random.default_rng(seed % 2**64)
    for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, padded_dim, 1)):
        rotated *= signs / np.sqrt(padded_dim)
        for stage in range(padded_dim.bit_length() - 1):
            pairs = rotated.reshape(padded_dim >> (stage + 1), 2, num_vectors << stage)
            pairs[:, 0], pairs[:, 1] = (
                pairs[:, 0] + pairs[:, 1],
                pairs[:, 0] - pairs[:, 1],
            )
    return np.ascontiguousarray(rotated.T)


def _rotate_and_normalize(
    vectors: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    rotated = apply_random_rotation(vectors, seed)
    norms = np.linalg.norm(rotated, axis=1)
    return rotated / np.where(norms > 0, norms, 1)[:, None], norms


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
