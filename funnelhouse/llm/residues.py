"""Exact integer matrix multiplication at float32 speed, using a residue number system.

Both matrices are reduced modulo a few small primes. The residues are small enough that their
float32 matrix product has no rounding error. Each signed entry is then reconstructed digit by digit
with the Chinese remainder theorem, as in Garner, "The Residue Number System" (1959).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The largest primes below 256. Their product exceeds the 64-bit integer range.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# float32 is exact for integers up to 2**24, enough to sum this many products of centred residues.
MAX_EXACT_TERMS = 1_024

_MAX_INNER_PRODUCT = 2.0**63


@dataclass(frozen=True)
class ResidueMatrix:
    """An integer matrix stored as one float32 layer of zero-centred residues per prime."""

    primes: tuple[int, ...]
    layers: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, primes: tuple[int, ...]) -> ResidueMatrix:
        """Reduce an integer-valued matrix, which may be stored as doubles, modulo each prime."""
        layers = np.empty((len(primes), *matrix.shape), np.float32)
        for layer, prime in zip(layers, primes):
            layer[:] = _centred_mod((matrix % prime).astype(np.int32), prime)
        return cls(primes, layers)

    def __getitem__(self, rows: slice) -> ResidueMatrix:
        return ResidueMatrix(self.primes, self.layers[:, rows])

    def inner_products(self, other: ResidueMatrix) -> np.ndarray:
        """Return the int64 inner product of each row of this matrix with each row of `other`."""
        products = np.zeros((self.layers.shape[1], other.layers.shape[1]), np.int64)
        digits: list[np.ndarray] = []
        for prime, left, right in zip(self.primes, self.layers, other.layers):
            digit = np.zeros(products.shape, np.int32)
            for start in range(0, left.shape[1], MAX_EXACT_TERMS):
                terms = slice(start, start + MAX_EXACT_TERMS)
                partial_sum = left[:, terms] @ right[:, terms].T
                digit = _centred_mod(digit + partial_sum.astype(np.int32), prime)
            for lower_digit, radix in zip(digits, self.primes):
                digit = _centred_mod(
                    (digit - lower_digit) * pow(radix, -1, prime), prime
                )
            # Centred digits give the value nearest to zero, so the sign needs no correction.
            products += digit * np.int64(math.prod(self.primes[: len(digits)]))
            digits.append(digit)
        return products


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Select the fewest primes that uniquely represent all row inner products of two matrices."""
    bound = _max_row_norm(left) * _max_row_norm(right) * (1 + 1e-9)
    if not bound < _MAX_INNER_PRODUCT:
        raise OverflowError(
            "Inner products may pass 64 bits; normalise the vectors or scale less"
        )
    counts = range(1, len(PRIMES) + 1)
    return next(
        PRIMES[:count] for count in counts if math.prod(PRIMES[:count]) > 2 * bound
    )


def _max_row_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix, axis=1).max(initial=0))


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    return values - (values + prime // 2) // prime * prime
