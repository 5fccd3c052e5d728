"""Exact integer matrix multiplication using float32 and a residue number system.

Fast matrix routines only support floating point, and float32 is exact only up to 2^24. Working
modulo a small prime keeps every product and sum below that limit. The full signed result is then
reconstructed from several primes with the Chinese remainder theorem (Garner, 1959).
"""

import math

import numpy as np

# The largest 8-bit primes. Together they uniquely represent any integer within ±MAX_INNER_PRODUCT.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
MAX_INNER_PRODUCT = 2**61
# Residues have magnitude at most 125, so a sum of this many products stays below 2^24.
_MAX_EXACT_TERMS = 1024


def _balanced_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``values`` modulo ``prime`` to the symmetric range around zero."""
    return values - (values + prime // 2) // prime * prime


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest primes that cover all signed inner products of the two matrices' rows."""
    max_norms = (
        np.linalg.norm(matrix, axis=1).max(initial=0) + 1 for matrix in (left, right)
    )
    required_range = 2 * math.prod(max_norms)
    for num_primes in range(2, len(PRIMES) + 1):
        if math.prod(PRIMES[:num_primes]) > required_range:
            return PRIMES[:num_primes]
    raise OverflowError(f"inner products may exceed {MAX_INNER_PRODUCT}")


def to_residues(matrix: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Convert ``matrix`` to a stack of float32 residue matrices, one per prime."""
    return np.stack(
        [_balanced_residues(matrix, prime).astype(np.float32) for prime in primes]
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]
) -> np.ndarray:
    """Compute exact pairwise inner products between the rows of two ``to_residues`` outputs."""
    result = np.zeros((left.shape[1], right.shape[1]), np.int64)
    modulus = 1
    for prime, left_residues, right_residues in zip(primes, left, right, strict=True):
        delta = -result
        for start in range(0, left_residues.shape[1], _MAX_EXACT_TERMS):
            cols = slice(start, start + _MAX_EXACT_TERMS)
            delta += (left_residues[:, cols] @ right_residues[:, cols].T).astype(
                np.int64
            )
        digit = _balanced_residues(
            _balanced_residues(delta, prime) * pow(modulus, -1, prime), prime
        )
        result += digit * modulus
        modulus *= prime
    return result
