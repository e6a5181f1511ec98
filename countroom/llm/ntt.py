"""Exact pattern matching using the number-theoretic transform (Clifford and Clifford, 2007).

A block matches a window at every shift where the sum of squared differences is zero. That sum
expands into two sums of squares and one convolution. The convolution is computed modulo primes to
avoid rounding errors: a sum that is zero modulo primes whose product exceeds it must be zero.

Sequences are stored as matrix columns, so one call transforms thousands of short sequences.
"""

import numpy as np

# Primes below 2^31 of the form k * 2^26 + 1, each mapped to a primitive root.
PRIMES = {2013265921: 31, 1811939329: 13, 469762049: 3}
MAX_SIZE = 2**26


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a boolean match mask indexed by ``(shift, k)``.

    An entry is true if ``blocks[:, k]`` equals ``windows[shift : shift + len(blocks), k]``.
    Both inputs must hold integers from 0 to 2^31, and the window length must be a power of two.
    """
    if len(windows) > MAX_SIZE:
        raise ValueError(f"A window cannot be longer than {MAX_SIZE}.")
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    is_match, prime_product = True, 1
    for prime in PRIMES:
        is_match &= squared_differences(blocks, windows, prime) == 0
        prime_product *= prime
        if prime_product > max_sum:
            break
    return is_match


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Compute each block's sum of squared differences at every window shift, modulo ``prime``."""
    block_size, ntt_size = len(blocks), len(windows)
    blocks = _reduce_mod(blocks, prime)
    windows = _reduce_mod(windows, prime)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:block_size] = blocks[::-1]
    root = pow(PRIMES[prime], (prime - 1) // ntt_size, prime)
    twiddles, inv_twiddles = (
        _powers(r, ntt_size // 2, prime) for r in (root, pow(root, -1, prime))
    )
    spectrum = _forward_ntt(reversed_blocks, twiddles, prime) * _forward_ntt(
        windows, twiddles, prime
    )
    scaled_products = _inverse_ntt(_reduce_mod(spectrum, prime), inv_twiddles, prime)[
        block_size - 1 :
    ]

    prefix_sums = np.cumsum(_reduce_mod(windows * windows, prime), axis=0)
    square_sums = prefix_sums[block_size - 1 :] + _reduce_mod(
        blocks * blocks, prime
    ).sum(axis=0)
    square_sums[1:] -= prefix_sums[:-block_size]
    return _reduce_mod(
        square_sums
        + scaled_products * np.uint64(-2 * pow(ntt_size, -1, prime) % prime),
        prime,
    )


def _forward_ntt(values: np.ndarray, twiddles: np.ndarray, prime: int) -> np.ndarray:
    """Compute the forward NTT in bit-reversed order, as expected by `_inverse_ntt`."""
    values, half = values.copy(), len(values) // 2
    while half:
        low, high = values.reshape(-1, 2, half, values.shape[1]).swapaxes(0, 1)
        twiddled = (low + np.uint64(prime) - high) * twiddles[
            :: len(twiddles) // half, None
        ]
        low[:], high[:] = _reduce_mod_once(low + high, prime), _reduce_mod(
            twiddled, prime
        )
        half //= 2
    return values


def _inverse_ntt(values: np.ndarray, twiddles: np.ndarray, prime: int) -> np.ndarray:
    """Invert `_forward_ntt` without normalizing, so the result is scaled by its length."""
    values, half = values.copy(), 1
    while half < len(values):
        low, high = values.reshape(-1, 2, half, values.shape[1]).swapaxes(0, 1)
        twiddled = _reduce_mod(high * twiddles[:: len(twiddles) // half, None], prime)
        high[:] = _reduce_mod_once(low + np.uint64(prime) - twiddled, prime)
        low[:] = _reduce_mod_once(low + twiddled, prime)
        half *= 2
    return values


def _powers(root: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        multiplier = np.uint64(pow(root, len(powers), prime))
        powers = np.concatenate([powers, _reduce_mod(powers * multiplier, prime)])
    return powers


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce modulo ``prime``. NumPy division by a constant is several times faster than ``%``."""
    return values - values // np.uint64(prime) * np.uint64(prime)


def _reduce_mod_once(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values below ``2 * prime`` modulo ``prime``.

    For values below ``prime`` the unsigned subtraction wraps, so the minimum keeps the original.
    """
    return np.minimum(values, values - np.uint64(prime))
