"""Keyed permutation of an integer range that each task can compute independently."""

import numpy as np

from lotline.llm.hashing import mix64, seeded_values

_N_SUBKEYS = 8


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``values`` to their indices in the permutation of ``range(size)`` defined by ``key``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are
    permuted again (cycle-walking), which takes fewer than four passes on average.
    """
    if len(values) and not 0 <= values.min() <= values.max() < size:
        raise ValueError(f"Only values from 0 to {size - 1} have a place.")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = 2**half_bits - 1
    subkeys = seeded_values(key, _N_SUBKEYS)
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right + subkey) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
