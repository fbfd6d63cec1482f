"""64-bit hash functions for NumPy arrays."""

import numpy as np

# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def seeded_values(seed: int, count: int) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across NumPy versions."""
    initial_state = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN + initial_state)


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``window_size`` words."""
    hashes, current_size = word_hashes, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:])
        current_size += step
    return hashes
