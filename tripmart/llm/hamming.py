"""XOR bit masks for enumerating the neighbours of a binary code in Hamming space."""

from functools import cache
from itertools import combinations

import numpy as np


@cache
def sphere(bits: int, radius: int) -> np.ndarray:
    """Return all masks with exactly `radius` of the lowest `bits` bits set."""
    single_bit_masks = [1 << bit for bit in range(bits)]
    return np.fromiter(map(sum, combinations(single_bit_masks, radius)), np.uint64)


def ball_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most `radius` of the lowest `bits` bits set."""
    return np.concatenate([sphere(bits, distance) for distance in range(radius + 1)])
