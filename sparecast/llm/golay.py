"""The binary Golay code: every 23-bit word lies within three bits of exactly one of 4096 codewords."""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_BIT = np.array([_remainder(1 << bit) for bit in range(BITS)], dtype=np.uint32)


def _linear(bits: np.ndarray) -> np.ndarray:
    """Remainders of all words over the given bits, by the XOR of their bits' remainders."""
    table = np.zeros(1, np.uint32)
    for remainder in bits:
        table = np.concatenate([table, table ^ remainder])
    return table


_LOW, _HIGH = _linear(_BIT[:12]), _linear(_BIT[12:])
#: The error pattern of at most three bits for each remainder.
_ERROR = np.zeros(2048, np.uint32)
for _weight in range(1, 4):
    for _flips in combinations(range(BITS), _weight):
        _ERROR[np.bitwise_xor.reduce(_BIT[list(_flips)])] = sum(1 << b for b in _flips)


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Number (0 to 4095) of the codeword nearest to each 23-bit word."""
    error = _ERROR[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]
    return (words ^ error) >> 11


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Codeword numbers of each word and of its 23 neighbours at one bit, one row per word.

    Two words that differ in at most two bits have a neighbour in common, and so
    a codeword.  A row has at most six different numbers.
    """
    flips = np.concatenate([[0], 1 << np.arange(BITS)]).astype(np.uint32)
    return nearest_codeword(words.astype(np.uint32)[:, None] ^ flips)
