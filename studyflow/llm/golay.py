"""The binary Golay code of length 23, as lookup arrays.

The code is perfect: every 23-bit word lies within three bits of exactly one of its 4096 codewords.
Words that are close to each other therefore tend to decode to the same codeword, and a word that
sits at the edge of one codeword's sphere has only a few other spheres next to it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, shifted to degree 11
CHECK_BITS = 11


def _remainder(word: int) -> int:
    for shift in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - CHECK_BITS)
    return word


_BIT_SYNDROMES = [_remainder(1 << i) for i in range(LENGTH)]


def _syndrome_table(first_bit: int, bits: int) -> np.ndarray:
    table = np.zeros(1 << bits, np.uint32)
    for i in range(bits):
        table[1 << i : 2 << i] = table[: 1 << i] ^ _BIT_SYNDROMES[first_bit + i]
    return table


_LOW, _HIGH = _syndrome_table(0, 12), _syndrome_table(12, CHECK_BITS)


def _error_table() -> np.ndarray:
    errors = np.zeros(1 << CHECK_BITS, np.uint32)
    for weight in (1, 2, 3):
        for places in combinations(range(LENGTH), weight):
            syndrome = 0
            for i in places:
                syndrome ^= _BIT_SYNDROMES[i]
            errors[syndrome] = sum(1 << i for i in places)
    return errors


_ERRORS = _error_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    words = words.astype(np.uint32)
    return (words ^ _ERRORS[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]) >> CHECK_BITS


def decode_around(words: np.ndarray, bits: int) -> np.ndarray:
    """Codeword indices of each word and of its one-bit neighbours in the low ``bits``; a row per word.

    A word within two bits of its codeword repeats one index; one at three bits has six different ones
    at most.
    """
    flips = np.array([0] + [1 << i for i in range(bits)], np.uint32)
    return decode(words.astype(np.uint32)[:, None] ^ flips)
