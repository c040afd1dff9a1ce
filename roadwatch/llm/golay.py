"""Keys of 23-bit words that words two or fewer bits apart share.

The binary Golay code puts every 23-bit word within three bits of exactly one of 4096
codewords. Words up to two bits from their codeword have no other within four bits; words
three bits away have five more. Any two words at most two bits apart have a codeword within
four bits of both, so the one or six codewords near a word are its keys.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS, CHECK_BITS = 23, 11
#: The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - CHECK_BITS
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders by byte and byte value; flips that lead to a codeword, by remainder; their number."""
    remainders = np.array([[_remainder(value << 8 * byte) if value << 8 * byte < 1 << BITS else 0 for value in range(256)] for byte in range(3)])
    flips, known = np.zeros((1 << CHECK_BITS, 6), np.int64), np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        for places in combinations(range(BITS), weight):
            flip = sum(1 << place for place in places)
            rest = _remainder(flip)
            flips[rest, known[rest]] = flip
            known[rest] += 1
    return remainders, flips, known


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (0 to 4095) of the codewords near each word, and the place in ``words`` that each belongs to."""
    remainders, flips, known = _tables()
    rest = remainders[0][words & 255] ^ remainders[1][words >> 8 & 255] ^ remainders[2][words >> 16]
    owner = np.repeat(np.arange(len(words)), known[rest])
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(known[rest]) - known[rest], known[rest])
    return (words[owner] ^ flips[rest[owner], nth]) >> CHECK_BITS, owner
