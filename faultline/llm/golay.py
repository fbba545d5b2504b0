"""Fuzzy hashing of 23-bit words with the binary Golay code.

This is a perfect code: every word is within Hamming distance 3 of exactly one of its 4096 codewords.
A word's hash keys are the indices of the one or six codewords within distance *4*. Two words at
distance 2 or less always share a key: some word is within distance 1 of both, so its nearest
codeword is within distance 4 of both.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_RADIUS, _MAX_KEYS = 4, 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. The result is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of at most four bits, padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(errors, _compute_syndromes(np.array(errors))):
        table[syndrome].append(error)
    return np.array([row + [-1] * (_MAX_KEYS - len(row)) for row in table], np.int32)


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all hash keys for ``words`` as parallel arrays of word and codeword indices."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    word_indices, error_indices = np.nonzero(errors >= 0)
    return (
        word_indices,
        (words[word_indices] ^ errors[word_indices, error_indices]) >> _CHECK_BITS,
    )
