"""Split many UTF-8 texts into hashed words at once.

Word bounds and 64-bit word hashes are computed over the bytes of a whole batch with
array operations. A hash is a polynomial of random values of the word's bytes, so equal
words have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobsift.llm.batches import utf8_bytes

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | U(1)
# ASCII capitals hash like small letters.
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

# Bytes of words: digits, ASCII letters and everything beyond ASCII; or all but ASCII white space.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
NOT_SPACE = np.array([b not in (32, 9, 10, 11, 12, 13) for b in range(256)])


class Words(NamedTuple):
    """Hashes of all words of a batch, and the ``rows + 1`` bounds of each row's words."""

    hashes: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=1)
def powers_of_base(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    factors = np.ones((2, length + 1), np.uint64)
    factors[:, 1:] = np.array([[int(BASE)], [pow(int(BASE), -1, 2**64)]], np.uint64)
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def hashed_words(column: pa.Array, is_word: np.ndarray) -> Words:
    """The words of a text column, maximal runs of bytes for which ``is_word`` holds."""
    data, offsets = utf8_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts_row = np.zeros(len(data) + 1, bool)
    starts_row[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | starts_row))
    ends = np.flatnonzero(before & (~inside | starts_row))
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverse = powers_of_base(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets))
