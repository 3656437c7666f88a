"""Hashed words and word shingles of one text, for use inside tasks."""

import numpy as np
from xxhash import xxh3_64_intdigest

# The 64-bit golden ratio, an odd multiplier that spreads bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """The runs between ASCII white space, with A to Z lower-cased."""
    return text.lower().split()


def hash_all(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more value has been appended to each."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def shingle_set(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `size` words. Fewer words make one shingle, and no words none."""
    width = min(size, len(word_hashes))
    if not width:
        return word_hashes
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
