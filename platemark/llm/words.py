"""64-bit hashing of words and word shingles in UTF-8 text."""

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def word_hashes(text: bytes) -> np.ndarray:
    """Return an unsigned 64-bit hash for each token from ``words``."""
    tokens = words(text)
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. Shorter texts form one shingle."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    shingles = hashes[: len(hashes) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 31)) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
