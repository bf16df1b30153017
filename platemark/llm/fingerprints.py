"""Document fingerprints based on polynomial prefix hashes.

After one pass over a text's code points, the hash of any span is the difference of two prefix sums.
Spans can therefore be compared in constant time, and the longest common extension of two positions
is found by binary search. The collision probability for two different spans is about 2**-64.

Positions are zero-based. Positions and lengths are in code points. Null text is treated as empty.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.llm.batches import make_text_udf

# The two largest primes under 2**32, and an arbitrary base for each.
_PRIMES = (4294967291, 4294967279)
_BASES = (2654435761, 2246822519)
_MODULI = np.array(_PRIMES, np.uint64)[:, None]
_CHUNK_BYTES = 2**19


class PowerCache:
    """Cache of modular powers of the hash bases, grown on demand to fit the longest batch."""

    def __init__(self):
        self._known = np.ones((len(_PRIMES), 1), np.uint64)

    def through(self, exponent: int) -> np.ndarray:
        """Return one row per base, containing at least the powers from 0 to ``exponent``."""
        while (count := self._known.shape[1]) <= exponent:
            multiplier = np.array(
                [[pow(b, count, p)] for b, p in zip(_BASES, _PRIMES)], np.uint64
            )
            self._known = np.hstack([self._known, self._known * multiplier % _MODULI])
        return self._known


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. All methods are vectorized over the batch."""

    def __init__(self, texts: list[bytes], power_cache: PowerCache):
        decoded = [text.decode(errors="replace") for text in texts]
        self.lengths = np.array([len(text) for text in decoded], np.int64)
        self._starts = self.lengths.cumsum() - self.lengths
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        self._powers = power_cache.through(len(code_points))
        self._sums = np.zeros((len(_PRIMES), len(code_points) + 1), np.uint64)
        for sums, powers, prime in zip(self._sums, self._powers, _PRIMES):
            terms = code_points * powers[: len(code_points)]
            terms -= terms // prime * prime
            np.cumsum(terms, out=sums[1:])

    def fingerprints(self) -> list[str]:
        """Return each text's length and full-text hashes as a hex string."""
        shifted = self._shifted(0, self.lengths).T.tolist()
        return [
            f"{length:08x}"
            + "".join(
                f"{h * pow(b, -start, p) % p:08x}"
                for h, b, p in zip(row, _BASES, _PRIMES)
            )
            for row, start, length in zip(
                shifted, self._starts.tolist(), self.lengths.tolist()
            )
        ]

    def equal(self, start, other: "PrefixHashes", other_start, length) -> np.ndarray:
        """Return whether each span equals its counterpart in ``other``. Both must be in bounds."""
        left = (
            self._shifted(start, length) * other._powers[:, other._starts + other_start]
        )
        right = (
            other._shifted(other_start, length) * self._powers[:, self._starts + start]
        )
        return (left % _MODULI == right % _MODULI).all(axis=0)

    def extension(
        self, pos, other: "PrefixHashes", other_pos, backward=False
    ) -> np.ndarray:
        """Return the longest common extension length from two positions, forward or backward."""
        limits = (
            (pos, other_pos)
            if backward
            else (self.lengths - pos, other.lengths - other_pos)
        )
        high = np.minimum(*limits)
        low = np.zeros_like(high)
        while (low < high).any():
            length = (low + high + 1) // 2
            offset = length * backward
            is_equal = self.equal(pos - offset, other, other_pos - offset, length)
            low = np.where(is_equal, length, low)
            high = np.where(is_equal, high, length - 1)
        return low

    def _shifted(self, start, length) -> np.ndarray:
        """Return unnormalized span hashes, scaled by ``base**offset`` for their batch offset."""
        offset = self._starts + start
        return (self._sums[:, offset + length] - self._sums[:, offset]) % _MODULI


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a 24-digit hex string that is the same for identical texts."""
    power_cache = PowerCache()

    def hash_chunk(texts: list[bytes]) -> list[str]:
        return PrefixHashes(texts, power_cache).fingerprints()

    return docs.withColumn(
        "fingerprint", make_text_udf(hash_chunk, "string", _CHUNK_BYTES)("text")
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct of the text's ``fingerprint`` and ``others``, one comparison per other text.

    Each comparison has the other text's ``fingerprint``, the non-overlapping ``common_prefix`` and
    ``common_suffix`` lengths, and ``likeness``: their sum divided by the longer text's length.
    ``likeness`` is 1 only for identical texts.
    """
    power_cache = PowerCache()

    def compare_column(left: PrefixHashes, texts: list[bytes]) -> list[tuple]:
        right = PrefixHashes(texts, power_cache)
        prefix = left.extension(0, right, 0)
        suffix = left.extension(left.lengths, right, right.lengths, backward=True)
        suffix = np.minimum(suffix, np.minimum(left.lengths, right.lengths) - prefix)
        max_length = np.maximum(left.lengths, right.lengths)
        similarity = np.where(
            max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
        )
        return list(
            zip(
                right.fingerprints(),
                prefix.tolist(),
                suffix.tolist(),
                similarity.tolist(),
            )
        )

    def compare_chunk(texts: list[bytes], *other_texts: list[bytes]) -> list[tuple]:
        left = PrefixHashes(texts, power_cache)
        rows = zip(
            left.fingerprints(),
            *(compare_column(left, column) for column in other_texts),
        )
        return [(fingerprint, comparisons) for fingerprint, *comparisons in rows]

    fields = "fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double"
    schema = f"fingerprint string, others array<struct<{fields}>>"
    return make_text_udf(compare_chunk, schema, _CHUNK_BYTES)(text, *others)


def common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
) -> Column:
    """Return the longest common extension length, or null if a start is null or out of bounds."""
    power_cache = PowerCache()

    def compute_extensions(
        texts: list, starts: list, other_texts: list, other_starts: list
    ) -> list:
        hashes = PrefixHashes(texts, power_cache), PrefixHashes(
            other_texts, power_cache
        )
        offsets = np.array(
            [[-1 if pos is None else pos for pos in s] for s in (starts, other_starts)]
        )
        in_bounds = ((offsets >= 0) & (offsets <= [h.lengths for h in hashes])).all(
            axis=0
        )
        pos, other_pos = offsets * in_bounds
        lengths = hashes[0].extension(pos, hashes[1], other_pos).tolist()
        return [
            length if is_valid else None for length, is_valid in zip(lengths, in_bounds)
        ]

    return make_text_udf(compute_extensions, "bigint", _CHUNK_BYTES)(
        text, start, other, other_start
    )


def spans_equal(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
    length: Column | int,
) -> Column:
    """Return whether two spans of the given length are equal; false if either is out of bounds."""
    return F.coalesce(
        common_extension(text, start, other, other_start) >= length, F.lit(False)
    )
