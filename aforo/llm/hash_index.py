"""Vectorized lookup of 64-bit hashes in a sorted array."""

from typing import NamedTuple

import numpy as np

from aforo.llm.arrays import lengths_to_offsets


class HashIndex(NamedTuple):
    """Bucket index over uniformly distributed hashes, whose leading bits approximate their position."""

    hashes: np.ndarray
    firsts: np.ndarray
    bits: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashIndex":
        """Build an index over sorted, signed ``hashes``."""
        num_bits = len(hashes).bit_length() + 1
        bucket_offsets = lengths_to_offsets(
            np.bincount(
                _bucket_by_leading_bits(hashes, num_bits), minlength=2**num_bits
            )
        )
        return cls(
            np.append(hashes, 2**63 - 1), bucket_offsets.astype(np.int32), num_bits
        )

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        positions = self.firsts.take(
            _bucket_by_leading_bits(queries, self.bits)
        ).astype(np.int64)
        pending = np.flatnonzero(self.hashes.take(positions) < queries)
        while len(pending):
            positions[pending] += 1
            pending = pending.compress(
                self.hashes.take(positions[pending]) < queries[pending]
            )
        found = (self.hashes.take(positions) == queries) & (
            positions < len(self.hashes) - 1
        )
        return (positions + 1) * found - 1


def _bucket_by_leading_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return (hashes >> (64 - num_bits)) + 2 ** (num_bits - 1)
