"""Split batches of texts into words using vectorised operations on their UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from aforo.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers

# Word separator bytes. Non-ASCII characters are always part of a word.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Words longer than this are hashed individually.
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """The words of a batch, with A-Z lowercased. ``offsets`` marks the text boundaries."""

    spellings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into them."""
        encoded = self.spellings.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        return hashes, encoded.indices.to_numpy()


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    lookup_table = bytes(code in byte_set for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ``separators``. Starts and ends are byte offsets into the whole batch."""
    data, text_offsets = to_byte_buffers(pc.ascii_lower(texts))
    is_word_byte = ~is_in_byte_set(data, separators)
    starts, ends = _find_runs(is_word_byte, text_offsets)
    words = from_byte_buffers(data[is_word_byte], lengths_to_offsets(ends - starts))
    return Words(words, np.searchsorted(starts, text_offsets), starts, ends)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, as defined by `split_words`, and the per-text offsets.

    Words are read in place, eight bytes at a time, which is faster than building strings.
    """
    data, text_offsets = to_byte_buffers(pc.ascii_lower(texts))
    starts, ends = _find_runs(~is_in_byte_set(data, separators), text_offsets)
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            mix64(
                hashes
                + (
                    uint64_view[positions]
                    & _BYTE_MASKS.take(remaining_bytes, mode="clip")
                )
            )
        )

    hashes = update_hashes(
        lengths.astype(np.uint64) * _GOLDEN_RATIO_64, starts, lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    long_words = (data[start:end] for start, end in zip(starts[pending], ends[pending]))
    hashes[pending] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return hashes, np.searchsorted(starts, text_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values evenly over their range with a bijective bit mixer."""
    product = values * _GOLDEN_RATIO_64
    return product ^ (product >> 32)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each word sequence hash by one word. The empty sequence hashes to 0."""
    return mix64(prefix_hashes) + word_hashes


def _find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of True in ``mask``, split at ``boundaries``."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
    is_continuation[boundaries] = False
    return (
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )
