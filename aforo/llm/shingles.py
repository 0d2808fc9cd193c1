"""Compute word shingle sets for a batch of texts as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from aforo.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges
from aforo.llm.words import WHITE_SPACE, extend_hashes, split_words


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    A shingle is ``width`` consecutive words. A shorter text produces a single shingle, and a text
    with no words produces none.
    """
    words = split_words(texts, WHITE_SPACE)
    hashes, codes = words.hashed()
    lengths = np.diff(words.offsets)

    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes[codes]
    shingles = padded[:-width]
    for shift in range(1, width):
        shingles = extend_hashes(shingles, padded[shift : shift - width])

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = shingles[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
