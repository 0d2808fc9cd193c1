"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

An n-gram hash packs 16 bits per character, with the last character in the lowest bits. A bit shift
gives the context hash and a bit mask gives the suffix hash, so a model is just sorted hash arrays.
"""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aforo.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    row_sums,
    to_byte_buffers,
)

ORDER = 4
_BITS_PER_SYMBOL = 16
_SEPARATOR_SYMBOL = ord(" ")


def hash_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each symbol, and each text's offset into the hashes.

    Letters are lowercased, and each run of non-letters after a letter collapses to one separator.
    A text without letters therefore has no n-grams. Each text is left-padded with separators.
    """
    data, _ = to_byte_buffers(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    symbols = _build_symbol_table().take(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    )
    is_letter = symbols != _SEPARATOR_SYMBOL
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[char_offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    symbols = symbols[keep_mask]
    offsets = lengths_to_offsets(row_sums(keep_mask, char_offsets).astype(np.int64))

    history = np.zeros((len(symbols), ORDER), "<u2")
    for lag in range(min(ORDER, len(symbols))):
        history[lag:, lag] = symbols[: len(symbols) - lag]
    for position in range(ORDER - 1):
        history[
            offsets[:-1][np.diff(offsets) > position] + position, position + 1 :
        ] = _SEPARATOR_SYMBOL
    return history.view("<u8").ravel(), offsets


@cache
def _build_symbol_table() -> np.ndarray:
    """Map every code point to a symbol. Letters beyond 16 bits hash into the surrogate range."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR_SYMBOL, np.uint16)
    letters = [
        character for character in map(chr, range(len(table))) if character.isalpha()
    ]
    lowercase = np.array([ord(letter.lower()[0]) for letter in letters])
    table[list(map(ord, letters))] = np.where(
        lowercase < 2**_BITS_PER_SYMBOL, lowercase, 0xD800 + lowercase % 0x800
    )
    return table


class _Level(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for one model order."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray


class KneserNey:
    """Model for one language, built from the counts of its distinct highest-order n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self._levels = [_build_level(ngrams, counts)]
        for order in range(ORDER - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(_get_suffixes(ngrams, order), return_counts=True)
            self._levels.insert(0, _build_level(ngrams, counts))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), 2.0**-_BITS_PER_SYMBOL)
        for order, level in enumerate(self._levels, 1):
            suffixes = _get_suffixes(ngrams, order)
            probabilities *= lookup_sorted(
                level.contexts, level.leftovers, suffixes >> _BITS_PER_SYMBOL, 1
            )
            probabilities += lookup_sorted(level.grams, level.shares, suffixes, 0)
        return -np.log2(probabilities)


def _get_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_BITS_PER_SYMBOL * order) - 1)


def _build_level(ngrams: np.ndarray, counts: np.ndarray) -> _Level:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    discount = np.clip(n1 / max(1, n1 + 2 * n2), 0.1, 0.9)
    contexts, context_indices, num_successors = np.unique(
        ngrams >> _BITS_PER_SYMBOL, return_inverse=True, return_counts=True
    )
    totals = np.bincount(context_indices, counts)
    return _Level(
        ngrams,
        (counts - discount) / totals[context_indices],
        contexts,
        discount * num_successors / totals,
    )
