"""The tokens of a batch of texts, and the contexts of a suffix tree that precede them."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, shiftleft, shiftrightunsigned

from aforo.llm.words import WHITE_SPACE, hash_words

# The hash of the empty context.
ROOT_HASH = 0

# Smaller batches than usual, so that their arrays stay in the processor's cache.
GRAM_BATCH_BYTES = 2**18

# The hash of the token that ends a text. It also stands before the first word.
_END_TOKEN_HASH = 0x243F6A8885A308D3


class Tokens(NamedTuple):
    """The ``hashes`` of a batch's tokens, parted by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        hashes, offsets = hash_words(texts, WHITE_SPACE)
        ended = np.insert(hashes.view(np.int64), offsets[1:], _END_TOKEN_HASH)
        return cls(ended, offsets + np.arange(len(offsets)))


class NGrams(NamedTuple):
    """The gram of one length that ends at each token of a batch, if it lies ``inside`` a text.

    A gram is a context and the token after it, and has the hash that its tokens have as a context.
    A context's parent, like a gram's suffix, lacks its earliest token.
    """

    hashes: np.ndarray
    contexts: np.ndarray
    parents: np.ndarray
    inside: np.ndarray


def iter_ngrams(tokens: Tokens, depth: int) -> Iterator[NGrams]:
    """The grams with a context of no token, of one and so on up to ``depth``."""
    roots = np.full(len(tokens.hashes), ROOT_HASH)
    grams = NGrams(tokens.hashes, roots, roots, np.ones(len(roots), bool))
    yield grams
    for length in range(1, depth + 1):
        contexts = np.roll(grams.hashes, 1)
        inside = np.roll(grams.inside, 1)
        inside[tokens.offsets[:-1]] = length == 1
        grams = NGrams(
            gram_hashes(contexts, tokens.hashes), contexts, grams.contexts, inside
        )
        yield grams


def in_hash_partitions[T: (Column, np.ndarray)](
    hashes: T, wanted: Sequence[int], parts: int
) -> T:
    """Whether each hash lies in the ``wanted``, consecutive ones of ``parts`` equal ranges."""
    first, end = (
        2**64 * number // parts - 2**63 for number in (wanted[0], wanted[-1] + 1)
    )
    return (hashes >= first) & (hashes <= end - 1)


def gram_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A rolling hash. Its step is a xorshift of full period, which cannot overflow in SQL."""
    mixed = (contexts ^ (contexts << 7)).view(np.uint64)
    return (mixed ^ (mixed >> 9)).view(np.int64) ^ tokens


def gram_hash(context: str, token: str) -> Column:
    """`gram_hashes` for two columns."""
    mixed = col(context).bitwiseXOR(shiftleft(context, 7))
    rolled = mixed.bitwiseXOR(shiftrightunsigned(mixed, 9))
    # A key that cannot be null adds no filter below its join, so other joins share the shuffle.
    return coalesce(rolled.bitwiseXOR(col(token)), lit(ROOT_HASH))
