"""Cache token ids per distinct word, for tokenizers that never merge across word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from aforo.llm.arrays import from_byte_buffers, to_list_array, index_in

# Maps an array of distinct words to one list of 32-bit token ids per word.
WordEncoder = Callable[[pa.Array], pa.ListArray]

# Cache capacity per Python worker, enough for about 800,000 words.
_CAPACITY_BYTES = 32 * 2**20


class WordCache:
    """Caches the token ids of each word for a single tokenizer."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        split_points: np.ndarray,
        encoder: WordEncoder,
    ) -> pa.ListArray:
        """Encode each text in ``data``, splitting words at ``bounds`` and ``split_points``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        ids_by_word = self._recall(words.dictionary, encoder).take(words.indices)
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, bounds)],
        )

    def _recall(self, words: pa.Array, encoder: WordEncoder) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CAPACITY_BYTES:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Build the hash table on the batch's words (the smaller side) and probe with cached words.
        batch_indices = index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, encoder(new_words.cast(pa.large_string()))]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)
