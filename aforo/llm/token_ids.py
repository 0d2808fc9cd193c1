"""Encode texts as token ids with the ``tokenizers`` library, caching the result for each word."""

import json
import string
from collections.abc import Iterable
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aforo.llm.arrays import to_list_array, lengths_to_offsets, to_byte_buffers
from aforo.llm.word_cache import WordCache
from aforo.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, is_in_byte_set

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()

# The possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Matches a word of Latin or Cyrillic letters, which the byte-level pre-tokenizer does not split.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# Byte-level models map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_IS_VISIBLE_BYTE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE_BYTE)
).astype("<u2")

_WORDS_PER_CALL = 128


class TokenEncoder:
    """Produces exactly the same ids as ``tokenizers``, without adding special tokens or truncating.

    A plain byte-level BPE never merges across word boundaries, so texts are split into words and
    encoded through a `WordCache`. Any other tokenizer receives whole texts.
    With ``encode_special_tokens``, special tokens in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, encode_special_tokens: bool = False):
        self._definition = tokenizer_json
        self._plain_specials = encode_special_tokens
        config = json.loads(tokenizer_json)
        self._by_words = _is_plain_byte_level(config)
        self._cache = WordCache()
        added_tokens = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._marks = NOT_ALPHANUMERIC.translate(None, b"".join(added_tokens))
        self._unsure = _WHITESPACE_LEAD_BYTES + b"".join(
            token[:1] for token in added_tokens
        )
        self.highest_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_words:
            ids = [_ids_of(self._tokenizer, text) for text in texts.to_pylist()]
            return pa.array(ids, pa.list_(pa.int32()))
        data, offsets = to_byte_buffers(texts)
        return self._cache.encode(
            data, offsets, self._cuts(data, offsets), self._encode_words
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _merges_only(self) -> Tokenizer:
        """A tokenizer that skips the pre-tokenizer, which takes as long as the BPE merges."""
        return Tokenizer(self._tokenizer.model)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.highest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            lengths[token_id] = len(token)
        return lengths

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte positions that are token boundaries regardless of the surrounding text.

        A token starts at the last whitespace before a visible character, and also after it unless
        it is a space. One also starts at a separator following a letter or digit. Added tokens are
        extracted before the pre-tokenizer runs, so no boundary is placed inside or just before one.
        """
        separators = np.flatnonzero(is_in_byte_set(data, self._marks))
        whitespace = separators[is_in_byte_set(data[separators], WHITE_SPACE)]
        inner_whitespace = whitespace[~np.isin(whitespace + 1, offsets, kind="table")]
        last_whitespace = inner_whitespace[
            ~is_in_byte_set(data[inner_whitespace + 1], self._unsure)
        ]
        line_starts = last_whitespace[data[last_whitespace] != ord(" ")] + 1
        word_ends = separators[is_in_byte_set(data[separators - 1], _ALPHANUMERIC)]
        return np.concatenate([last_whitespace, line_starts, word_ends])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alphabetic = pc.match_substring_regex(words, _SINGLE_PRETOKEN_PATTERN)
        mixed_words = words.filter(pc.invert(is_alphabetic))
        alphabetic_words = words.filter(is_alphabetic)
        ids = [
            self._ids_by_word(
                self._tokenizer, mixed_words.to_numpy(zero_copy_only=False), mixed_words
            ),
            self._ids_by_word(
                self._merges_only,
                _to_byte_level_strings(alphabetic_words),
                alphabetic_words,
            ),
        ]
        order = pc.sort_indices(is_alphabetic).cast(pa.int64())
        return pa.concat_arrays(ids).take(pc.inverse_permutation(order))

    def _ids_by_word(
        self, tokenizer: Tokenizer, input_strings: Iterable[str], words: pa.Array
    ) -> pa.ListArray:
        id_batches = map(
            partial(_ids_of, tokenizer), batched(input_strings, _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        # Tokens cover the words byte for byte, so their lengths determine the word boundaries.
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), to_byte_buffers(words)[1]
            ),
        )


def _ids_of(tokenizer: Tokenizer, source: str | tuple[str, ...]) -> list[int]:
    [encoding] = tokenizer.encode_batch_fast(
        [source], is_pretokenized=not isinstance(source, str), add_special_tokens=False
    )
    return encoding.ids


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    data, offsets = to_byte_buffers(words)
    return str(
        np.insert(_BYTE_TO_UNICODE[data], offsets[1:], ord(" ")), "utf-16-le"
    ).split(" ")[:-1]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_subword_affix = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and "merges" in model
        and not (has_subword_affix or model.get("dropout"))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_standalone_token, config.get("added_tokens", [])))
    )


def _is_standalone_token(token: dict) -> bool:
    """Check that an added token is context-independent ASCII, whitespace-free, not all letters."""
    content = token["content"]
    if token["lstrip"] or token["rstrip"] or token["single_word"]:
        return False
    return content.isascii() and content.split() == [content] and not content.isalpha()
