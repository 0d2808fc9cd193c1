"""Text encoding and decoding with a SentencePiece model.

The ``sentencepiece`` library is used only to load the model and normalise text. Normalised text is
split into words with boundary markers. Distinct words missing from the worker's cache are sorted
and segmented by `aforo.llm.piece_lattice`. No shuffle is required.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from aforo.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    to_struct_array,
    to_byte_buffers,
)
from aforo.llm.piece_lattice import Lattice
from aforo.llm.storage import read_bytes
from aforo.llm.tasks import text, with_fields
from aforo.llm.word_cache import WordCache
from aforo.llm.words import NOT_ALPHANUMERIC, is_in_byte_set

WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers in the model file, and the model type enum values.
_TRAINER_SPEC, _MODEL_TYPE, _USER_DEFINED_SYMBOLS = 2, 3, 31
_UNIGRAM, _BPE = 1, 2


def with_piece_ids(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` and a ``round_trip`` flag for whether they decode to the original text.

    The ids match the ``sentencepiece`` library's output, without BOS and EOS ids.

    Null or empty text produces no ids. Raises ValueError unless the model is a unigram or BPE
    model with no user-defined symbols and no pieces that cross word boundaries.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        PieceModel(read_bytes(model_file))
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = model.value.encode(texts)
        decoded = model.value.decode(ids)
        return to_struct_array(
            piece_ids=ids, round_trip=pc.equal(decoded, texts.cast(decoded.type))
        )

    return with_fields(
        documents, text(), encode, "piece_ids array<int>, round_trip boolean"
    )


def with_decoded_text(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into a new ``decoded`` column.

    The result is null if the array is null, or contains a null or an out-of-range id. Invalid UTF-8
    bytes become U+FFFD. Normalisation is lossy: a literal "▁" decodes to a space.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel(read_bytes(model_file)))

    def decode(ids: pa.Array) -> pa.StructArray:
        return to_struct_array(decoded=model.value.decode(ids))

    decoded = with_fields(df, col("piece_ids"), decode, "decoded binary")
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


class PieceModel:
    """A SentencePiece model broadcast as raw bytes. Each worker builds its lookup tables once."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._cache = WordCache()
        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(serialized)).get(_TRAINER_SPEC, b"")
            )
        )
        self._kind = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if self._kind not in (_UNIGRAM, _BPE) or _USER_DEFINED_SYMBOLS in trainer_spec:
            raise ValueError(
                "only unigram and BPE models without user-defined symbols will do"
            )
        pieces = _get_normal_pieces(SentencePieceProcessor(model_proto=serialized))
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError("the model has pieces that reach across words")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._library.normalize(raw_text) for raw_text in texts.to_pylist()
        ]
        data, offsets = to_byte_buffers(pa.array(normalized, pa.large_string()))
        return self._cache.encode(data, offsets, self._cuts(data), self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_invalid = (flat_ids < 0) | (flat_ids >= len(self._surfaces))
        data, byte_offsets = to_byte_buffers(
            self._surfaces.take(np.where(is_invalid, 0, flat_ids))
        )
        texts = from_byte_buffers(data, byte_offsets[offsets])
        if self._library.normalize("a").startswith(WORD_BOUNDARY_MARKER):
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        all_ids_valid = (
            np.diff(np.searchsorted(np.flatnonzero(is_invalid), offsets)) == 0
        )
        return pc.if_else(pc.and_(ids.is_valid(), all_ids_valid), texts, None)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return _get_normal_pieces(self._library)

    @cached_property
    def _lattice(self) -> Lattice:
        scores = {
            piece: self._library.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        return Lattice(scores, merging=self._kind == _BPE)

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The piece id of each byte, or an empty list if the model has no byte fallback."""
        ids = [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self._library.is_byte(ids[0]) else []

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes for each piece id."""
        surfaces = [
            self._library.decode([piece_id]).encode()
            for piece_id in range(len(self._library))
        ]
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Mask of byte pairs one id can span. Without byte fallback, the unknown id can span any."""
        table = np.full((256, 256), not self._byte_ids)
        for piece in map(str.encode, self._ids):
            for pair in pairwise(piece):
                table[pair] = True
        return table

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return word start offsets: at each run of markers, and at punctuation no piece spans."""
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_punctuation = is_in_byte_set(data, NOT_ALPHANUMERIC)
        pair_starts = np.flatnonzero(is_punctuation[:-1] | is_punctuation[1:])
        split_points = (
            pair_starts[~self._joinable[data[pair_starts], data[pair_starts + 1]]] + 1
        )
        return np.concatenate([markers[np.diff(markers, prepend=-4) > 3], split_points])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).cast(pa.int64())
        segmented = self._lattice.segment(
            words.take(order).to_numpy(zero_copy_only=False)
        )
        ids = pa.array(
            map(self._ids_of, segmented), pa.list_(pa.int32()), size=len(words)
        )
        return ids.take(pc.inverse_permutation(order))

    def _ids_of(self, pieces: list[str]) -> tuple[int, ...]:
        ids = tuple(map(self._ids.get, pieces))
        return ids if None not in ids else tuple(self._with_fallbacks(pieces))

    def _with_fallbacks(self, pieces: list[str]) -> Iterator[int]:
        """Yield ids, using byte fallback for unknown characters or else one unknown id per run."""
        for i, piece in enumerate(pieces):
            if piece in self._ids:
                yield self._ids[piece]
            elif self._byte_ids:
                yield from (self._byte_ids[byte] for byte in piece.encode())
            elif i == 0 or pieces[i - 1] in self._ids:
                yield self._library.unk_id()


def _get_normal_pieces(processor: SentencePieceProcessor) -> dict[str, int]:
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = (
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    )
    return {processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, as the library does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
