import random
import struct
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from aforo.llm import jobs
from aforo.llm.piece_lattice import Lattice
from aforo.llm.sentence_pieces import PieceModel, with_decoded_text, with_piece_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import table, values

TEXT_FRAGMENTS = [
    *"aeinst1.é漢😀\n\t\x00▁",
    " ",
    " ",
    " " * 7,
    "the",
    "tion",
    "==",
    "<s>",
    "<0x41>",
]
thorough_settings = settings(deadline=None, database=None, max_examples=300)


@pytest.fixture(scope="module")
def model_file() -> str:
    return jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def both(model_file) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(Path(model_file).read_bytes()), SentencePieceProcessor(
        model_file=model_file
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic model with <unk>, the given pieces and an identity normalizer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", scores[piece])
        for piece in scores
    ]
    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    normalizer = encode_field(3, encode_field(1, b"identity"))
    return (
        b"".join(encode_field(1, piece) for piece in [unknown_piece, *pieces])
        + normalizer
    )


def enumerate_segmentations(word: str, pieces: dict) -> Iterator[list[str]]:
    if not word:
        yield []
    for piece in filter(word.startswith, pieces):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        )


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
def test_encode_and_decode_match_sentencepiece(both, texts):
    model, reference = both
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    decoded = [reference.decode(piece_ids).encode() for piece_ids in ids.to_pylist()]
    assert model.decode(ids).to_pylist() == decoded


@thorough_settings
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", min_size=1, max_size=8)),
)
def test_unigram_search_finds_highest_scoring_segmentation(multi_char_scores, words):
    scores = {"a": -3, "b": -4} | multi_char_scores
    words = sorted(words)
    for word, pieces in zip(
        words, Lattice(scores, merging=False).segment(words), strict=True
    ):
        best_score = max(
            sum(map(scores.get, candidate))
            for candidate in enumerate_segmentations(word, scores)
        )
        assert "".join(pieces) == word and sum(map(scores.get, pieces)) == best_score


def test_unigram_encoding_matches_sentencepiece():
    scores = {"▁": -2.1, "a": -3.3, "b": -3.7, "▁a": -2.9, "ab": -1.3, "bab": -4.1}
    serialized = build_unigram_model(scores)
    texts = ["ab  abab", "babab a", "axyb ?", ""]
    reference = SentencePieceProcessor(model_proto=serialized)
    assert PieceModel(serialized).encode(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="across words"):
        PieceModel(build_unigram_model({"a▁b": -1}))


def test_each_trie_node_is_computed_once():
    lattice = Lattice({"ab": -1}, merging=True)
    calls = []
    original_step = lattice._merged_step
    lattice._merged_step = lambda *args: calls.append(1) or original_step(*args)
    words = ["ab", "abc", "abcd", "abd", "b"]
    assert ["".join(pieces) for pieces in lattice.segment(words)] == words
    assert len(calls) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_edge_case_and_long_texts_round_trip(spark, both, model_file):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000, "gr"),
        "ab" * 30_000,
    ]
    corpus_df = with_conflicting_columns(
        make_documents_from_texts(spark, texts), "piece_ids", "_result"
    )
    decoded_df = with_decoded_text(with_piece_ids(corpus_df, model_file), model_file)
    assert values(decoded_df, "doc_id", "piece_ids", "decoded", "_result") == [
        (doc_id, both[1].encode(text or ""), text or "", "mine")
        for doc_id, text in enumerate(texts)
    ]


def test_decodes_invalid_ids_to_null_and_invalid_utf8_to_replacement_char(
    spark, model_file
):
    id_lists = [None, [None], [32_000], [-1], [], [1, 264, 2], [3 + 0xC3]]
    decoded_df = with_decoded_text(
        table(spark, enumerate(id_lists), "no int, piece_ids array<int>"), model_file
    )
    assert [text for _, text in values(decoded_df, "no", "decoded")] == [
        *[None] * 4,
        "",
        "a",
        "�",
    ]


def test_job_ids_match_sentencepiece(spark, sample_data, both):
    corpus = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    columns = corpus.sort_by("doc_id").to_pydict()
    assert values(
        jobs.sentencepiece_round_trip(spark, str(sample_data / "sf0.001"))
    ) == [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(columns["doc_id"], both[1].encode(columns["text"]))
    ]
