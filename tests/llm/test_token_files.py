import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aforo.llm import jobs, word_cache
from aforo.llm.token_files import read_token_files, write_token_files
from aforo.llm.token_ids import TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import values

TEXT_FRAGMENTS = [
    *"aB1'.<é漢😀",
    *" \n\t\x1c\x85  　",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_bpe() -> str:
    return jobs.tokenizer_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(
    scope="module",
    params=[
        (jobs.BYTE_BPE_FILE, False),
        (jobs.BYTE_BPE_FILE, True),
        ("word_bpe_49k.json", False),
    ],
)
def both(request) -> tuple[TokenEncoder, Tokenizer]:
    filename, encode_special_tokens = request.param
    tokenizer_json = Path(jobs.tokenizer_path(filename)).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = encode_special_tokens
    return TokenEncoder(tokenizer_json, encode_special_tokens), reference


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(both, texts):
    encoder, reference = both
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(reference, texts)


def test_edge_case_fragment_combinations_match_reference_tokenizer(both):
    (encoder, reference), fragments = both, [*" \n\xa0aéя1.", "'s", "<|endoftext|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference, texts
    )


def test_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY_BYTES", 2000)
    (encoder, reference), rng = both, random.Random(0)
    for texts in ([prose(rng, 100)] for _ in range(10)):
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            reference, texts
        )


@pytest.mark.parametrize("end_id, kind", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_all_ids_in_order(
    spark, tmp_path, byte_bpe, end_id, kind
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 40_000),
        *[prose(rng, 300) for _ in range(40)],
    ]
    doc_ids = [None, -(2**62), -1, *range(len(texts) - 4), 2**63 - 1]
    rows = sorted(
        [*zip(doc_ids, texts), (20, texts[23])], key=lambda row: doc_ids.index(row[0])
    )
    encoded = reference_token_ids(
        Tokenizer.from_file(byte_bpe), [text for _, text in rows]
    )
    ids = [[*token_ids, end_id] for token_ids in encoded]

    corpus_df = with_conflicting_columns(make_documents(spark, rows), "key", "part")
    write_token_files(corpus_df, str(tmp_path), byte_bpe, end_id, part_bytes=30_000)
    part_files = sorted(tmp_path.glob("*.tokens"))
    assert len(part_files) > 2
    assert np.concatenate(
        [np.memmap(path, kind) for path in part_files]
    ).tolist() == sum(ids, [])
    lengths = [
        np.diff(np.memmap(path.with_suffix(".offsets"), "<u8")) for path in part_files
    ]
    assert np.concatenate(lengths).tolist() == list(map(len, ids))

    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, ids)
    ]
    assert values(read_token_files(spark, str(tmp_path))) == expected


def test_rejects_existing_output_and_truncated_files(spark, tmp_path, byte_bpe):
    corpus_df = make_documents_from_texts(spark, ["one two three"])
    write_token_files(corpus_df, str(tmp_path), byte_bpe, 2)
    with pytest.raises(FileExistsError):
        write_token_files(corpus_df, str(tmp_path), byte_bpe, 2)
    [part_file] = tmp_path.glob("*.tokens")
    part_file.write_bytes(part_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="do not fit together"):
        read_token_files(spark, str(tmp_path)).collect()


def test_job_output_matches_reference_tokenizer(spark, sample_data, byte_bpe):
    corpus = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    columns = corpus.sort_by("doc_id").to_pydict()
    encoded = reference_token_ids(Tokenizer.from_file(byte_bpe), columns["text"])
    ids = [np.array([*token_ids, 2], "<u4") for token_ids in encoded]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(
        zip(columns["doc_id"], offsets, map(len, ids), map(zlib.crc32, ids))
    )
    assert values(jobs.token_id_files(spark, str(sample_data / "sf0.001"))) == expected
