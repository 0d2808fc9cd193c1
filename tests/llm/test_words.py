from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aforo.llm.shingles import compute_shingle_sets
from aforo.llm.tasks import slice_by_size
from aforo.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.corpus import plain_words, spaced_words

text_batches = st.lists(
    st.none() | st.text("aAbÉé1_. \n\x0b\x1c 😀", max_size=30), max_size=6
)
quick_settings = settings(deadline=None, database=None)


@quick_settings
@given(text_batches)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    for separators, reference_split in [
        (WHITE_SPACE, spaced_words),
        (NOT_ALPHANUMERIC, plain_words),
    ]:
        words = split_words(sliced, separators)
        decoded = [word.decode() for word in words.spellings.to_pylist()]
        assert [decoded[start:end] for start, end in pairwise(words.offsets)] == list(
            map(reference_split, texts)
        )


@quick_settings
@given(text_batches, st.integers(1, 4))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), width)
    hashes_by_doc = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    shingles_by_doc = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    assert hashes_by_doc == [sorted(set(doc_hashes)) for doc_hashes in hashes_by_doc]
    assert [len({*a} & {*b}) for a in hashes_by_doc for b in hashes_by_doc] == [
        len(a & b) for a in shingles_by_doc for b in shingles_by_doc
    ]


@quick_settings
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes):
    batches = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, np.int64), 10)
    ]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) < 10 for batch in batches
    )
