"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import random
from itertools import groupby

import pytest

from aforo.llm import jobs
from aforo.llm.decontamination import with_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    make_documents,
    make_documents_from_texts,
    plain_words,
    prose,
    with_conflicting_columns,
    find_word_matches,
)
from tests.support import assert_same_rows, get_query_plan, table, values

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    matches = find_word_matches(text)
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None})), spans


@pytest.mark.parametrize("max_bytes", [2**20, 600])
@pytest.mark.parametrize("vocabulary, window", [(5, 4), (400, 2)])
def test_hits_items_and_spans_match_brute_force(spark, vocabulary, window, max_bytes):
    rng = random.Random(0)

    def make_sentence(length: int) -> str:
        words = (
            f"{rng.choice('wW')}é{rng.randrange(vocabulary)}" for _ in range(length)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(i % 12, make_sentence(rng.randint(2, 14))) for i in range(30)]
    items += [
        (40, None),
        (41, "?!"),
        (42, "X"),
        (None, "Straße"),
        (43, items[0][1]),
        items[1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(8000),
        items[3][1],
        *[make_sentence(length) for length in range(40)],
    ]
    docs_df = make_documents_from_texts(spark, texts)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result_df = with_contamination(docs_df, benchmark_df, window, max_bytes)
    assert values(result_df.drop("text")) == [
        (doc_id, *reference_contamination(text, items, window))
        for doc_id, text in enumerate(texts)
    ]


def test_span_offsets_index_into_original_text(spark):
    question = "which of these ten made up words comes last in line"
    passage = "WHICH of these, ten (made-up) words\ncomes last in line"
    text = f"😀 {prose(random.Random(0), 50_000, 'ру')} … {passage}? ü"
    docs_df = with_conflicting_columns(
        make_documents_from_texts(spark, [text, question.rsplit(" ", 2)[0]]),
        "spans",
        "_result",
    )
    result_df = with_contamination(docs_df, table(spark, [(7, question)], ITEMS_SCHEMA))
    (_, [(start, end)], passthrough_value), (_, clean_doc_spans, _) = values(
        result_df, "doc_id", "spans", "_result"
    )
    assert (text[start:end], passthrough_value, clean_doc_spans) == (
        passage,
        "mine",
        [],
    )


def test_empty_benchmark_produces_no_hits(spark):
    docs_df = make_documents_from_texts(spark, ["a b"])
    assert values(with_contamination(docs_df, table(spark, [], ITEMS_SCHEMA))) == [
        (0, "a b", 2, 0, [], [])
    ]


def test_merges_spans_across_benchmark_chunks(spark, either_route):
    benchmark_df = table(spark, [(1, "a b c"), (2, "b"), (10, "d")], ITEMS_SCHEMA)
    rows = [
        (1, "A b c, d x d"),
        (1, "A b c, d x d"),
        (1, "x"),
        (None, "b"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "_digest", "_found", "words"
    )
    result_df = with_contamination(docs_df, benchmark_df, max_bytes=1)
    assert result_df.columns == with_contamination(docs_df, benchmark_df).columns
    assert_same_rows(
        values(result_df, "doc_id", "_digest", "n_words", "n_hit", "item_ids", "spans"),
        [
            *[(1, "mine", 6, 5, ["1", "10", "2"], [(0, 8), (11, 12)])] * 2,
            (1, "mine", 1, 0, [], []),
            (None, "mine", 1, 1, ["2"], [(0, 1)]),
            (None, "mine", 0, 0, [], []),
        ],
    )


@pytest.mark.parametrize("texts", [[], ["clean"]])
def test_chunked_benchmark_handles_no_matches(spark, texts):
    result_df = with_contamination(
        make_documents_from_texts(spark, texts),
        table(spark, [(1, "a")], ITEMS_SCHEMA),
        max_bytes=1,
    )
    assert values(result_df, "text", "n_hit", "spans") == [
        (text, 0, []) for text in texts
    ]


def test_job_matches_reference_sql_without_shuffle(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    result_df = jobs.benchmark_decontamination(spark, data_dir)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and not result_df.filter("contaminated").isEmpty()
    )
    assert_matches_reference_sql(result_df, "benchmark_overlap", data_dir)
