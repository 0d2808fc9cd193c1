import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from aforo.llm import jobs
from aforo.llm.kneser_ney import ORDER, KneserNey, hash_character_ngrams
from aforo.llm.language import fit_language_models, with_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import table, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def extract_char_ngrams(text: str | None) -> list[str]:
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text or "")
    padded = " " * (ORDER - 1) + re.sub(" +", " ", letters).lstrip()
    return [padded[end - ORDER : end] for end in range(ORDER, len(padded) + 1)]


def reference_ngram_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = min(
        0.9,
        max(
            0.1,
            count_of_counts[1] / max(1, count_of_counts[1] + 2 * count_of_counts[2]),
        ),
    )
    if not context_counts:
        return lower_order_prob
    return (
        max(0, counts[ngram] - discount)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(0)
    langs = ["ka", "gr"] * 150
    rows = [
        (doc_id, prose(rng, 5 + doc_id % 90, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [(None, text, "ka") for text in EDGE_CASE_TEXTS] + [
        (999, prose(rng, 99, "ру"), None)
    ]
    rows += [(1000, "123", "digits"), *rows[:20]]
    return fit_language_models(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "rank", "draw")
    )


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    rng = random.Random(1)
    training_texts = [prose(rng, 150), "Ab"]
    texts = [prose(rng, 9), prose(rng, 5, "gr"), *EDGE_CASE_TEXTS]
    model = KneserNey(
        *np.unique(
            hash_character_ngrams(pa.array(training_texts))[0], return_counts=True
        )
    )
    counts = Counter(
        ngram for text in training_texts for ngram in extract_char_ngrams(text)
    )

    ngram_hashes, offsets = hash_character_ngrams(pa.array(texts))
    assert np.diff(offsets).tolist() == [
        len(extract_char_ngrams(text)) for text in texts
    ]
    assert model.bits(ngram_hashes) == pytest.approx(
        [
            -math.log2(reference_ngram_probability(counts, ngram))
            for text in texts
            for ngram in extract_char_ngrams(text)
        ]
    )
    for context in ngram_hashes[::20] >> 16 << 16:
        continuations = context + np.arange(2**16, dtype=np.uint64)
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, languages):
    rng = random.Random(2)
    langs = ["ka", "gr", "ру"] * 30
    texts = [prose(rng, rng.randint(5, 60), lang) for lang in langs]
    texts.append("quick brown foxes jump over lazy dogs while we watch them")
    result_df = with_language(make_documents_from_texts(spark, texts), languages)
    predictions = values(result_df, "doc_id", "lang_pred", "lang_rejected")
    assert languages.names == ["gr", "ka"]
    accepted = [None if rejected else lang for _, lang, rejected in predictions]
    assert accepted == ["ka", "gr", None] * 30 + [None]


def test_prediction_does_not_truncate_long_text(languages):
    rng = random.Random(3)
    text = f"{prose(rng, 10_000, 'ka')} {prose(rng, 90_000, 'gr')}"
    assert languages.identify(pa.array([text]), 0.1).field("lang_pred").to_pylist() == [
        "gr"
    ]


def test_only_texts_without_letters_are_undetermined(spark, languages):
    result_df = with_language(
        with_conflicting_columns(
            make_documents_from_texts(spark, EDGE_CASE_TEXTS), "lang_pred"
        ),
        languages,
    )
    output_columns = ["lang_pred", "lang_bits", "lang_score", "lang_rejected"]
    for text, *prediction in values(result_df, "text", *output_columns):
        if any(map(str.isalpha, text or "")):
            assert prediction[0] in languages.names and 0 <= prediction[2] <= 1
        else:
            assert prediction == ["und", None, 0, True]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(1, "ab", None)], ("und", True)),
        ([(1, "ab", "y"), (2, "ab", "x")], ("x", False)),
    ],
)
def test_handles_unlabelled_corpus_and_tied_scores(spark, rows, expected):
    result_df = with_language(
        make_documents_from_texts(spark, ["ab"]),
        fit_language_models(table(spark, rows, DOCUMENTS_SCHEMA)),
    )
    assert values(result_df, "lang_pred", "lang_rejected") == [expected]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_models(
            table(spark, [(1, "a", "x"), (2, "b", "y")], DOCUMENTS_SCHEMA),
            max_languages=1,
        )


def test_job_has_high_accuracy_and_low_rejection_rate_on_held_out_documents(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    docs_df = jobs.read_table(spark, data_dir, "documents")
    result_df = jobs.language_id(spark, data_dir).join(docs_df, "doc_id")
    metrics = expr("avg(int(lang = lang_pred))"), expr("avg(int(rejected))")
    accuracy, rejection_rate = result_df.filter("held_out").agg(*metrics).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.02
