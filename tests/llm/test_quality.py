"""Quality classifier tests. The low-quality text in this module is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aforo.llm import jobs
from aforo.llm.byte_network import STRIDE, WINDOW_SIZE, ByteNetwork, chunk_texts, train
from aforo.llm.quality import fit_quality_model, with_quality_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import get_query_plan, table, values

LABELS_SCHEMA = "doc_id long, quality int"


def make_labeled_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(i % 3 > 0) for i in range(count)]
    return [
        (prose if label else junk)(rng, rng.randint(40, 200)) for label in labels
    ], labels


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    texts, labels = make_labeled_examples(0, 400)
    return fit_quality_model(
        make_documents_from_texts(spark, texts),
        table(spark, enumerate(labels), LABELS_SCHEMA),
        steps=300,
    )


@pytest.mark.parametrize("length", [0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 1000])
def test_chunks_cover_every_window(length):
    text = random.Random(length).randbytes(length)
    symbols, weights, offsets = chunk_texts(pa.array([b"before", text, b"after"]))
    text_slice = slice(*offsets[1:3])
    windows = [
        tuple(chunk[i : i + WINDOW_SIZE])
        for chunk in symbols[text_slice]
        for i in range(STRIDE)
    ]
    padded = [*text, *[256] * WINDOW_SIZE]
    assert windows[:length] == [
        tuple(padded[i : i + WINDOW_SIZE]) for i in range(length)
    ]
    assert weights[text_slice].sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    texts, labels = make_labeled_examples(1, 6)
    texts = pa.array([text[: 2 * STRIDE].ljust(2 * STRIDE) for text in texts])
    labels = np.array(labels)
    symbols, _, offsets = chunk_texts(texts)
    base_model = ByteNetwork(
        *(layer.astype(float) for layer in train(symbols, offsets, labels, 5, 0))
    )

    def loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, grad in base_model.gradient(symbols, labels)._asdict().items():
        step = 1e-7 * np.random.default_rng(0).normal(size=grad.shape)
        layer = getattr(base_model, name)
        model_plus, model_minus = (
            base_model._replace(**{name: layer + delta}) for delta in (step, -step)
        )
        assert loss(model_plus) - loss(model_minus) == pytest.approx(
            2 * (grad * step).sum(), 1e-3, 1e-15
        )


def test_classifies_unseen_junk_and_prose(spark, network):
    texts, labels = make_labeled_examples(2, 300)
    scored_df = with_quality_score(make_documents_from_texts(spark, texts), network)
    scores = values(scored_df, "doc_id", "quality_score")
    correct = [(score >= 0.3) == labels[doc_id] for doc_id, score in scores]
    assert sum(correct) >= 0.97 * len(correct)


def test_long_text_is_scored_without_truncation(network):
    rng = random.Random(3)
    clean_text = prose(rng, 10_000)
    noisy_suffix = prose(rng, 90_000).upper().replace(" ", "!! ")
    clean_score, noisy_score = network.probabilities(
        pa.array([clean_text, clean_text + noisy_suffix])
    )
    assert noisy_score < 0.3 < clean_score


def test_edge_case_rows_are_scored_once_in_a_single_pass(spark, network):
    null_id_df = make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    corpus_df = with_conflicting_columns(null_id_df, "quality_score")
    scored_df = with_quality_score(corpus_df, network).filter(
        "quality_score BETWEEN 0 AND 1"
    )
    scores = values(scored_df, "text", F.round("quality_score", 5))
    assert len(scores) == 2 * len(set(scores)) == 2 * len(EDGE_CASE_TEXTS)
    assert dict(scores)[None] == dict(scores)[""]
    assert get_query_plan(scored_df).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "labels, score",
    [([], 1 / 2), ([(0, 1), (1, None), (None, 0), (9, 0), (1, 7)], 2 / 3)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    corpus_df = make_documents_from_texts(spark, ["one", "two"])
    network = fit_quality_model(corpus_df, table(spark, labels, LABELS_SCHEMA))
    assert network.probabilities(pa.array(["one", ""])) == pytest.approx([score] * 2)


def test_fit_is_independent_of_partitioning(spark):
    texts, labels = make_labeled_examples(4, 60)
    corpus_df, labels = make_documents_from_texts(spark, texts), table(
        spark, enumerate(labels), LABELS_SCHEMA
    )
    model_a, model_b = (
        fit_quality_model(corpus_df.repartition(n), labels, 40, steps=10)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, model_a, model_b))


def test_job_is_accurate_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scored_df = jobs.quality_classifier(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    pairs = values(labeled_df, "predicted", "quality")
    assert len(pairs) > 50 and sum(a == b for a, b in pairs) >= 0.95 * len(pairs)
