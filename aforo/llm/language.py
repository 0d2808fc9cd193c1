"""Language identification using the cross-entropy of per-language character n-gram models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    reverse,
    xxhash64,
)

from aforo.llm.arrays import (
    factorize,
    offsets_to_row_indices,
    row_sums,
    to_struct_array,
)
from aforo.llm.byte_network import sigmoid
from aforo.llm.kneser_ney import KneserNey, hash_character_ngrams
from aforo.llm.tasks import Batches, map_batches, text, iter_text_batches, with_fields
from aforo.operators.checkpoints import checkpointed, measured
from aforo.operators.ordering import top_k

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, lang_bits double, lang_score double, lang_rejected boolean"
)

# Hold out every fifth sampled text of each language for calibration.
_CALIBRATING = 5

# Extra candidates on top of 2x oversampling, so sampling variance does not underfill small samples.
_OVERSAMPLE_MARGIN = 50


class LanguageModels(NamedTuple):
    """Per-language models and a logistic curve that maps cross-entropy to a confidence score.

    ``usual_bits`` is each language's median cross-entropy on held-out texts. ``curve`` holds the
    slope and intercept applied to the cross-entropy in excess of that median.
    """

    names: list[str]
    models: list[KneserNey]
    usual_bits: np.ndarray
    curve: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol by text and language, and a mask of texts that have symbols."""
        ngrams, offsets = hash_character_ngrams(texts)
        unique_ngrams, codes = factorize(ngrams)
        lengths = np.diff(offsets)
        bits = np.zeros((len(texts), len(self.models)))
        for i, model in enumerate(self.models):
            bits[:, i] = row_sums(model.bits(unique_ngrams).take(codes), offsets)
        return bits / np.maximum(lengths, 1)[:, None], lengths > 0

    def identify(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        if not self.models:
            defaults = {"lang_pred": UNDETERMINED, "lang_bits": None, "lang_score": 0.0}
            return pa.array([defaults | {"lang_rejected": True}] * len(texts))
        bits, has_letter = self.cross_entropies(texts)
        best = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        scores = has_letter * sigmoid(
            np.polyval(self.curve, min_bits - self.usual_bits[best])
        )
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.names]).take(
                has_letter * (best + 1)
            ),
            lang_bits=pa.array(min_bits, mask=~has_letter),
            lang_score=scores,
            lang_rejected=~has_letter | (scores < min_score),
        )


def fit_language_models(
    documents: DataFrame,
    sample_rows: int = 1000,
    max_languages: int = 500,
    max_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Train models that predict ``lang`` from ``text``.

    Samples the full text of the ``sample_rows`` documents with the lowest id hashes per language,
    after deduplication. Rows with a null ``lang`` or no letters do not contribute to training.
    Raises ValueError if there are more than ``max_languages`` languages. Only the ``max_ngrams``
    most frequent sampled n-grams are kept across all models, which bounds the broadcast size.

    Rejection is calibrated by Platt scaling on a held-out part of the sample. A text's lowest
    cross-entropy is a positive example (known language). Its second lowest, and the lowest for
    the reversed text, are negative examples (unknown language). If the sample is too small for a
    holdout set, no text that contains a letter is rejected.
    """
    sample = _sample_by_language(documents, sample_rows, max_languages)
    is_held_out = col("rank") % _CALIBRATING == 0
    counts = map_batches(
        sample.filter(~is_held_out), _count_ngrams, "lang string, gram long, uses long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    top_ngrams = (
        totals.orderBy(desc("uses"), "lang", "gram").limit(max_ngrams).toArrow()
    )

    list_aggs = [("gram", "list"), ("uses", "list")]
    by_lang = (
        top_ngrams.group_by("lang", use_threads=False)
        .aggregate(list_aggs)
        .sort_by("lang")
    )
    models = [
        KneserNey(
            ngrams.values.to_numpy().view(np.uint64), frequencies.values.to_numpy()
        )
        for ngrams, frequencies in zip(by_lang["gram_list"], by_lang["uses_list"])
    ]
    uncalibrated = LanguageModels(
        by_lang["lang"].to_pylist(), models, np.zeros(len(models)), np.zeros(2)
    )
    return (
        _calibrate_models(uncalibrated, sample.filter(is_held_out))
        if models
        else uncalibrated
    )


def with_language(
    documents: DataFrame, models: LanguageModels, min_score: float = 0.1
) -> DataFrame:
    """Add language predictions based only on each document's full text, without a shuffle.

    - ``lang_pred``: the language with the lowest cross-entropy, with ties broken by name
    - ``lang_bits``: that cross-entropy, in bits per symbol
    - ``lang_score``: the calibrated probability that the text is in that language rather than an
      unknown one, assuming equal priors
    - ``lang_rejected``: whether the score is below ``min_score``

    If the text is null or has no letters, or no models were trained, the values are ``und``,
    null, 0 and true.
    """
    broadcast_models = documents.sparkSession.sparkContext.broadcast(models)
    return with_fields(
        documents,
        text(),
        lambda texts: broadcast_models.value.identify(texts, min_score),
        _PREDICTION_SCHEMA,
    )


def _sample_by_language(
    documents: DataFrame, sample_rows: int, max_languages: int
) -> DataFrame:
    """Return a stratified sample with columns ``lang``, ``rank`` and ``text``.

    Rows are selected without reading their text. Approximate counts set a hash threshold for each
    language, so only about twice the sample size is shuffled and ranked, however common it is.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), xxhash64("doc_id").alias("draw"), text()
    )
    fraction = (2 * sample_rows + _OVERSAMPLE_MARGIN) / approx_count_distinct("draw")
    fractions = measured(labelled.groupBy("lang").agg(fraction.alias("share")))
    if fractions.rows > max_languages:
        raise ValueError(
            f"lang has {fractions.rows} values; max_languages is {max_languages}"
        )
    candidates = (
        labelled.join(broadcast(fractions.frame), "lang")
        .filter(col("draw") / 2.0**64 + 0.5 <= col("share"))
        .select("lang", "draw")
    )
    sampled_keys = top_k(
        candidates.distinct(), ["lang"], ["draw"], sample_rows, "rank"
    ).drop("rank")
    texts = labelled.join(broadcast(sampled_keys), ["lang", "draw"]).distinct()
    return checkpointed(
        top_k(texts, ["lang"], ["draw", "text"], sample_rows, "rank").drop("draw")
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in iter_text_batches(batches):
        ngrams, offsets = hash_character_ngrams(batch["text"])
        languages = (
            batch["lang"].dictionary_encode().take(offsets_to_row_indices(offsets))
        )
        occurrences = pa.table({"lang": languages, "gram": ngrams.view(np.int64)})
        counts = occurrences.group_by(["lang", "gram"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        columns = [
            counts["lang"].cast(pa.string()),
            counts["gram"],
            counts["count_all"],
        ]
        yield from pa.table(columns, ["lang", "gram", "uses"]).to_batches()


def _calibrate_models(
    uncalibrated: LanguageModels, held_out: DataFrame
) -> LanguageModels:
    broadcast_models = held_out.sparkSession.sparkContext.broadcast(uncalibrated)

    def build_examples(batches: Batches) -> Batches:
        for batch in iter_text_batches(batches):
            for column, rank in (("text", 0), ("text", 1), ("mirrored", 0)):
                bits, has_letter = broadcast_models.value.cross_entropies(batch[column])
                if rank < bits.shape[1]:
                    yield pa.record_batch(
                        {
                            "known": np.full(len(bits), (column, rank) == ("text", 0)),
                            "language": bits.argsort(axis=1)[:, rank],
                            "bits": np.sort(bits, axis=1)[:, rank],
                        }
                    ).filter(has_letter)

    texts = held_out.select("text", reverse("text").alias("mirrored"))
    examples = map_batches(
        texts, build_examples, "known boolean, language long, bits double"
    ).toArrow()
    is_known, language, bits = (
        column.to_numpy() for column in examples.sort_by("bits").columns
    )
    if not is_known.any():
        return uncalibrated
    bits_by_lang = (
        bits[is_known & (language == i)] for i in range(len(uncalibrated.models))
    )
    medians = np.array(
        [np.median(group if len(group) else bits[is_known]) for group in bits_by_lang]
    )
    return uncalibrated._replace(
        usual_bits=medians, curve=_fit_platt_scaling(bits - medians[language], is_known)
    )


def _fit_platt_scaling(excess_bits: np.ndarray, is_known: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression with Platt's soft targets by Newton's method."""
    class_sizes = np.where(is_known, is_known.sum(), (~is_known).sum())
    targets = np.where(is_known, class_sizes + 1, 1) / (class_sizes + 2)
    weights = 1 / class_sizes
    features = np.vander(excess_bits, 2)
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * fitted * (1 - fitted)
        ) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (fitted - targets))
        )
    return coefficients
