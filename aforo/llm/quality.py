"""Quality classifier trained on a bounded sample of labelled texts and applied to full texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from aforo.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
    to_byte_buffers,
)
from aforo.llm.byte_network import STRIDE, WINDOW_SIZE, ByteNetwork, chunk_texts, train
from aforo.llm.tasks import select_id_and_text, text, with_fields

_CHUNK_SYMBOLS = STRIDE + WINDOW_SIZE - 1
_CHUNK_BYTES = 2 * _CHUNK_SYMBOLS


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_chunks: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier for ``labels.quality`` on the texts joined by ``doc_id``.

    Samples the ``sample_rows`` labelled documents with the lowest id hashes. Each contributes up
    to ``sample_chunks`` evenly spaced chunks, so at most ``200 * sample_rows * sample_chunks``
    bytes are collected to the driver. Null labels, labels other than 0 or 1, and rows with a null
    id are ignored. If a document has several labels, the lowest is used. Unless both classes are
    present, the model predicts the smoothed positive rate for every text (0.5 with no labels).
    """
    valid_labels = labels.filter(col("quality").cast("double").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(sample_rows)
    )

    def select_chunks(texts: pa.Array) -> pa.StructArray:
        symbols, _, offsets = chunk_texts(texts)
        counts = np.diff(offsets)
        num_sampled = np.minimum(counts, sample_chunks)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(num_sampled))
        chunk_indices = offsets[doc_indices] + (
            2 * concat_ranges(0, num_sampled) + 1
        ) * counts[doc_indices] // (2 * num_sampled[doc_indices])
        return to_struct_array(
            chunks=from_byte_buffers(
                symbols[chunk_indices], lengths_to_offsets(num_sampled) * _CHUNK_BYTES
            )
        )

    labelled = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    sample = (
        with_fields(labelled, col("text"), select_chunks, "chunks binary")
        .select("doc_id", "label", "chunks")
        .distinct()
        .orderBy("doc_id", "chunks")
        .limit(sample_rows)
        .toArrow()
    )
    data, byte_offsets = to_byte_buffers(sample["chunks"].combine_chunks())
    symbols = data.view(np.int16).reshape(-1, _CHUNK_SYMBOLS)
    return train(
        symbols, byte_offsets // _CHUNK_BYTES, sample["label"].to_numpy(), steps, seed
    )


def with_quality_score(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, based only on the full text.

    Null text is scored as an empty string. No shuffle is required.
    """

    def score(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(quality_score=model.probabilities(texts))

    return with_fields(documents, text(), score, "quality_score double")
