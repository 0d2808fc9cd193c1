"""License detection using an exact set-containment join between text blocks and templates.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008). The first pass sorts the template words by
ascending corpus frequency. The second compares a block with a template only if it contains one of
the template's rarest words (prefix filter), has enough words (length filter), and has enough of
them remaining after that one (positional filter). The filters produce no false negatives. The
templates are passed as an argument and sent to every task, so the documents are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aforo.llm.arrays import (
    to_list_array,
    row_indices_to_offsets,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    index_in,
    concat_ranges,
    row_sums,
    to_struct_array,
)
from aforo.llm.license_templates import PHRASES, TEMPLATES
from aforo.llm.tasks import Batches, map_batches, text, iter_text_batches, with_fields
from aforo.llm.words import NOT_ALPHANUMERIC, split_words

LicensePatterns = Mapping[str, Sequence[str]]

_MATCHES_TYPE = "array<struct<label: string, start: long, end: long, score: double>>"
_RESULT_SCHEMA = f"n_words long, phrases {_MATCHES_TYPE}, blocks {_MATCHES_TYPE}"
_MATCH_SCHEMA = pa.schema(
    {
        "row": "int64",
        "label": "string",
        "start": "int64",
        "end": "int64",
        "score": "double",
    }
)


def with_licenses(
    documents: DataFrame,
    templates: LicensePatterns = TEMPLATES,
    phrases: LicensePatterns = PHRASES,
    containment: float = 0.85,
) -> DataFrame:
    """Add ``n_words`` and two arrays of matches, ``phrases`` and ``blocks``, sorted by position.

    Words are runs of letters and digits, with A-Z lowercased. Each match has a ``label``, a word
    range ``[start, end)`` and a ``score``. ``phrases`` holds every exact phrase match, with a
    score of 1. ``blocks`` holds every block that contains a fraction of at least ``containment``
    of a template's distinct words, with the matched fraction as its score.

    For a template of up to ``s`` words, where ``s`` is a power of two, blocks are sliding windows
    of ``2 * s`` words with stride ``s``. Some block therefore covers the whole notice regardless
    of line breaks, while widely separated words cannot form a match. A text with no words has no
    matches, and a template or phrase with no words raises ValueError.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and not above 1")
    vocabulary = _sort_words_by_frequency(
        documents, [*_tokenize_patterns(templates), *_tokenize_patterns(phrases)]
    )
    exact_patterns = [
        _LicensePattern(label, index_in(words, vocabulary))
        for label, words in _tokenize_patterns(phrases)
    ]
    fuzzy_patterns = [
        _LicensePattern(label, index_in(words, vocabulary))
        for label, words in _tokenize_patterns(templates)
    ]
    threshold = Fraction(str(containment))

    def scan(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        batch = _WordBatch(index_in(words.spellings, vocabulary), words.offsets)
        blocks = {
            stride: _Blocks(batch, stride)
            for stride in {pattern.stride for pattern in fuzzy_patterns}
        }
        block_matches = [
            blocks[pattern.stride].containing(pattern, threshold)
            for pattern in fuzzy_patterns
        ]
        return to_struct_array(
            n_words=batch.lengths,
            phrases=_group_matches_by_row(
                [batch.occurrences(pattern) for pattern in exact_patterns], len(texts)
            ),
            blocks=_group_matches_by_row(block_matches, len(texts)),
        )

    return with_fields(documents, text(), scan, _RESULT_SCHEMA)


def _tokenize_patterns(patterns: LicensePatterns) -> list[tuple[str, pa.Array]]:
    labels = [label for label, texts in patterns.items() for _ in texts]
    texts = pa.array(
        [pattern for texts in patterns.values() for pattern in texts], pa.string()
    )
    words = split_words(texts, NOT_ALPHANUMERIC)
    if not np.diff(words.offsets).all():
        raise ValueError("every template and phrase needs at least one word")
    return [
        (label, words.spellings[a:b])
        for label, (a, b) in zip(labels, pairwise(words.offsets))
    ]


def _sort_words_by_frequency(
    documents: DataFrame, patterns: list[tuple[str, pa.Array]]
) -> pa.Array:
    """Return the distinct words of ``patterns`` sorted by ascending frequency in ``documents``."""
    vocabulary = pa.chunked_array(
        [words for _, words in patterns], pa.large_binary()
    ).unique()

    def count_words(batches: Batches) -> Batches:
        frequencies = np.zeros(len(vocabulary), np.int64)
        for batch in iter_text_batches(batches):
            word_ids = index_in(
                split_words(batch["text"], NOT_ALPHANUMERIC).spellings, vocabulary
            )
            frequencies += np.bincount(
                word_ids[word_ids >= 0], minlength=len(frequencies)
            )
        yield pa.record_batch(
            {"word": np.arange(len(frequencies)), "uses": frequencies}
        )

    counts = map_batches(documents.select(text()), count_words, "word long, uses long")
    totals = counts.groupBy("word").sum("uses").toDF("word", "uses").toArrow()
    order = totals.sort_by([("uses", "ascending"), ("word", "ascending")])["word"]
    return vocabulary.take(order.combine_chunks())


class _LicensePattern(NamedTuple):
    """A template or phrase, with its words encoded as global frequency ranks."""

    label: str
    ranks: np.ndarray

    @property
    def stride(self) -> int:
        return 1 << (len(self.ranks) - 1).bit_length()

    def found(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
    ):
        return pa.table(
            [rows, pa.repeat(self.label, len(rows)), starts, ends, scores],
            _MATCH_SCHEMA,
        )


class _WordBatch:
    """A batch's words, filtered to the pattern vocabulary. Other words cannot affect overlap."""

    def __init__(self, ranks: np.ndarray, offsets: np.ndarray):
        known_indices = np.flatnonzero(ranks >= 0)
        self.lengths = np.diff(offsets)
        self.ranks = ranks[known_indices].astype(np.int64)
        self.rows = offsets_to_row_indices(np.searchsorted(known_indices, offsets))
        self.positions = known_indices - offsets[self.rows]

    def occurrences(self, phrase: _LicensePattern) -> pa.Table:
        last = len(phrase.ranks) - 1
        indices = np.flatnonzero(
            self.ranks[: max(0, len(self.ranks) - last)] == phrase.ranks[0]
        )
        for offset, rank in enumerate(phrase.ranks):
            indices = indices[self.ranks[indices + offset] == rank]
        indices = indices[self.rows[indices + last] == self.rows[indices]]
        indices = indices[
            self.positions[indices + last] == self.positions[indices] + last
        ]
        starts = self.positions[indices]
        return phrase.found(
            self.rows[indices], starts, starts + last + 1, np.ones(len(indices))
        )


class _Blocks:
    """Overlapping blocks of a given size, each stored as a sorted set of word ranks."""

    def __init__(self, batch: _WordBatch, stride: int):
        counts = np.maximum(1, (batch.lengths - 1) // stride)
        row_offsets = lengths_to_offsets(counts)
        self.rows = offsets_to_row_indices(row_offsets)
        self.starts = concat_ranges(0, counts) * stride
        self.ends = np.minimum(self.starts + 2 * stride, batch.lengths[self.rows])

        # Each word is in the first half of one block and the second half of the previous block.
        block_index = batch.positions // stride
        packed = (row_offsets[batch.rows] + block_index) << 32 | batch.ranks
        halves = packed[block_index < counts[batch.rows]], packed[block_index > 0] - (
            1 << 32
        )
        entries = np.sort(np.concatenate(halves))
        entries = entries[is_run_start(entries)]
        self.owners = entries >> 32
        self.ranks = entries.astype(np.int32)
        self.offsets = lengths_to_offsets(
            np.bincount(self.owners, minlength=len(self.rows))
        )
        self.sizes = np.diff(self.offsets)

    def containing(self, template: _LicensePattern, threshold: Fraction) -> pa.Table:
        template_ranks = np.unique(template.ranks)
        min_overlap = math.ceil(threshold * len(template_ranks))

        prefix_hits = np.flatnonzero(
            np.isin(self.ranks, template_ranks[: len(template_ranks) - min_overlap + 1])
        )
        first_hits = prefix_hits[is_run_start(self.owners[prefix_hits])]
        length_filtered = first_hits[self.sizes[self.owners[first_hits]] >= min_overlap]
        remaining = self.offsets[self.owners[length_filtered] + 1] - length_filtered
        candidates = length_filtered[remaining >= min_overlap]
        remaining = remaining[remaining >= min_overlap]

        in_template = np.isin(
            self.ranks[concat_ranges(candidates, remaining)], template_ranks
        )
        overlaps = row_sums(in_template, lengths_to_offsets(remaining))
        blocks = self.owners[candidates[overlaps >= min_overlap]]
        scores = overlaps[overlaps >= min_overlap] / len(template_ranks)
        return template.found(
            self.rows[blocks], self.starts[blocks], self.ends[blocks], scores
        )


def _group_matches_by_row(matches: list[pa.Table], num_rows: int) -> pa.ListArray:
    sort_keys = [(name, "ascending") for name in ("row", "start", "end", "label")]
    table = pa.concat_tables([_MATCH_SCHEMA.empty_table(), *matches]).sort_by(sort_keys)
    fields = {name: table[name].combine_chunks() for name in _MATCH_SCHEMA.names[1:]}
    return to_list_array(
        to_struct_array(**fields),
        row_indices_to_offsets(table["row"].to_numpy(), num_rows),
    )
