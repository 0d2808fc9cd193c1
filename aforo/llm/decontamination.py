"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

The automaton indexes every window of every normalised question and answer. It uses one symbol per
word rather than per character, which cuts both its size and the scan length several times over.
Different words can map to the same symbol, so each match is verified against the actual words.
Documents are scanned in a single pass with no shuffle.

If the automaton would not fit in a worker's memory, the benchmark is partitioned and the documents
are scanned once per partition. Only the matches are shuffled for merging; the result is the same.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from aforo.llm.arrays import index_in, to_byte_buffers
from aforo.llm.tasks import text, with_fields
from aforo.llm.words import NOT_ALPHANUMERIC, split_words
from aforo.operators.checkpoints import checkpointed, measured
from aforo.operators.frames import union_by_name, unique_column_name
from aforo.operators.joins import lookup_join
from aforo.operators.ordering import with_running_total

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_PARTIAL_RESULT_SCHEMA = (
    f"item_ids array<string>, spans {_SPANS_TYPE}, words array<array<long>>"
)

# Automaton nodes search their children linearly, so keep the alphabet small.
_SYMBOLS = 63


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, with A-Z lowercased. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the count covered by matching windows
    - ``item_ids``: the ids of the matching items, as sorted distinct strings
    - ``spans``: the matched passages, as character offsets ``[start, end)`` into the original text

    A question and its answers may be separate rows with the same ``item_id``. An item with no words
    matches nothing. An item with a null id still matches, but is omitted from ``item_ids``.

    The benchmark's size is computed first, and it is broadcast in partitions that exceed
    ``max_bytes`` by at most one item. An automaton takes about 100 times the bytes of its items.
    """
    if window < 1 or max_bytes < 1:
        raise ValueError("window and max_bytes must be positive")
    items = measured(benchmark.select(col("item_id").cast("string"), text()))
    if items.bytes <= max_bytes:
        return _scan_documents(documents, items.frame, window, _RESULT_SCHEMA)

    digest_column = unique_column_name("_digest", documents)
    match_column = unique_column_name("_found", documents)
    partitions = _partition_benchmark(items.frame, max_bytes)
    matches = _merge_matches(
        union_by_name(
            _find_matches(documents, partition, window) for partition in partitions
        )
    )
    baseline = _scan_documents(
        documents, items.frame.limit(0), window, _RESULT_SCHEMA
    ).withColumn(digest_column, _digest())
    joined = lookup_join(
        baseline, matches.toDF(digest_column, match_column), [digest_column], "left"
    )
    updates = {
        name: coalesce(col(match_column)[name], name)
        for name in ("n_hit", "item_ids", "spans")
    }
    return joined.withColumns(updates).drop(digest_column, match_column)


def _scan_documents(
    documents: DataFrame, items: DataFrame, window: int, schema: str
) -> DataFrame:
    scanner = documents.sparkSession.sparkContext.broadcast(
        _BenchmarkScanner(items.toArrow(), window)
    )
    return with_fields(
        documents, text(), lambda texts: scanner.value.scan(texts), schema
    )


def _partition_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    size = octet_length("text") + zeroifnull(octet_length("item_id")) + 1
    cumulative = with_running_total(items.distinct(), [], items.columns, size, "end")
    partitioned = checkpointed(
        cumulative.withColumn("part", floor((col("end") - size) / max_bytes))
    )
    partition_ids = partitioned.select("part").distinct().collect()
    return [
        partitioned.filter(col("part") == partition_id).select(items.columns)
        for (partition_id,) in partition_ids
    ]


def _digest() -> Column:
    """Hash the text for use as the join key. Matches depend only on the text, not on an id."""
    return unhex(sha2(text(), 256)).alias("digest")


def _find_matches(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct matching text, checkpointed so the automaton can be freed."""
    matched = _scan_documents(documents, items, window, _PARTIAL_RESULT_SCHEMA).filter(
        F.size("spans") > 0
    )
    passages = arrays_zip("words", "spans").alias("passages")
    return checkpointed(
        matched.select(_digest(), "item_ids", passages).dropDuplicates(["digest"])
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge matches by ``digest``. Each benchmark partition contributes at most one row per text."""
    aggregations = [
        array_sort(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        array_sort(flatten(collect_list("passages"))).alias("passages"),
    ]

    def merge_batch(passages: pa.Array) -> pa.StructArray:
        return pa.array(map(_merge_spans, passages.to_pylist()))

    by_digest = matches.groupBy("digest").agg(*aggregations)
    merged = with_fields(
        by_digest, col("passages"), merge_batch, f"n_hit long, spans {_SPANS_TYPE}"
    )
    return merged.select("digest", struct("n_hit", "item_ids", "spans"))


def _merge_spans(passages: list[dict]) -> dict:
    """Merge the sorted passages of one text whose word ranges overlap or are adjacent."""
    n_hit, max_stop, spans = 0, -1, []
    for passage in passages:
        (start, stop), span = passage["words"], passage["spans"]
        if start > max_stop:
            spans.append(span)
        if stop > max_stop:
            n_hit += stop - max(start, max_stop)
            max_stop, spans[-1]["end"] = stop, span["end"]
    return {"n_hit": n_hit, "spans": spans}


class _BenchmarkScanner:
    """Scans texts for benchmark windows.

    The benchmark is broadcast as word ids, and each worker builds the automaton once.
    """

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.spellings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].to_pylist()
        self.offsets = words.offsets
        self.window = window

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Map each symbol sequence to its length and the item ids of each window it encodes."""
        automaton = ahocorasick.Automaton()
        symbols = _encode_word_ids(self.numbers)
        for item_id, (item_start, item_end) in zip(
            self.item_ids, pairwise(self.offsets.tolist())
        ):
            length = max(1, min(self.window, item_end - item_start))
            for start in range(item_start, item_end - length + 1):
                window_slice = slice(start, start + length)
                _, items_by_window = entry = automaton.get(
                    symbols[window_slice], (length, {})
                )
                items_by_window.setdefault(
                    self.numbers[window_slice].tobytes(), []
                ).append(item_id)
                automaton.add_word(symbols[window_slice], entry)
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = index_in(words.spellings, self.vocabulary)
        data, byte_offsets = to_byte_buffers(texts)
        rows = []
        for byte_offset, (first, end) in zip(
            byte_offsets, pairwise(words.offsets.tolist())
        ):
            word_ranges, item_ids = self._matches(word_ids[first:end])
            byte_ranges = [
                (words.starts[first + a], words.ends[first + b - 1])
                for a, b in word_ranges
            ]
            rows.append(
                {
                    "n_words": end - first,
                    "n_hit": sum(stop - start for start, stop in word_ranges),
                    "item_ids": sorted(item_ids - {None}),
                    "spans": list(_to_character_spans(data, byte_offset, byte_ranges)),
                    "words": word_ranges,
                }
            )
        return pa.array(rows)

    def _matches(
        self, word_ids: np.ndarray
    ) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the disjoint word ranges matched in one text, and the matching item ids."""
        word_ranges, matched_items = [], {}
        candidates = (
            self.automaton.iter(_encode_word_ids(word_ids))
            if len(self.automaton)
            else ()
        )
        for last, (length, items_by_window) in candidates:
            start, stop = last + 1 - length, last + 1
            window = word_ids[start:stop].tobytes()
            if window in items_by_window:
                matched_items[window] = items_by_window[window]
                while word_ranges and word_ranges[-1][1] >= start:
                    start = min(start, word_ranges.pop()[0])
                word_ranges.append((start, stop))
        return word_ranges, set().union(*matched_items.values())


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as one character, reserving one for out-of-vocabulary words."""
    return (
        np.where(word_ids < 0, 0, word_ids % _SYMBOLS + 1)
        .astype(np.uint8)
        .tobytes()
        .decode()
    )


def _to_character_spans(
    data: np.ndarray, byte_offset: int, byte_ranges: list[tuple[int, int]]
) -> Iterator[dict[str, int]]:
    """Convert sorted byte ranges to character spans of the text starting at ``byte_offset``."""
    end = 0
    for byte_start, byte_end in byte_ranges:
        start = end + len(str(data[byte_offset:byte_start], "utf-8"))
        end = start + len(str(data[byte_start:byte_end], "utf-8"))
        byte_offset = byte_end
        yield {"start": start, "end": end}
