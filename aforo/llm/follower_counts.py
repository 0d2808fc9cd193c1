"""Compute next-token counts for suffix tree contexts, and each one's divergence from its parent.

A tree node is a row with a ``context``, its ``parent``, the ``tokens`` that followed it and their
``counts``. A context too frequent for one task is sharded by token, with one row per shard and the
shard number, starting at 1, in ``lane``. All other contexts have a single row with ``lane`` 0.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, log, posexplode, when

from aforo.llm.arrays import factorize, to_list_array, is_run_start
from aforo.llm.bloom import BloomFilter
from aforo.llm.context_tree import (
    GRAM_BATCH_BYTES,
    Tokens,
    gram_hash,
    gram_hashes,
    iter_ngrams,
)
from aforo.llm.tasks import Batches, map_batches, map_groups, iter_text_batches
from aforo.llm.tree_nodes import Nodes, Sections

# The divergence test pools next tokens with lower counts. Otherwise noise alone would pass it.
FREQUENT_COUNT_THRESHOLD = 5

# Larger batches allow more map-side aggregation before the shuffle.
_TOKENS_PER_BATCH = 1_200_000

# Number of leading context hash bits that a task uses to sort occurrences.
_CONTEXT_BITS = 24

_NODE_COLUMNS = ["context", "parent", "lane", "tokens", "counts"]
_NODE_SCHEMA = (
    "context long, parent long, lane long, tokens array<long>, counts array<long>"
)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count unigrams, returning each token's hash as ``gram`` and its count as ``uses``."""

    def count_partition(batches: Batches) -> Batches:
        for (hashes,) in _concat_batches(
            (tokens.hashes,) for tokens in _tokenize_batches(batches)
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["gram", "uses"]
            )

    # Tasks have already pre-aggregated their counts, so shuffle them directly.
    partial_counts = map_batches(
        texts, count_partition, "gram long, uses long"
    ).repartition("gram")
    return partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses"))


def build_context_nodes(
    texts: DataFrame, length: int, candidates: DataFrame, min_count: int
) -> DataFrame:
    """Build nodes for ``length``-token contexts with a next-token count of at least ``min_count``.

    ``candidates`` must contain each such ``context`` with its ``total`` occurrence count. Sharded
    contexts are returned regardless of their counts.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    bloom_filter = broadcast(BloomFilter.of(candidates, "context"))
    sections = broadcast(Sections.of(candidates))

    def find_occurrences(tokens: Tokens) -> tuple[np.ndarray, ...]:
        *_, ngrams = iter_ngrams(tokens, length)
        indices = np.flatnonzero(
            ngrams.inside & bloom_filter.value.admits(ngrams.contexts)
        )
        return ngrams.contexts[indices], ngrams.parents[indices], tokens.hashes[indices]

    def count_partition(batches: Batches) -> Batches:
        for occurrences in _concat_batches(
            map(find_occurrences, _tokenize_batches(batches))
        ):
            nodes = _build_partial_nodes(*occurrences)
            yield sections.value.deal(nodes, nodes.heads["context"])

    def merge_section(section: pa.Table) -> pa.Table:
        node_fields, node_indices, tokens, counts = _merge_nodes(Nodes.of(section))
        node_starts = np.flatnonzero(is_run_start(node_indices))
        shard_ids = sections.value.lanes(
            section["section"][0].as_py(), node_fields["context"]
        )
        list_columns = [
            to_list_array(values, np.append(node_starts, len(tokens)))
            for values in (tokens, counts)
        ]
        nodes = pa.table(
            [node_fields["context"], node_fields["parent"], shard_ids, *list_columns],
            _NODE_COLUMNS,
        )
        return nodes.filter(
            (shard_ids > 0) | (np.maximum.reduceat(counts, node_starts) >= min_count)
        )

    partial_nodes = map_batches(
        texts, count_partition, Nodes.schema(context="long", parent="long")
    )
    return map_groups(partial_nodes, "section", merge_section, _NODE_SCHEMA)


def followers(nodes: DataFrame) -> DataFrame:
    """Explode nodes into one row per next ``token``, with its ``gram``, ``suffix`` and ``uses``."""
    exploded = nodes.select("*", posexplode("tokens").alias("place", "token"))
    new_columns = {
        "gram": gram_hash("context", "token"),
        "suffix": gram_hash("parent", "token"),
        "uses": get("counts", "place"),
    }
    return exploded.withColumns(new_columns).drop(
        "parent", "lane", "tokens", "counts", "place"
    )


def compute_context_totals(counts: DataFrame) -> DataFrame:
    """Compute the per-context sums required by `divergence`.

    ``counts`` must have each n-gram's count in ``uses`` and its suffix's count in ``in_parent``.
    """
    ngram_count = col("uses")
    suffix_count = col("in_parent")

    def sum_frequent(term: Column) -> Column:
        return F.sum(when(ngram_count >= FREQUENT_COUNT_THRESHOLD, term).otherwise(0))

    return counts.groupBy("context").agg(
        sum_frequent(ngram_count).alias("attested"),
        sum_frequent(suffix_count).alias("expected"),
        sum_frequent(ngram_count * log(ngram_count / suffix_count)).alias("log_ratio"),
    )


def divergence() -> Column:
    """Return a context's KL divergence from its parent, pooling rare next tokens in one bucket."""
    total = col("total")
    parent_total = col("parent_total")
    rare_count = total - col("attested")
    rare_term = when(
        rare_count > 0, rare_count * log(rare_count / (parent_total - col("expected")))
    ).otherwise(0)
    return greatest(
        lit(0), (col("log_ratio") + rare_term) / total + log(parent_total / total)
    )


def _tokenize_batches(batches: Batches) -> Iterator[Tokens]:
    return (
        Tokens.of(batch["text"])
        for batch in iter_text_batches(batches, GRAM_BATCH_BYTES)
    )


def _concat_batches(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate each column across ``batches``, about `_TOKENS_PER_BATCH` values at a time."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch[0])
        if size >= _TOKENS_PER_BATCH:
            columns, buffer, size = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield columns
    if size:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _build_partial_nodes(
    contexts: np.ndarray, parents: np.ndarray, tokens: np.ndarray
) -> Nodes:
    """Aggregate occurrences into partial nodes. Sort key collisions only produce extra nodes."""
    token_mask = 2 ** (64 - _CONTEXT_BITS) - 1
    order = _argsort_by_leading_bits(contexts & ~token_mask | tokens & token_mask)
    contexts, tokens = contexts[order], tokens[order]
    is_node_start = is_run_start(contexts)
    ngram_starts = np.flatnonzero(is_node_start | is_run_start(tokens))
    node_starts = np.flatnonzero(is_node_start)
    node_fields = {
        "context": contexts[node_starts],
        "parent": parents[order[node_starts]],
    }
    node_indices = np.cumsum(is_node_start[ngram_starts]) - 1
    return Nodes(
        node_fields,
        node_indices,
        tokens[ngram_starts],
        np.diff(ngram_starts, append=len(order)),
    )


def _merge_nodes(partial_nodes: Nodes) -> Nodes:
    """Merge partial nodes into one node per context, summing the counts of each token."""
    contexts, context_ids = factorize(partial_nodes.heads["context"])
    parents = np.empty_like(contexts)
    node_indices = context_ids.astype(np.int64)[partial_nodes.owners]
    parents[context_ids] = partial_nodes.heads["parent"]
    _, ngram_ids = factorize(gram_hashes(contexts[node_indices], partial_nodes.tokens))
    first_indices = np.flatnonzero(is_run_start(np.maximum.accumulate(ngram_ids)))
    order = _argsort_by_leading_bits(node_indices[first_indices] << 32)
    first_indices = first_indices[order]
    counts = np.bincount(ngram_ids, partial_nodes.counts).astype(np.int64)[order]
    node_fields = {"context": contexts, "parent": parents}
    return Nodes(
        node_fields,
        node_indices[first_indices],
        partial_nodes.tokens[first_indices],
        counts,
    )


def _argsort_by_leading_bits(keys: np.ndarray) -> np.ndarray:
    """Compute a faster ``argsort`` that ignores each key's low bits, using them for its index."""
    index_mask = 2 ** len(keys).bit_length() - 1
    return np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
