"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
A context is retained if its next-token distribution diverges from its parent's, however small its
share of the corpus. Each token is scored using the longest retained context that precedes it.

A token's probability is its root probability times two factors per preceding retained context:
the context's backoff weight, and a gain if the token followed that context in training. Each factor
belongs to one n-gram, so a text's log probability is the sum of its n-gram weights. Contexts and
weights grow with the corpus and stay in Spark tables. A bounded number of weights, those of the
most frequent n-grams, are broadcast, and the rest are joined on the n-gram hash.

Joins with one row per n-gram are several times the size of the corpus. They run sequentially by
partition, so that only one partition's shuffle data is on disk at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    pmod,
    struct,
)

from aforo.llm.arrays import to_list_array, row_sums
from aforo.llm.bloom import BloomFilter
from aforo.llm.context_tree import (
    GRAM_BATCH_BYTES,
    ROOT_HASH,
    NGrams,
    Tokens,
    iter_ngrams,
    in_hash_partitions,
)
from aforo.llm.follower_counts import (
    FREQUENT_COUNT_THRESHOLD,
    compute_context_totals,
    build_context_nodes,
    divergence,
    followers,
    count_tokens,
)
from aforo.llm.gram_gains import partition_by_branch, compute_gain, compute_gain_terms
from aforo.llm.hash_index import HashIndex
from aforo.llm.steps import materialize_to_parquet
from aforo.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    text,
    iter_text_batches,
)
from aforo.operators.checkpoints import Measured, measured, sized
from aforo.operators.components import with_node_id
from aforo.operators.joins import is_broadcastable, lookup_join
from aforo.runtime import get_rows_per_task, get_checkpoint_dir, get_shuffle_partitions
from aforo.sources.files import OwnFolder

# N-grams are classified as common or rare by log-scale frequency band, with this many per doubling.
_BANDS_PER_DOUBLING = 4

# Maximum rows per task for a shuffle hash join. Larger tables use a sort-merge join.
_HASH_JOIN_ROWS = 1_000_000

# Extracting n-grams for more partitions at once saves scans of the texts but uses more disk.
_PARTITIONS_PER_SCAN = 2

# The values that each n-gram occurrence adds to its document's totals.
_WEIGHT_COLUMNS = ["n_known", "base_score", "score"]

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class SuffixTree(NamedTuple):
    """A model fitted on ``tokens`` tokens, with a vocabulary of size ``words``.

    ``contexts`` lists every tested context with its ``length`` and a ``retained`` flag.
    An n-gram's weights are either in ``common``, sorted by ``gram``, or in ``rare``, which is split
    by last token into ``parts`` partitions. The tables are stored in ``folder``; call its
    ``remove`` method once neither the model nor its scores will be read again.
    """

    depth: int
    tokens: int
    words: int
    contexts: DataFrame
    common: pa.Table
    rare: DataFrame
    parts: int
    folder: OwnFolder


class _Level(NamedTuple):
    """The contexts of one length that can pass the divergence test, and their nodes."""

    contexts: DataFrame
    nodes: DataFrame


def fit_suffix_tree(
    documents: DataFrame,
    depth: int = 3,
    min_divergence: float = 0.05,
    discount: float = 0.9,
    common_counts: int = 1_000_000,
) -> SuffixTree:
    """Fit a suffix tree on every token in ``documents``, without deduplicating rows.

    A context of up to ``depth`` tokens is retained if the Kullback-Leibler divergence of its
    next-token distribution from its parent's is at least ``min_divergence`` nats, or if it is a
    suffix of a longer retained context. The test pools next tokens seen fewer than five times.
    Smoothing uses absolute discounting: ``discount`` is subtracted from each count and that mass
    backs off to the parent. The root uses add-one smoothing over the vocabulary plus one unknown
    token. For an empty corpus only the unknown token exists, and every text has probability 1.

    ``common_counts`` caps the weights held by the driver and each task. It does not affect scores.
    """
    if not 0 < discount <= 1:
        raise ValueError("discount must lie above 0 and not above 1")
    texts = documents.select(text())
    spark = documents.sparkSession
    model_dir = OwnFolder(spark, get_checkpoint_dir(spark), "suffix-tree")
    with OwnFolder(spark, model_dir.path, "retained") as temp_dir:
        root = materialize_to_parquet(count_tokens(texts), temp_dir)
        num_tokens, vocab_size = root.agg(
            expr("coalesce(sum(uses), 0)"), count("*")
        ).first()
        # Partial aggregation is less effective with more join tasks, so grow this count slowly.
        num_partitions = int(math.log(max(4, num_tokens / get_rows_per_task(spark)), 4))
        branches, weights = None, []
        with OwnFolder(spark, model_dir.path, "tested") as counts_dir:
            levels = list(
                _levels(
                    texts, root, num_tokens, depth, min_divergence, discount, counts_dir
                )
            )
            levels = [
                level._replace(
                    contexts=materialize_to_parquet(level.contexts, model_dir.path)
                )
                for level in _retain_ancestors(levels, counts_dir)
            ][::-1]
            if levels:
                nodes = reduce(DataFrame.union, map(_get_retained_nodes, levels))
                branches = materialize_to_parquet(
                    partition_by_branch(nodes, root, num_partitions),
                    temp_dir,
                    by="part",
                )
        root = root.withColumn(
            "chance", (col("uses") + 1) / (num_tokens + vocab_size + 1)
        )
        for partition in range(num_partitions):
            weights_df = materialize_to_parquet(
                _compute_weights(
                    root, levels, branches, discount, partition, num_partitions
                ),
                model_dir.path,
            )
            weights.append(weights_df.withColumn("part", lit(partition)))
        common, rare = _split_weights_by_frequency(
            reduce(DataFrame.union, weights), common_counts, temp_dir
        )

    contexts = [
        spark.range(1).selectExpr(
            f"{ROOT_HASH}L AS context", "0 AS length", "true AS retained"
        )
    ]
    contexts += [
        level.contexts.select("context", "length", "retained") for level in levels
    ]
    tested_contexts = reduce(DataFrame.union, contexts)
    return SuffixTree(
        depth,
        num_tokens,
        vocab_size,
        tested_contexts,
        common,
        rare,
        num_partitions,
        model_dir,
    )


def score_documents(documents: DataFrame, model: SuffixTree) -> DataFrame:
    """Return each input row's ``doc_id`` and the log10 probability of its text as ``score``.

    ``base_score`` is the log10 probability under the root (unigram) model, ``n_tokens`` includes
    the end-of-text token, and ``n_known`` counts the tokens seen in training. A null text has only
    the end-of-text token. Rows with duplicate ids, including null ids, are scored independently.
    """
    # Wrap the id in a struct to make the join key null-safe.
    texts = select_id_and_text(documents)
    join_key = struct("doc_id").alias("key")
    duplicate_keys = measured(
        texts.groupBy("doc_id").count().filter("count > 1").select(join_key)
    )
    if not duplicate_keys.rows:
        return _score_unique_documents(texts, model)
    keyed_df = texts.select("*", join_key)
    unique_scores = _score_unique_documents(
        lookup_join(keyed_df, duplicate_keys, ["key"], "left_anti"), model
    )
    duplicates_df = with_node_id(
        lookup_join(keyed_df, duplicate_keys, ["key"], "left_semi")
    )
    node_scores = _score_unique_documents(
        duplicates_df.selectExpr("node AS doc_id", "text"), model
    )
    duplicate_scores = duplicates_df.join(
        node_scores.withColumnRenamed("doc_id", "node"), "node"
    )
    return unique_scores.union(duplicate_scores.select(unique_scores.columns))


def _score_unique_documents(documents: DataFrame, model: SuffixTree) -> DataFrame:
    """Score documents whose ids are unique, so that weights can be summed by ``doc_id``."""
    spark = documents.sparkSession
    scan = _build_scanner(select_id_and_text(documents), model)
    *earlier_groups, last_group = batched(range(model.parts), _PARTITIONS_PER_SCAN)
    materialized_scores = []
    for partitions in earlier_groups:
        with OwnFolder(spark, model.folder.path, "scanned") as temp_dir:
            partial_scores = _compute_partial_scores(
                materialize_to_parquet(scan(partitions), temp_dir), model, partitions
            )
            materialized_scores += [
                materialize_to_parquet(df, model.folder.path) for df in partial_scores
            ]
    *partial_scores, last_partial = _compute_partial_scores(
        materialize_to_parquet(scan(last_group), model.folder.path), model, last_group
    )
    return _sum_by_document(
        *materialized_scores,
        *[materialize_to_parquet(df, model.folder.path) for df in partial_scores],
        last_partial,
    )


def _build_scanner(
    texts: DataFrame, model: SuffixTree
) -> Callable[[Sequence[int]], DataFrame]:
    """Build a function that scans ``texts`` for the tokens in a range of consecutive partitions.

    For each text, the scan sums the common weights and lists the remaining n-grams by partition.
    """
    depth, num_partitions = model.depth, model.parts
    broadcast = texts.sparkSession.sparkContext.broadcast
    common_index = broadcast(HashIndex.of(model.common["gram"].to_numpy()))
    # A lookup miss returns index -1, which selects the appended zero weight.
    weights = broadcast(
        [np.append(model.common[name].to_numpy(), 0) for name in _WEIGHT_COLUMNS]
    )
    retained_filter = broadcast(
        BloomFilter.of(model.contexts.filter("retained"), "context")
    )
    unknown_log_prob = math.log10(1 / (model.tokens + model.words + 1))

    def score_batch(batch: pa.RecordBatch, partitions: Sequence[int]) -> pa.RecordBatch:
        tokens = Tokens.of(batch["text"])
        ends = np.flatnonzero(
            in_hash_partitions(tokens.hashes, partitions, num_partitions)
        )
        offsets = np.searchsorted(ends, tokens.offsets)
        token_hashes = tokens.hashes[ends]
        weight_indices = common_index.value.places(token_hashes)
        n_known, base_score, score = (
            column[weight_indices] for column in weights.value
        )
        hashes, is_rare = (
            np.zeros((depth + 1, len(ends)), dtype) for dtype in (np.int64, bool)
        )
        hashes[0], is_rare[0], candidates = (
            token_hashes,
            weight_indices < 0,
            np.arange(len(ends)),
        )
        for length, ngrams in islice(enumerate(iter_ngrams(tokens, depth)), 1, None):
            # If an n-gram has a weight, so does its suffix. If it is common, so is its suffix.
            candidates = candidates.compress(
                _may_have_weight(ngrams, ends[candidates], retained_filter.value)
            )
            hashes[length][candidates], is_rare[length][candidates] = (
                ngrams.hashes[ends[candidates]],
                True,
            )
            common_candidates = candidates.compress(~is_rare[length - 1][candidates])
            weight_indices = common_index.value.places(
                hashes[length][common_candidates]
            )
            score[common_candidates] += weights.value[-1][weight_indices]
            is_rare[length][common_candidates] = weight_indices < 0
        token_counts = np.diff(offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": token_counts,
            "n_known": row_sums(n_known, offsets).astype(np.int64),
            "base_score": row_sums(base_score, offsets)
            + token_counts * unknown_log_prob,
            "score": row_sums(score, offsets) + token_counts * unknown_log_prob,
        }
        hashes_by_token = hashes.T.ravel()
        for partition in partitions:
            rare_indices = np.flatnonzero(
                (
                    is_rare
                    & in_hash_partitions(token_hashes, [partition], num_partitions)
                ).T
            )
            rare_offsets = np.searchsorted(rare_indices, offsets * (depth + 1))
            columns[f"rare_{partition}"] = to_list_array(
                hashes_by_token[rare_indices], rare_offsets
            )
        return pa.record_batch(columns)

    def scan(partitions: Sequence[int]) -> DataFrame:
        def score_batches(batches: Batches) -> Batches:
            return (
                score_batch(batch, partitions)
                for batch in iter_text_batches(batches, GRAM_BATCH_BYTES)
            )

        rare_fields = [f"rare_{partition} array<long>" for partition in partitions]
        return map_batches(
            texts, score_batches, ", ".join([_SCORE_SCHEMA, *rare_fields])
        )

    return scan


def _may_have_weight(
    ngrams: NGrams, ends: np.ndarray, retained_filter: BloomFilter
) -> np.ndarray:
    """Return a mask of the n-grams at ``ends`` that may extend a retained context or be one."""
    may_match = retained_filter.admits(ngrams.contexts[ends])
    unmatched = np.flatnonzero(~may_match)
    may_match[unmatched] = retained_filter.admits(ngrams.hashes[ends[unmatched]])
    return may_match & ngrams.inside[ends]


def _compute_partial_scores(
    scanned_df: DataFrame, model: SuffixTree, partitions: Sequence[int]
) -> list[DataFrame]:
    """Return partial scores by ``doc_id`` for the scanned partitions, one DataFrame per join."""
    # Scan output shares the disk with the join's shuffle, so larger scans need smaller joins.
    num_buckets, joined_dfs = len(partitions), []
    for partition in partitions:
        rare_weights = model.rare.filter(col("part") == partition)
        occurrences = scanned_df.select(
            "doc_id", explode(f"rare_{partition}").alias("gram")
        )
        rows_per_bucket = rare_weights.count() // num_buckets
        for bucket in range(num_buckets):
            in_bucket = pmod("gram", lit(num_buckets)) == bucket
            joined_dfs.append(
                _join_weights(
                    occurrences.filter(in_bucket),
                    rare_weights.filter(in_bucket),
                    rows_per_bucket,
                )
            )
    joined_dfs[0] = joined_dfs[0].union(scanned_df.select(joined_dfs[0].columns))
    return [_sum_by_document(df) for df in joined_dfs]


def _join_weights(
    occurrences: DataFrame, weights: DataFrame, num_weights: int
) -> DataFrame:
    """Join n-gram occurrences to ``weights``, which has about ``num_weights`` rows."""
    matched_df = _with_base_score(
        occurrences.join(_with_shuffle_join_hint(weights, num_weights), "gram")
    )
    # Each task holds a sum for nearly every document, so use only as many as memory and cores need.
    num_cores = occurrences.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * max(1, round(num_weights / (num_cores * _HASH_JOIN_ROWS)))
    return matched_df.select(
        "doc_id", lit(0).alias("n_tokens"), *_WEIGHT_COLUMNS
    ).coalesce(num_tasks)


def _sum_by_document(*dfs: DataFrame) -> DataFrame:
    combined_df = reduce(DataFrame.union, dfs)
    return combined_df.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in combined_df.columns[1:]]
    )


def _with_shuffle_join_hint(df: DataFrame, num_rows: int) -> DataFrame:
    """Hint a shuffle hash join if each task's rows fit in memory, otherwise a sort-merge join."""
    fits_in_memory = num_rows <= _HASH_JOIN_ROWS * get_shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def _levels(
    texts: DataFrame,
    root: DataFrame,
    num_tokens: int,
    depth: int,
    min_divergence: float,
    discount: float,
    temp_dir: str,
) -> Iterator[_Level]:
    """Yield non-root levels, shortest first. ``retained`` reflects only a context's own test."""
    # Without a frequent next token, a context and all contexts ending in it have zero divergence.
    min_count = FREQUENT_COUNT_THRESHOLD if min_divergence > 0 else 1
    is_frequent = col("uses") >= min_count
    frequent_ngrams = root.filter(is_frequent).selectExpr(
        "*", "gram AS token", f"{num_tokens}L AS in_parent"
    )
    for length in range(1, depth + 1):
        # The frequent n-grams of one level are the candidate contexts of the next.
        candidates = frequent_ngrams.selectExpr(
            "gram AS context", "token", "uses AS total", "in_parent AS parent_total"
        )
        nodes = materialize_to_parquet(
            build_context_nodes(texts, length, candidates, min_count), temp_dir
        )
        suffixes = frequent_ngrams.selectExpr("gram AS suffix", "uses AS in_parent")
        counts = (
            followers(nodes).filter(is_frequent).join(suffixes.hint("merge"), "suffix")
        )
        frequent_ngrams = materialize_to_parquet(
            counts.select("gram", "context", "token", "uses", "in_parent"), temp_dir
        )
        totals = nodes.groupBy("context").agg(
            F.max("parent").alias("parent"), F.sum(F.size("counts")).alias("followers")
        )
        for df in (compute_context_totals(frequent_ngrams), candidates):
            totals = totals.join(df.hint("merge"), "context")
        contexts = totals.select(
            "context",
            "parent",
            "token",
            "total",
            "followers",
            (discount * col("followers")).alias("handed"),
            lit(length).alias("length"),
            (divergence() >= min_divergence).alias("retained"),
        )
        yield _Level(materialize_to_parquet(contexts, temp_dir), nodes)


def _retain_ancestors(levels: list[_Level], temp_dir: str) -> Iterator[_Level]:
    """Yield levels, longest first, marking every suffix of a retained context as ``retained``."""
    required_parents = None
    for contexts, nodes in reversed(levels):
        if required_parents is not None:
            flagged_df = contexts.join(
                required_parents.hint("merge"), "context", "left"
            )
            is_retained = col("retained") | col("needed").isNotNull()
            contexts = materialize_to_parquet(
                flagged_df.withColumn("retained", is_retained).drop("needed"), temp_dir
            )
        yield _Level(contexts, nodes)
        children = contexts.filter("retained")
        required_parents = children.selectExpr(
            "parent AS context", "true AS needed"
        ).distinct()


def _get_retained_nodes(level: _Level) -> DataFrame:
    """Return the nodes of retained contexts, with the columns `partition_by_branch` needs."""
    columns = "context", "token AS branch", "length", "total", "handed"
    retained_contexts = level.contexts.filter("retained").selectExpr(*columns)
    return level.nodes.join(_broadcast_if_small(sized(retained_contexts)), "context")


def _broadcast_if_small(table: Measured) -> DataFrame:
    """Hint a broadcast join if ``table`` is within the size limit, otherwise a shuffle join."""
    return (
        F.broadcast(table.frame)
        if is_broadcastable(table)
        else _with_shuffle_join_hint(table.frame, table.rows)
    )


def _compute_weights(
    root: DataFrame,
    levels: list[_Level],
    branches: DataFrame | None,
    discount: float,
    partition: int,
    num_partitions: int,
) -> DataFrame:
    """Compute log10 of the smoothed unigram counts, backoff weights and gains in one partition.

    An n-gram ends in the same token as its suffix, so partitions can be computed independently.
    """

    def to_log_weights(df: DataFrame, factor: Column, n_known: int = 0) -> DataFrame:
        weight_columns = lit(n_known).alias("n_known"), log10(factor).alias("score")
        return df.select("gram", "uses", *weight_columns)

    in_partition = in_hash_partitions(col("token"), [partition], num_partitions)
    backoff_weight = col("handed") / col("total")
    unigrams = root.withColumn("token", col("gram")).filter(in_partition)
    weight_dfs = [to_log_weights(unigrams, col("uses") + 1, n_known=1)]
    if levels:
        contexts = reduce(DataFrame.union, [level.contexts for level in levels])
        retained_contexts = contexts.filter(col("retained") & in_partition)
        weight_dfs.append(
            to_log_weights(
                retained_contexts.selectExpr("*", "context AS gram", "total AS uses"),
                backoff_weight,
            )
        )
        unigram_probs = _broadcast_if_small(sized(unigrams.select("token", "chance")))
        ngrams = compute_gain_terms(branches, partition, discount).join(
            unigram_probs, "token"
        )
        weight_dfs.append(to_log_weights(ngrams, compute_gain(col("chance"), discount)))
    return reduce(DataFrame.union, weight_dfs)


def _with_base_score(weights: DataFrame) -> DataFrame:
    """Add ``base_score``, to which only unigram weights contribute."""
    return weights.withColumn("base_score", col("n_known") * col("score"))


def _split_weights_by_frequency(
    weights: DataFrame, max_common: int, temp_dir: str
) -> tuple[pa.Table, DataFrame]:
    """Split weights into the most frequent n-grams (at most ``max_common``) and the rest."""
    band = floor(log2("uses") * _BANDS_PER_DOUBLING)
    by_band = weights.groupBy("uses").count().groupBy(band)
    bands = sorted(by_band.agg(F.max("uses"), F.sum("count")).collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for *_, size in bands])
    max_rare_count = next(
        (
            max_count
            for (_, max_count, _), total in zip(bands, cumulative_sizes)
            if total > max_common
        ),
        0,
    )
    # An n-gram's count equals its count as a context, so both its weights land in the same split.
    is_common = col("uses") > max_rare_count
    sums = [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]
    common_weights = (
        _with_base_score(weights.filter(is_common)).groupBy("gram", "uses").agg(*sums)
    )
    return materialize_to_parquet(common_weights, temp_dir).toArrow().sort_by(
        "gram"
    ), weights.filter(~is_common)
