"""N-gram gains: the ratio of an observed n-gram's probability to its backoff probability.

An n-gram's probability depends recursively on that of its suffix, down to the root. All contexts
on that backoff path end in the same token, their ``branch``, so grouping by branch co-locates them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aforo.llm.arrays import lengths_to_offsets, offsets_to_row_indices, index_in
from aforo.llm.context_tree import gram_hashes, in_hash_partitions
from aforo.llm.tasks import Batches, map_batches, map_groups, slice_by_size
from aforo.llm.tree_nodes import Nodes, Sections

_FOLLOWERS_PER_BATCH = 2_000_000

_HEADER_FIELDS = {
    "context": "long",
    "parent": "long",
    "length": "int",
    "total": "long",
    "handed": "double",
}
_GAIN_TERMS_SCHEMA = (
    "gram long, token long, uses long, handed double, offset double, slope double"
)


def partition_by_branch(
    nodes: DataFrame, unigrams: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign ``nodes`` to sections by ``branch``, hash-partitioning their next tokens as ``part``.

    ``nodes`` must include the parent of every multi-token context. ``unigrams`` holds the count
    (``uses``) of each token's ``gram``.
    """
    sections = Sections.of(unigrams.selectExpr("gram AS context", "uses AS total"))
    broadcast_sections = nodes.sparkSession.sparkContext.broadcast(sections)

    def assign_partitions(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_size(
                batch["tokens"].value_lengths().to_numpy(), _FOLLOWERS_PER_BATCH
            ):
                for partition_id, partition_nodes in enumerate(
                    _partition_nodes(batch[rows], num_partitions)
                ):
                    assigned = broadcast_sections.value.deal(
                        partition_nodes, batch["branch"][rows].to_numpy()
                    )
                    yield assigned.append_column(
                        "part", pa.array(np.full(len(assigned), partition_id))
                    )

    return map_batches(
        nodes, assign_partitions, f"{Nodes.schema(**_HEADER_FIELDS)}, part long"
    )


def compute_gain_terms(
    branches: DataFrame, partition_id: int, discount: float
) -> DataFrame:
    """Compute the inputs to `compute_gain` for one partition from `partition_by_branch`.

    Returns one row per ``gram``, with its last ``token``. The probability of the n-gram's suffix
    is ``offset`` plus ``slope`` times the token's probability in the root context.
    """
    partition_df = branches.filter(col("part") == partition_id).drop("part")
    return map_groups(
        partition_df,
        "section",
        partial(_compute_section_terms, discount=discount),
        _GAIN_TERMS_SCHEMA,
    )


def compute_gain(root_prob: Column, discount: float) -> Column:
    """Return the ratio of an n-gram's probability to the probability it would have if unseen."""
    suffix_prob = col("offset") + col("slope") * root_prob
    return 1 + (col("uses") - discount) / (col("handed") * suffix_prob)


def _partition_nodes(batch: pa.RecordBatch, num_partitions: int) -> Iterator[Nodes]:
    tokens, counts = (batch[name].flatten().to_numpy() for name in ("tokens", "counts"))
    node_indices = offsets_to_row_indices(
        lengths_to_offsets(batch["tokens"].value_lengths().to_numpy())
    )
    headers = {name: batch[name].to_numpy() for name in _HEADER_FIELDS}
    for partition_id in range(num_partitions):
        selected = np.flatnonzero(
            in_hash_partitions(tokens, [partition_id], num_partitions)
        )
        yield Nodes(headers, node_indices[selected], tokens[selected], counts[selected])


def _compute_section_terms(section: pa.Table, discount: float) -> pa.Table:
    headers, node_indices, tokens, counts = Nodes.of(section)
    contexts, parents, lengths, totals, backoff_mass = (
        headers[name][node_indices] for name in _HEADER_FIELDS
    )
    ngrams = gram_hashes(contexts, tokens)
    discounted_probs = (counts - discount) / totals
    backoff_weights = backoff_mass / totals
    offset = np.zeros(len(ngrams))
    slope = np.ones(len(ngrams))
    for length in range(2, lengths.max() + 1):
        lower_order = np.flatnonzero(lengths == length - 1)
        current_order = np.flatnonzero(lengths == length)
        suffixes = lower_order[
            index_in(
                gram_hashes(parents[current_order], tokens[current_order]),
                ngrams[lower_order],
            )
        ]
        offset[current_order] = (
            discounted_probs[suffixes] + backoff_weights[suffixes] * offset[suffixes]
        )
        slope[current_order] = backoff_weights[suffixes] * slope[suffixes]
    column_names = ["gram", "token", "uses", "handed", "offset", "slope"]
    return pa.table([ngrams, tokens, counts, backoff_mass, offset, slope], column_names)
