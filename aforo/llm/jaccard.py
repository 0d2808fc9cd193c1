"""Near-duplicate detection using the exact Jaccard similarity of word shingle sets.

Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` consecutive words,
or all words of a shorter text. Null texts and texts without words have empty sets and match
nothing, not even each other. The threshold is inclusive. Shingles are compared by hash, so
collisions miscount about one in 18 million pairs of million-word texts.

Two lossless steps reduce the input to `aforo.llm.fragment_join`: a prefilter prunes documents
with too many unique shingles to meet the threshold, and identical sets are deduplicated.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, struct, when
from xxhash import xxh3_128_digest

from aforo.llm.arrays import to_list_array, offsets_to_row_indices, to_struct_array
from aforo.llm.components import with_component_id
from aforo.llm.fragment_join import FragmentJoin
from aforo.llm.shingles import compute_shingle_sets
from aforo.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_batches,
    with_fields,
)
from aforo.operators.checkpoints import checkpointed, measured
from aforo.operators.components import with_node_id
from aforo.operators.frames import unique_column_name
from aforo.operators.joins import lookup_join

# The prefilter samples this multiple of (1 - threshold), the fraction of shingles allowed to differ.
_SCREEN_MARGIN = 1.6

# The prefilter shuffles only these hash bits. Collisions are safe: they only let more documents pass.
_SCREEN_MASK = np.uint64(2**48 - 1)


class Join(NamedTuple):
    """``members`` maps each ``doc_id`` to a ``class_id``, the smallest id with an identical set.

    ``pairs`` holds ``class_a``, ``class_b`` and ``jaccard`` for every matching pair of classes.
    """

    members: DataFrame
    pairs: DataFrame


def cluster_by_jaccard(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the connected component. Rows with null ids are matched
    as usual, but ``component_id`` is null only if all ids in the component are. The cost scales
    with the size of a duplicate cluster, not with its number of pairs.
    """
    classes = _build_equivalence_classes(documents, width, threshold)
    clustered = with_component_id(classes.members, classes.join.components(), "doc_id")
    singletons = classes.alone.withColumn("component_id", col("doc_id"))
    return singletons.unionByName(clustered.drop("node")).withColumnRenamed(
        "size", "n_shingles"
    )


def jaccard_join(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> Join:
    """Find all similar pairs of distinct sets. Prefer `cluster_by_jaccard` unless pairs are needed."""
    classes = _build_equivalence_classes(documents, width, threshold)
    class_ids = measured(
        classes.members.groupBy("node").agg(F.min("doc_id").alias("class_id"))
    )
    pairs = classes.join.pairs()
    for side in "ab":
        pairs = lookup_join(
            pairs, class_ids.renamed({"node": side, "class_id": f"of_{side}"}), [side]
        )
    members = lookup_join(classes.members, class_ids, ["node"]).select(
        "doc_id", "class_id"
    )
    return Join(
        members.union(classes.alone.select("doc_id", "doc_id")),
        pairs.select(
            least("of_a", "of_b").alias("class_a"),
            greatest("of_a", "of_b").alias("class_b"),
            (col("overlap") / col("union")).alias("jaccard"),
        ),
    )


def without_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the smallest id in each `cluster_by_jaccard` cluster.

    Rows that share an id (including null) are kept or dropped together. If kept, they are
    deduplicated by text.
    """
    key_col = unique_column_name("_key", documents)
    repeated_col = unique_column_name("_repeated", documents)
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct(col("doc_id").cast("long").alias("id"))
    is_representative = bool_or(col("doc_id").eqNullSafe(col("component_id")))
    flagged_ids = measured(
        cluster_by_jaccard(documents, width, threshold)
        .groupBy(join_key.alias(key_col))
        .agg(
            when(~is_representative, False)
            .when(count("*") > 1, True)
            .alias(repeated_col)
        )
        .filter(col(repeated_col).isNotNull())
    )
    flagged = lookup_join(
        documents.withColumn(key_col, join_key), flagged_ids, [key_col], "left"
    )
    deduplicated = flagged.filter(col(repeated_col).isNull())
    if not flagged_ids.frame.filter(repeated_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(repeated_col).dropDuplicates([key_col, "text"])
        )
    return deduplicated.drop(key_col, repeated_col)


class _EquivalenceClasses(NamedTuple):
    """Unmatchable rows, the remaining rows with their set's ``node``, and the join of those sets."""

    alone: DataFrame
    members: DataFrame
    join: FragmentJoin


def _build_equivalence_classes(
    documents: DataFrame, width: int, threshold: float
) -> _EquivalenceClasses:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be positive, and threshold above 0 and not above 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(documents)
    prefilter_results = checkpointed(
        texts.groupBy("doc_id")
        .count()
        .join(
            _find_unmatchable_documents(texts, width, exact_threshold), "doc_id", "left"
        )
        .groupBy("doc_id")
        # The prefilter cannot distinguish rows that share an id, so none of them are pruned.
        .agg(F.max(when(col("count") == 1, col("size"))).alias("size"))
    )
    candidate_keys = prefilter_results.filter("size IS NULL").select(
        struct("doc_id").alias("key")
    )
    keyed_texts = texts.withColumn("key", struct("doc_id"))
    candidates = lookup_join(keyed_texts, candidate_keys, ["key"], "left_semi")
    sets = with_node_id(_with_shingle_sets(candidates, width).drop("key", "text"))

    non_empty_sets = sets.filter("size > 0")
    representatives = measured(
        non_empty_sets.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    members = lookup_join(non_empty_sets.drop("node"), representatives, ["fingerprint"])
    distinct_sets = lookup_join(
        non_empty_sets, representatives.select("node"), ["node"], "left_semi"
    )
    empty_sets = sets.filter("size = 0").select("doc_id", "size")
    return _EquivalenceClasses(
        prefilter_results.filter("size IS NOT NULL").union(empty_sets),
        checkpointed(members.select("doc_id", "size", "node")),
        FragmentJoin(distinct_sets, exact_threshold),
    )


def _find_unmatchable_documents(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``size`` for documents with too many unique shingles to match.

    Only the shingles with the lowest hashes are sampled. This detects nearly all such documents,
    and any that are missed simply go through the join.
    """
    max_hash = np.uint64(min(2**64 - 1, int(2**64 * _SCREEN_MARGIN * (1 - threshold))))

    def sample_shingles(batches: Batches) -> Batches:
        for batch in iter_text_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], width)
            sample_indices = np.flatnonzero(shingles <= max_hash)
            row_indices = offsets_to_row_indices(
                np.searchsorted(sample_indices, offsets)
            )
            yield pa.record_batch(
                {
                    "shingle": (shingles[sample_indices] & _SCREEN_MASK).view(np.int64),
                    "doc_id": batch["doc_id"].take(row_indices),
                    "size": np.diff(offsets)[row_indices],
                }
            )

    numerator, denominator = threshold.as_integer_ratio()
    return (
        map_batches(texts, sample_shingles, "shingle long, doc_id long, size long")
        .groupBy("shingle")
        .agg(
            *[F.min(name).alias(name) for name in ("doc_id", "size")],
            count("*").alias("sets"),
        )
        .filter("sets = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(col("count") * denominator > col("size") * (denominator - numerator))
        .drop("count")
    )


def _with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> pa.StructArray:
        shingles, offsets = compute_shingle_sets(batch, width)
        digests = [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        return to_struct_array(
            size=np.diff(offsets),
            fingerprint=pa.array(digests, pa.binary()),
            shingles=to_list_array(shingles.view(np.int64), offsets),
        )

    schema = "size long, fingerprint binary, shingles array<long>"
    return with_fields(texts, col("text"), shingle_batch, schema)
