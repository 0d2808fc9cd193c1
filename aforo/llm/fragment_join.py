"""Exact Jaccard set-similarity self-join using vertical partitioning (FS-Join; Rong et al., 2017).

Shingles are ordered globally by ascending frequency, and that order is partitioned into
fragments. Each set is split into one segment per fragment. The overlap of two sets is computed
between their segments in each fragment, and the partial overlaps are summed per pair.

Shingles that occur in exactly the same sets are adjacent in the order and are compressed into
bundles with power-of-two weights. All bundles in a fragment have the same weight. This reduces
the hundreds of shingles shared by two near duplicates to a few values. Shingles that occur in
only one set are dropped.

The order also drives candidate generation through prefix and positional filtering: similar sets
share a bundle within their prefixes and have enough shingles remaining from that position on
(Xiao, Wang, Lin and Yu, 2008). Boilerplate sorts last, so it only appears in the prefix of sets
that contain little else.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aforo.llm.components import with_component_label
from aforo.operators.checkpoints import Measured, checkpointed, measured
from aforo.operators.components import connected_components
from aforo.operators.joins import is_broadcastable, lookup_join
from aforo.runtime import get_rows_per_task

# Maximum exponent of a bundle weight, since an array holds fewer than 2**31 shingles.
_TOP_POWER = 30

# Number of hash buckets (the `turn` column) per prefix bundle. They also salt the bundle's joins.
_TURNS = 1024

# Factor by which the candidate pair budget grows each round.
_GROWTH = 16


class FragmentJoin:
    """Similarity self-join of ``sets``, with columns ``node`` (unique), ``size`` and ``shingles``."""

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._above, self._below = threshold.as_integer_ratio()
        self._segments = checkpointed(self._segments_of(sets))
        self._prefixes = measured(self._shared_prefixes())

    def pairs(self) -> DataFrame:
        """Return node pairs ``a``, ``b`` that meet the threshold, with ``overlap`` and ``union``."""
        probes, targets = (
            self._prefixes.frame.withColumn("group", lit(side)) for side in (0, 1)
        )
        return self._similar(self._candidates(probes, targets))

    def components(self) -> Measured:
        """Compute the connected components of `pairs`, skipping already connected sets.

        Each set is first compared with the hub of each of its prefix bundles, which connects a
        near-duplicate cluster of any size in linear time. Candidates that still span different
        components are then verified in growing batches of buckets, so the edges found in one
        round prune most pairs from the next. Every candidate is eventually resolved.
        """
        entries = self._prefixes.frame
        hub_candidates = entries.filter(
            self._may_reach(col("hub.size"), col("hub.rest"))
        )
        edges = checkpointed(
            self._similar(_generate_unordered_pairs(hub_candidates, "hub.node")).select(
                "a", "b"
            )
        )
        labels = connected_components(edges)

        start_bucket = 0
        pair_budget = max(self._prefixes.rows, get_rows_per_task(entries.sparkSession))
        while start_bucket < _TURNS:
            labeled = with_component_label(entries, labels)
            remaining_pairs = _estimate_cross_group_pairs(labeled)
            if not remaining_pairs:
                break
            end_bucket = start_bucket + max(1, _TURNS * pair_budget // remaining_pairs)
            targets = labeled.filter(col("turn").between(start_bucket, end_bucket - 1))
            new_edges = measured(
                self._similar(self._candidates(labeled, targets)).select("a", "b")
            )
            if new_edges.rows:
                edges = edges.union(new_edges.frame)
                labels = connected_components(edges)
            start_bucket = end_bucket
            pair_budget = pair_budget * _GROWTH
        return labels

    def _segments_of(self, sets: DataFrame) -> DataFrame:
        """Return the sorted ``bundles`` and their ``weight`` per ``node`` and ``fragment``.

        ``rest`` counts the set's shingles from this fragment on. Sets that share too few
        shingles with all other sets combined are filtered out.
        """
        postings = sets.select("node", "size", explode("shingles").alias("shingle"))
        suffix_window = Window.partitionBy("node").orderBy(desc("fragment"))
        full_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        shingle_count = F.sum(size("bundles") * col("weight"))
        return (
            lookup_join(postings, _bundle_shingles(postings), ["shingle"])
            .groupBy("node", "size", "fragment")
            .agg(
                sort_array(collect_list(xxhash64("shingle", "fragment"))).alias(
                    "bundles"
                )
            )
            .selectExpr(
                "*", f"shiftleft(1L, pmod(-fragment, {_TOP_POWER + 1})) AS weight"
            )
            .withColumns(
                {
                    "rest": shingle_count.over(suffix_window),
                    "shared": shingle_count.over(full_window),
                }
            )
            .filter(col("shared") * self._below >= col("size") * self._above)
            .drop("shared")
        )

    def _shared_prefixes(self) -> DataFrame:
        """Return one entry per set and prefix ``bundle`` that is also in another set's prefix.

        ``rest`` counts the set's shingles from this bundle on. The smaller set of a pair only
        needs a shorter prefix, whose entries are flagged ``indexed``. The ``hub`` is the indexed
        entry with the fewest rarer shingles: among near duplicates, the closest to the original.
        """
        slack_sql = f"rest * {self._below} - size * {self._above}"
        prefix = expr(
            f"slice(bundles, 1, int(({slack_sql}) div (weight * {self._below})) + 1)"
        )
        entries = (
            self._segments.filter(f"{slack_sql} >= 0")
            .select("node", "size", "rest", "weight", posexplode(prefix))
            .selectExpr("col AS bundle", "node", "size", "rest - pos * weight AS rest")
            .withColumn("indexed", self._may_reach(col("size"), col("rest")))
        )
        hub_rank = expr("(size - rest) * 1e9 + pmod(hash(node), 1000000000)")
        hub_fields = [
            min_by(name, when(col("indexed"), hub_rank)).alias(name)
            for name in ("node", "size", "rest")
        ]
        hubs = (
            entries.groupBy("bundle")
            .agg(count("*").alias("sets"), struct(*hub_fields).alias("hub"))
            .filter("sets > 1 AND hub.node IS NOT NULL")
        )
        shared = entries.join(checkpointed(hubs.drop("sets")), "bundle")
        return shared.withColumn("turn", pmod(xxhash64("node"), lit(_TURNS)))

    def _may_reach(self, other_size: Column, other_rest: Column) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared bundle."""
        max_overlap = least("rest", other_rest)
        return (
            max_overlap * (self._above + self._below)
            >= (col("size") + other_size) * self._above
        )

    def _candidates(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Pair each probe with indexed sets of equal or smaller size from another ``group``.

        Probes are first joined to one summary row per group. They are joined to the group's
        members only if the summary passes the size and positional filters.
        """
        renamed_cols = [
            col(name).alias(f"other_{name}")
            for name in ("group", "node", "size", "rest")
        ]
        members = targets.filter("indexed").select("bundle", "turn", *renamed_cols)
        summaries = members.groupBy("bundle", "other_group").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_rest").alias("other_rest"),
            collect_set("turn").alias("turns"),
        )
        other_size = col("other_size")
        other_rest = col("other_rest")
        is_candidate = (other_size <= col("size")) & self._may_reach(
            other_size, other_rest
        )
        salted_probes = (
            probes.join(checkpointed(summaries), "bundle")
            .filter((col("group") != col("other_group")) & is_candidate)
            .selectExpr(
                "bundle",
                "other_group",
                "explode(turns) AS turn",
                "node",
                "size",
                "rest",
            )
        )
        matches = salted_probes.join(members, ["bundle", "other_group", "turn"]).filter(
            is_candidate
        )
        return _generate_unordered_pairs(matches, "other_node")

    def _similar(self, candidates: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        pairs = measured(candidates)

        def get_segments(side: str) -> DataFrame:
            column_mapping = {
                "node": side,
                "size": f"size_{side}",
                "bundles": f"bundles_{side}",
            }
            segments = self._segments.drop("rest").withColumnsRenamed(column_mapping)
            if not is_broadcastable(pairs):
                return segments
            return segments.join(broadcast(pairs.frame.select(side)), side, "left_semi")

        partial_overlap = size(array_intersect("bundles_a", "bundles_b")) * col(
            "weight"
        )
        return (
            pairs.frame.join(get_segments("a"), "a")
            .join(get_segments("b").drop("weight"), ["b", "fragment"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .selectExpr("a", "b", "overlap", "size_a + size_b - overlap AS union")
            .filter(col("overlap") * self._below >= col("union") * self._above)
        )


def _bundle_shingles(postings: DataFrame) -> DataFrame:
    """Return each bundle's ``fragment`` and a representative ``shingle`` to use as its join key.

    Fragments are ordered by the log of the bundle's set count, then by descending weight.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("sets"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("digest"),
    )
    return (
        shingle_stats.filter("sets > 1")
        .groupBy("sets", "first", "digest")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("alike"))
        .withColumn("power", expr("explode(sequence(0, length(bin(alike)) - 1))"))
        .filter("bit_get(alike, power) = 1")
        .selectExpr(
            "shingle", f"length(bin(sets - 1)) * {_TOP_POWER + 1} - power AS fragment"
        )
    )


def _generate_unordered_pairs(entries: DataFrame, other_col: str) -> DataFrame:
    pairs = entries.selectExpr(
        f"least(node, {other_col}) AS a", f"greatest(node, {other_col}) AS b"
    )
    return pairs.filter("a < b").distinct()


def _estimate_cross_group_pairs(entries: DataFrame) -> int:
    """Return an upper bound on the number of cross-group candidate pairs, using only counts."""
    group_counts = entries.groupBy("bundle", "group").agg(
        count("*").cast("double").alias("probes"), count_if("indexed").alias("members")
    )
    cross_group_pairs = expr(
        "sum(probes) * sum(members) - sum(probes * members)"
    ).alias("pairs")
    return int(
        group_counts.groupBy("bundle")
        .agg(cross_group_pairs)
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )
