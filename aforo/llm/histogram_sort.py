"""Histogram sort (Kale and Krishnan, 1993): size-balanced range partitioning in a single shuffle.

The driver proposes probe keys, and all partitions count the exact bytes and rows between them.
Ranges where a target boundary is still too far from any probe are refined in the next round.
These rounds read only keys and sizes; full rows are shuffled once, at the end. There is no
sampling, so the splitters are deterministic, even after an executor is lost.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, concat, count, lit, lpad

from aforo.llm.arrays import lengths_to_offsets
from aforo.operators.checkpoints import checkpoint_with_metrics

_KEY_DIGITS = 32
_KEY_TYPE = f"S{_KEY_DIGITS}"
_MAJOR_TYPE = f"S{_KEY_DIGITS // 2}"

# Each round's probe budget is split among the unresolved boundaries, with a minimum for each.
_PROBES_PER_ROUND = 4096
_MIN_PROBES = 4

# Boundaries within a shard only affect task size, so they may be off by this fraction of a partition.
_PARTITION_TOLERANCE = 0.2


def sort_key(major: Column, minor: Column) -> Column:
    """Encode two integers as an order-preserving hex string. Nulls map to the minimum value."""
    min_long = lit(-(2**63))
    unsigned = [
        coalesce(col.cast("long"), min_long).bitwiseXOR(min_long)
        for col in (major, minor)
    ]
    return concat(*[lpad(F.hex(col), _KEY_DIGITS // 2, "0") for col in unsigned])


class Splitters(NamedTuple):
    """The start key of each partition except the first, and the row offset of each partition."""

    keys: np.ndarray
    rows_before: np.ndarray

    @property
    def parts(self) -> int:
        return len(self.rows_before)

    def exchange(self, df: DataFrame, key_col: str, partition_col: str) -> DataFrame:
        """Range-partition and sort by ``key_col``, adding the partition id as ``partition_col``."""
        assigned = df.withColumn(partition_col, _count_probes_up_to(self.keys, key_col))
        return assigned.repartitionById(self.parts, partition_col).sortWithinPartitions(
            partition_col, key_col
        )


def find_splitters(
    df: DataFrame,
    key_col: str,
    row_size: Column,
    num_shards: int,
    partition_bytes: int,
    tolerance: float,
) -> Splitters:
    """Split the range of a `sort_key` into ``num_shards`` shards with equal partition counts.

    Each partition holds at most roughly ``partition_bytes``. The cumulative bytes at each shard
    boundary deviate from the target by at most ``tolerance`` of a shard or, failing that, half
    the largest row. Rows with the same major key are split only when needed to meet that bound.
    Rows with the same full key are never split.
    """
    if num_shards < 1 or partition_bytes < 1:
        raise ValueError("shards and part_bytes must be positive")
    key_sizes = df.select(
        F.col(key_col).alias("key"), row_size.cast("long").alias("size")
    )
    key_sizes, (max_row_bytes, *global_stats) = checkpoint_with_metrics(
        key_sizes, F.max("size"), *_bin_aggregates()
    )
    min_key, max_key, row_count, total_bytes = global_stats
    if not row_count:
        return Splitters(np.array([], _KEY_TYPE), np.zeros(num_shards, np.int64))

    partitions_per_shard = max(1, math.ceil(total_bytes / num_shards / partition_bytes))
    boundary_ids = np.arange(1, num_shards * partitions_per_shard)
    target_bytes = total_bytes / (num_shards * partitions_per_shard)
    slack = target_bytes * np.where(
        boundary_ids % partitions_per_shard,
        _PARTITION_TOLERANCE,
        tolerance * partitions_per_shard,
    )
    targets = boundary_ids * target_bytes
    slack = np.minimum(slack, target_bytes * _PARTITION_TOLERANCE)

    histogram = _Histogram([min_key], [max_key], [row_count], [total_bytes])
    while len(probes := histogram.finer_probes(targets, slack, max_row_bytes)):
        bin_stats = key_sizes.groupBy(
            _count_probes_up_to(probes, "key").alias("bin")
        ).agg(*_bin_aggregates())
        histogram = _Histogram(
            *bin_stats.toArrow().sort_by("bin").drop("bin").to_pydict().values()
        )
    return histogram.splitters(targets)


def _bin_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), count("*"), F.sum("size")]


def _count_probes_up_to(probes: np.ndarray, key_col: str) -> Column:
    @arrow_udf("int")
    def search(keys: pa.Array) -> pa.Array:
        fixed_width_keys = keys.to_numpy(zero_copy_only=False).astype(probes.dtype)
        return pa.array(
            np.searchsorted(probes, fixed_width_keys, side="right"), pa.int32()
        )

    return search(key_col)


class _Histogram:
    """Non-empty key ranges in ascending order. Edge ``i`` is the lower bound of bin ``i``."""

    def __init__(
        self,
        min_keys: Sequence[str],
        max_keys: Sequence[str],
        row_counts: Sequence[int],
        sizes: Sequence[int],
    ):
        self.edges = np.array(
            [*min_keys, "G"], _KEY_TYPE
        )  # Sentinel: G sorts after every hex key.
        self.highs = np.array(max_keys, _KEY_TYPE)
        self.rows_below = lengths_to_offsets(row_counts)
        self.bytes_below = lengths_to_offsets(sizes)

    def splitters(self, targets: np.ndarray) -> Splitters:
        edge_indices = self._nearest_edges(targets)
        return Splitters(
            self.edges[edge_indices],
            np.concatenate([[0], self.rows_below[edge_indices]]),
        )

    def finer_probes(
        self, targets: np.ndarray, slack: np.ndarray, max_row_bytes: int
    ) -> np.ndarray:
        """Return the next round's probes; empty if no boundary needs or allows refinement."""
        target_bins = self._bins_holding(targets)
        min_majors = self.edges.astype(_MAJOR_TYPE)
        max_majors = self.highs.astype(_MAJOR_TYPE)
        has_single_major = min_majors[:-1] == max_majors
        is_major_boundary = np.append(True, max_majors != min_majors[1:])
        is_complete_major = (
            has_single_major & is_major_boundary[:-1] & is_major_boundary[1:]
        )
        slack = np.maximum(slack, is_complete_major[target_bins] * max_row_bytes / 2)
        exceeds_slack = (
            np.abs(self.bytes_below[self._nearest_edges(targets)] - targets) > slack
        )
        unresolved_bins = target_bins[
            exceeds_slack & (self.edges[target_bins] < self.highs[target_bins])
        ]
        if not len(unresolved_bins):
            return self.edges[:0]
        probes_per_boundary = max(
            _MIN_PROBES, _PROBES_PER_ROUND // len(unresolved_bins)
        )
        probes = [*self.edges[target_bins], *self.edges[target_bins + 1]]
        for bin_index, num_boundaries in zip(
            *np.unique(unresolved_bins, return_counts=True)
        ):
            low, high = int(self.edges[bin_index], 16), int(self.highs[bin_index], 16)
            steps, alignment = probes_per_boundary * int(num_boundaries), (
                1 if has_single_major[bin_index] else 2**64
            )
            spaced_keys = (high - (high - low) * step // steps for step in range(steps))
            probes += [
                b"%0*X" % (_KEY_DIGITS, probe - probe % alignment)
                for probe in spaced_keys
            ]
        return np.unique(np.array(probes, _KEY_TYPE))

    def _bins_holding(self, targets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bytes_below[:-1], targets, side="right") - 1

    def _nearest_edges(self, targets: np.ndarray) -> np.ndarray:
        target_bins = self._bins_holding(targets)
        return target_bins + (
            2 * targets
            > self.bytes_below[target_bins] + self.bytes_below[target_bins + 1]
        )
