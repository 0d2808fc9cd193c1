"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each pass, every node merges into the member of its closed neighbourhood with the lowest
hashed priority. This removes a constant fraction of the nodes in expectation and never adds an
edge, so long chains need O(log n) passes. Once the remaining edge count is small enough for a
single task, union-find labels the rest.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from aforo.operators.checkpoints import Measured, checkpointed, measured
from aforo.operators.joins import lookup_join
from aforo.runtime import get_rows_per_task


def with_node_id(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row, and checkpoint to keep the IDs stable."""
    return checkpointed(df.withColumn("node", monotonically_increasing_id()))


def with_component_summary(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per connected component and join them to each node.

    ``edges`` holds undirected edges between nodes ``a`` and ``b``. An isolated node forms its
    own component.
    """
    labelled_nodes = _lookup_labels(
        nodes, "node", connected_components(edges), "component"
    )
    summaries = labelled_nodes.groupBy("component").agg(*aggregates)
    return lookup_join(labelled_nodes, summaries, ["component"]).drop(
        "node", "component"
    )


def connected_components(edges: DataFrame) -> Measured:
    """Map each ``node`` to its component's ``label``. Isolated nodes are omitted."""
    remaining_edges = measured(_normalize_edges(edges))
    contractions = []
    while remaining_edges.rows > get_rows_per_task(edges.sparkSession):
        mapping = measured(
            _contract_into_neighbours(remaining_edges.frame, seed=len(contractions))
        )
        contractions.append(mapping)
        relabelled_edges = _lookup_labels(
            _lookup_labels(remaining_edges.frame, "a", mapping, "a"), "b", mapping, "b"
        )
        remaining_edges = measured(_normalize_edges(relabelled_edges))

    labels = measured(_union_find(remaining_edges.frame))
    for mapping in reversed(contractions):
        labels = measured(_lookup_labels(mapping.frame, "label", labels, "label"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_priority_node = when(priority("a") < priority("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_priority_node.alias("label")
        )
        .groupBy("node")
        .agg(min_by("label", priority("label")).alias("label"))
    )


def _lookup_labels(
    df: DataFrame, node_col: str, labels: Measured, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the label of the node in ``node_col``, defaulting to the node's ID."""
    joined_df = lookup_join(
        df, labels.renamed({"label": "_label", "node": node_col}), [node_col], "left"
    )
    return joined_df.withColumn(output_col, coalesce("_label", node_col)).drop("_label")


def _union_find(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "label": [find_root(node) for node in parent]}
            )

    return edges.repartition(1).mapInArrow(label_nodes, "node long, label long")
