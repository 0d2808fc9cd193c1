"""Find near-duplicate vectors with an inverted multi-index, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell (as a
``resident``) and probes as many of its nearest cells as the target recall requires (as a
``visitor``). Within a cell, probing and indexed vectors are compared in double precision. Skewed
cells are split into tiles of bounded size. Each tile emits per-vector link counts and a spanning
forest rather than all matching pairs.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from aforo.llm.arrays import to_list_array, to_struct_array
from aforo.llm.components import with_component_id
from aforo.llm.multi_index import MultiIndex
from aforo.llm.tasks import Batches, map_batches, with_fields
from aforo.operators.checkpoints import checkpointed
from aforo.operators.components import with_node_id, connected_components
from aforo.operators.joins import lookup_join
from aforo.operators.ordering import top_k

log = logging.getLogger(__name__)

_VALID_VECTOR_PREDICATE = (
    "exists(vector, x -> x != 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
_TILE_RESULT_SCHEMA = "node long, links long, root long"

# Number of sampled queries used to measure recall, and the maximum true neighbours per query.
_QUERIES, _NEIGHBOURS = 1024, 4


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    sample_rows: int = 16_384,
    cell_rows: int = 128,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if the index finds the pair and their cosine similarity is at least
    ``threshold``. ``n_links`` counts the directly linked rows, and ``component_id`` is the minimum
    id in the connected component, which is null only if all of its ids are null. Duplicate rows
    link to each other. Vectors of different dimensions never link. A vector that is null, empty or
    all zeros, or contains a null or non-finite value, has no links.

    The codebooks are fitted on at most ``sample_rows`` vectors and sized for about ``cell_rows``
    vectors per cell; every vector is indexed. The number of probed cells is tuned to reach
    ``recall`` on two sets of pairs: ground-truth pairs from a brute-force search of all rows for
    sampled queries, and synthetic pairs exactly at the threshold, which are the worst case. A task
    compares about ``tile_rows`` by ``tile_rows`` vectors at a time.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie above 0 and not above 1")
    hash_columns = [
        xxhash64(lit(name), "vector").alias(name) for name in ("high", "low")
    ]
    df = embeddings.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    valid = df.filter(_VALID_VECTOR_PREDICATE).withColumn(
        "fingerprint", struct(*hash_columns)
    )
    vectors = with_node_id(
        valid.groupBy("fingerprint").agg(
            first("vector").alias("vector"), count("*").alias("copies")
        )
    )
    assignments = checkpointed(
        _with_cells(vectors, threshold, recall, sample_rows, cell_rows, seed)
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tiles = _assign_tiles(assignments, tile_rows).groupBy(
        "cell", "length", "resident_part", "visitor_part"
    )
    tile_results = checkpointed(tiles.applyInArrow(compare, _TILE_RESULT_SCHEMA))
    labels = connected_components(tile_results.selectExpr("node AS a", "root AS b"))
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))

    nodes = vectors.join(link_counts, "node", "left").selectExpr(
        "fingerprint", "node", "zeroifnull(links) + copies - 1 AS n_links"
    )
    members = checkpointed(lookup_join(valid.drop("vector"), nodes, ["fingerprint"]))
    clustered = with_component_id(members, labels, "vec_id")
    clustered = clustered.select("vec_id", "n_links", "component_id")
    return clustered.union(
        df.filter(f"({_VALID_VECTOR_PREDICATE}) IS NOT TRUE").selectExpr(
            "vec_id", "0", "vec_id"
        )
    )


def _with_cells(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    cell_rows: int,
    seed: int,
) -> DataFrame:
    """Fit the index and add the ``cells`` each vector probes, starting with its own cell."""
    sampled = vectors.orderBy(xxhash64(lit(seed), "fingerprint")).limit(sample_rows)
    sampled = sampled.select("vector").toArrow()["vector"].combine_chunks()
    if not len(sampled):
        return vectors.withColumn("cells", array().cast("array<long>"))
    sample_matrix = _to_unit_matrix(
        sampled, np.bincount(sampled.value_lengths().to_numpy()).argmax()
    )
    num_centroids = max(
        1, min(round(math.sqrt(vectors.count() / cell_rows)), len(sample_matrix) // 4)
    )
    rng = np.random.default_rng(seed)
    index = MultiIndex.fit(sample_matrix, num_centroids, rng)

    queries = sample_matrix[:_QUERIES]
    true_pairs = _sample_exact_neighbours(vectors, queries, threshold)
    anchors = sample_matrix[
        rng.integers(len(sample_matrix), size=_QUERIES * _NEIGHBOURS)
    ]
    threshold_pairs = anchors, _rotate_randomly(anchors, threshold, rng)
    num_probes = max(
        index.depth_for(*pairs, recall) for pairs in (true_pairs, threshold_pairs)
    )
    log.info(
        "visiting %d of %d cells for a recall of %g",
        num_probes,
        num_centroids**2,
        recall,
    )

    def assign_cells(batch: pa.Array) -> pa.StructArray:
        cells = index.nearest_cells(_to_unit_matrix(batch, index.dimension), num_probes)
        return to_struct_array(
            cells=to_list_array(cells.ravel(), np.arange(len(cells) + 1) * num_probes)
        )

    return with_fields(vectors, col("vector"), assign_cells, "cells array<long>")


def _sample_exact_neighbours(
    vectors: DataFrame, queries: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `_NEIGHBOURS` true neighbours per query using a brute-force search."""
    dimension = queries.shape[1]

    def search(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("draw")
            similarities = queries @ _to_unit_matrix(batch["vector"], dimension).T
            is_match = (similarities >= threshold) & (similarities < 1 - 1e-12)
            query_ids, row_ids = np.nonzero(is_match)
            within_limit = (
                np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
                < _NEIGHBOURS
            )
            yield batch.take(row_ids[within_limit]).append_column(
                "query", pa.array(query_ids[within_limit])
            )

    candidates = vectors.selectExpr(
        "fingerprint.low AS draw", "CAST(vector AS array<double>) AS vector"
    )
    matches = map_batches(
        candidates, search, "draw long, vector array<double>, query long"
    )
    sampled = top_k(matches, ["query"], ["draw"], _NEIGHBOURS, "rank").toArrow()
    neighbours = _to_unit_matrix(sampled["vector"].combine_chunks(), dimension)
    return queries[sampled["query"].to_numpy()], neighbours


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = _normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _to_unit_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dimension`` and return them as unit-length rows."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    indices = offsets[:-1, None] + np.arange(dimension)
    matrix = np.where(indices < offsets[1:, None], values.take(indices, mode="clip"), 0)
    return _normalize_rows(matrix.astype(np.float64))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _assign_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Return a row per vector, tile and side: indexed if ``resident`` is true, else probing."""
    columns = ["node", "copies", "vector", size("vector").alias("length")]
    primary_cell = col("cells")[0]
    indexed = assignments.select(
        *columns, primary_cell.alias("cell"), "cells", lit(True).alias("resident")
    )
    probes = assignments.select(
        *columns, explode("cells").alias("cell"), array(primary_cell), lit(False)
    )
    entries = indexed.union(probes)
    skewed_cells = (
        entries.groupBy("cell")
        .agg(
            ceil(count_if("resident") / tile_rows).alias("resident_parts"),
            ceil(count_if(~col("resident")) / tile_rows).alias("visitor_parts"),
        )
        .filter("visitor_parts > 1")
    )
    entries = lookup_join(entries, skewed_cells, ["cell"], "left")
    # Hash each vector to one partition of its own side, and replicate it across the other side's.
    for side, is_own_side in (
        ("resident", col("resident")),
        ("visitor", ~col("resident")),
    ):
        num_parts = greatest(f"{side}_parts", lit(1))
        hashed_part = array(pmod(xxhash64("node"), num_parts))
        all_parts = sequence(lit(0), num_parts - 1)
        target_parts = when(is_own_side, hashed_part).otherwise(all_parts)
        entries = entries.withColumn(f"{side}_part", explode(target_parts))
    return entries.drop("resident_parts", "visitor_parts")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and component root of each vector with a link in this tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _to_unit_matrix(
        tile["vector"].combine_chunks(), tile["length"][0].as_py()
    )
    is_indexed = tile["resident"].to_numpy()
    probe_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    probe, indexed = np.nonzero(
        unit_vectors[probe_rows] @ unit_vectors[indexed_rows].T >= threshold
    )
    probe = probe_rows[probe]
    indexed = indexed_rows[indexed]

    # Vectors that probe each other's primary cells match twice. Keep the lower node id's probe.
    cells = tile["cells"].combine_chunks()
    probe_keys = (
        cells.value_parent_indices().to_numpy() << 32 | cells.flatten().to_numpy()
    )
    primary_cells = cells.values.to_numpy()[cells.offsets.to_numpy()[:-1]]
    is_mutual = np.isin(indexed << 32 | primary_cells[probe], probe_keys)
    keep_mask = ~is_mutual | (nodes[probe] < nodes[indexed])
    probe = probe[keep_mask]
    indexed = indexed[keep_mask]

    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    src = node_indices[probe]
    dst = node_indices[indexed]
    link_counts = np.bincount(src, copies[indexed], len(unique_nodes))
    link_counts += np.bincount(dst, copies[probe], len(unique_nodes))
    roots = unique_nodes[_find_component_roots(src, dst, len(unique_nodes))]
    return pa.table(
        {"node": unique_nodes, "links": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Find the lowest node in each node's connected component by hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
