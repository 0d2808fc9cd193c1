import math

import numpy as np

from aforo.llm.embedding_dedup import cluster_embeddings
from aforo.llm.multi_index import MultiIndex
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import table, values

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def collect_embedding_groups(spark, vectors: np.ndarray, **options) -> np.ndarray:
    embeddings_df = table(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    ).repartition(3)
    return np.array(values(cluster_embeddings(embeddings_df, **options)))


def test_nearest_cells_returns_all_cells_ordered_by_distance():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (index.nearest_cells(vectors, 25) == expected_order).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    anchors, noise = l2_normalize(
        rng.normal(size=(2, 1500, 64)).reshape(-1, 64)
    ).reshape(2, -1, 64)
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = rng.uniform(0.89, 0.92, (len(anchors), 1))
    vectors = np.vstack(
        [anchors, 3 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)]
    )

    actual = collect_embedding_groups(spark, vectors, cell_rows=8)[:, 1]
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()


def test_dense_cluster_has_exact_neighbour_counts_across_tiles(spark, either_route):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    near_duplicates = centres[[0] * 90 + [*range(1, 20)] * 3] + rng.normal(
        0, 0.08, (147, 16)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                near_duplicates,
                near_duplicates[:5],
                near_duplicates[:5],
                2 * near_duplicates[-5:],
            ]
        )
    )

    clusters = collect_embedding_groups(spark, vectors, cell_rows=8, tile_rows=25)
    adjacency = reference_adjacency_matrix(vectors)
    assert clusters[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    assert clusters[:, 2].tolist() == reference_connected_components(
        len(vectors), zip(*adjacency.nonzero())
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
    ]
    rows += [(21, [1e-300, 1e-300]), (22, [-1.0, -1.0])]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [2.0, 2.0, 0.1])]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "vector", "node", "n_links"
    )
    clusters_df = cluster_embeddings(embeddings_df)
    assert values(clusters_df) == [
        (None, 3, 20),
        *[(vec_id, 0, vec_id) for vec_id in range(12)],
        *[(vec_id, 3, 20) for vec_id in (20, 20, 21)],
        (22, 0, 22),
        (23, 1, 23),
        (24, 1, 23),
    ]
