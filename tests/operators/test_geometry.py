import math
import random
from decimal import Decimal

import numpy as np
import pytest

from aforo.operators import nearest
from aforo.operators.centres import compute_geometric_medians
from aforo.operators.nearest import find_nearest_within
from aforo.operators.polygons import with_containing_shape
from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    settings,
    make_square_ring,
    table,
    values,
)

COORDINATES_SCHEMA = "latitud decimal(28, 10), longitud decimal(28, 10)"


def is_inside(x: float, y: float, rings: list) -> bool:
    crossings = [
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for ring in rings
        for (x1, y1), (x2, y2) in zip(ring, ring[1:])
    ]
    return sum(crossings) % 2 == 1


def test_containing_shape_with_holes_overlaps_spikes_and_points_on_edges(spark):
    rng = random.Random(4)
    polar_coords = [(i * math.tau / 40, rng.uniform(1, 5)) for i in range(40)]
    star_vertices = [
        [radius * math.cos(angle), radius * math.sin(angle)]
        for angle, radius in polar_coords
    ]
    shapes = [
        [make_square_ring(-2, -2, 4), make_square_ring(-1, -1, 2)],
        [star_vertices + star_vertices[:1]],
        [make_square_ring(2, -2, 4)],
    ]
    grid = [(y / 2, x / 2) for y in range(-12, 13) for x in range(-12, 14)]
    grid.append((-1e18, 0.0))

    shape_rows = [
        (shape_id, rings, min(x for x, _ in rings[0]))
        for shape_id, rings in enumerate(shapes)
    ]
    result_df = with_containing_shape(
        table(spark, grid, "y double, x double"),
        table(
            spark,
            shape_rows,
            "shape int, rings array<array<array<double>>>, min_lon double",
        ),
    )
    expected = [
        (
            y,
            x,
            next(
                (
                    shape_id
                    for shape_id, rings, _ in shape_rows
                    if is_inside(x, y, rings)
                ),
                None,
            ),
        )
        for y, x in grid
    ]
    assert_same_rows(values(result_df), expected)


def test_nearest_among_dense_and_sparse_targets_with_exact_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CROWDED", 8)
    rng, radius = random.Random(5), Decimal("0.01")

    def sample_grid_points(count: int, step: str, center_y: int = 0) -> set[tuple]:
        offsets = [(rng.randint(-25, 25), rng.randint(-25, 25)) for _ in range(count)]
        return {(center_y + y * Decimal(step), x * Decimal(step)) for y, x in offsets}

    extreme_y = -(10**18) + 1
    target_points = (
        sample_grid_points(300, "0.00001")
        | sample_grid_points(40, "0.001")
        | sample_grid_points(20, "0.001", extreme_y)
    )
    targets = [(y, x, rng.randrange(100)) for y, x in sorted(target_points)] + [
        (5, 5, 1),
        (6, 6, 2),
    ]
    query_points = (
        sample_grid_points(100, "0.000015")
        | sample_grid_points(150, "0.002")
        | sample_grid_points(20, "0.001", extreme_y)
    )
    query_points |= {
        (Decimal("5.006"), Decimal("4.992")),
        (Decimal("6.0100000001"), Decimal(6)),
    }

    expected = []
    for y, x in query_points:
        squared_distance, label = min(
            ((y - ty) ** 2 + (x - tx) ** 2, label) for ty, tx, label in targets
        )
        if squared_distance <= radius**2:
            expected.append((y, x, label, math.sqrt(squared_distance)))
    result_df = find_nearest_within(
        table(spark, query_points, COORDINATES_SCHEMA),
        table(spark, targets, f"{COORDINATES_SCHEMA}, label int"),
        radius,
    )
    assert 0 < len(expected) < len(query_points)
    assert_same_rows(values(result_df), expected)


def test_rejects_radius_that_would_overflow(spark):
    with pytest.raises(ValueError, match="radius"):
        find_nearest_within(spark.range(1), spark.range(1), Decimal(1))


def mean_distance(points: np.ndarray, y: float, x: float) -> float:
    return np.average(
        np.hypot(points[:, 0] - y, points[:, 1] - x), weights=points[:, 2]
    )


def minimize_convex(objective, low: float, high: float) -> float:
    for _ in range(45):
        left = low + 0.45 * (high - low)
        right = low + 0.55 * (high - low)
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def min_mean_distance(points: np.ndarray) -> float:
    (south, west, _), (north, east, _) = points.min(axis=0), points.max(axis=0)

    def minimize_over_x(y: float) -> float:
        return minimize_convex(lambda x: mean_distance(points, y, x), west, east)

    return minimize_convex(minimize_over_x, south, north)


def test_geometric_medians_minimize_mean_distance(spark, either_route):
    rng = random.Random(6)

    def make_cluster(count: int, y: float, x: float, stddev: float) -> list[tuple]:
        return [(rng.gauss(y, stddev), rng.gauss(x, stddev), 10) for _ in range(count)]

    groups = {
        "single": [(19.4, -99.1, 3)],
        "pair": [(0.0, 0.0, 1), (1.0, 1.0, 1)],
        "nearly even pair": [(0.0, 0.0, 500), (22.0, -118.0, 501)],
        "on a line": [(0.001 * i**2, 5.0, 1) for i in range(45)],
        "dominant point": [(0.01, 0.01, 390), *make_cluster(40, 0, 0, 0.01)],
        "swapped and zero": [
            (0.0, 0.0, 30),
            (-118.0, 22.0, 20),
            *make_cluster(60, 22, -118, 0.002),
        ],
        "two towns": [
            (0.0, 0.0, 1),
            *make_cluster(30, 0, 0, 0.001),
            *make_cluster(30, 1, 2, 0.001),
        ],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    points_df = table(spark, rows, "name string, y double, x double, weight long")
    medians = compute_geometric_medians(points_df, ["name"]).collect()
    assert sorted(median.name for median in medians) == sorted(groups)
    for name, weight, y, x, distance in medians:
        group_points = np.array(groups[name])
        assert weight == group_points[:, 2].sum()
        assert distance == pytest.approx(mean_distance(group_points, y, x))
        assert distance <= min_mean_distance(group_points) * 1.001 + 1e-5, name


def test_median_of_two_equal_clusters_is_independent_of_size_limits_and_partitioning(
    spark,
):
    rng = random.Random(7)
    rows = [
        ("a", rng.gauss(center, 1e-3), rng.gauss(center, 1e-3), 1)
        for center in [19, 20] * 100
    ]
    points_df = table(spark, rows, "name string, y double, x double, weight long")
    [baseline_median] = values(
        compute_geometric_medians(points_df.coalesce(1), ["name"]), "y", "x"
    )
    with settings(spark, LOW_THRESHOLD_CONF):
        [low_threshold_median] = values(
            compute_geometric_medians(points_df.repartition(7), ["name"]), "y", "x"
        )
    assert low_threshold_median == pytest.approx(baseline_median, abs=1e-6)
