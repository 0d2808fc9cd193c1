"""Weighted geometric medians of grouped 2D points.

Groups are never shuffled into a single task, and use the same algorithm regardless of size. Spark
aggregates each group into the cell centroids of a log-polar grid around its current estimate,
with finer cells nearer the estimate. The median of that summary is the next estimate. The same
pass computes the exact gradient at the estimate to check for convergence.

Each summary is solved with the ellipsoid method. Unlike Weiszfeld's algorithm, it does not slow
down when the median is one of the points.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, lit

from aforo.operators.checkpoints import checkpointed, checkpoint_with_metrics
from aforo.operators.frames import union_by_name, with_computed
from aforo.operators.joins import lookup_join

log = logging.getLogger(__name__)

# After n iterations the mean distance is within a factor of 1 + 2 * 0.878**n of its minimum.
_SOLVER_ITERATIONS = 180

# Smaller relative improvements are rounding error and must not break ties between points.
_NOISE_TOLERANCE = 1e-12

# With gradient norm <= s, the mean distance is within a factor (1 + s) / (1 - s) of its minimum.
# Treating points within the second tolerance as coincident adds at most twice that tolerance.
_GRADIENT_TOLERANCE = 4e-4
_COINCIDENCE_TOLERANCE = 2e-6

# Polar grid resolution. Distances from 1e-6 to 1e18 need fewer than 170,000 cells.
_NUM_SECTORS = 512
_RINGS_PER_DOUBLING = 4

_MAX_PASSES = 50


def compute_geometric_medians(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's total ``weight``, median (``y``, ``x``) and ``mean_distance`` to it.

    ``points`` needs double columns ``y`` and ``x``, and a ``weight``. The mean distance exceeds
    the optimum by less than 0.1% plus 0.00001. Partitioning and size limits only affect summation
    order, which shifts a median by less than 0.000001.
    """
    points = checkpointed(points)
    estimates = points.groupBy(*group_cols).agg(
        _centroid("y", "at_y"), _centroid("x", "at_x"), lit(math.inf).alias("before")
    )
    results = []
    for _ in range(_MAX_PASSES):
        evaluated_df = _evaluate_estimates(
            lookup_join(points, estimates, group_cols), group_cols
        )
        evaluated_df, [num_unconverged] = checkpoint_with_metrics(
            evaluated_df, count("summary")
        )
        results.append(evaluated_df.filter("summary IS NULL"))
        if not num_unconverged:
            break
        unconverged_df = evaluated_df.filter("summary IS NOT NULL")
        estimates = with_computed(
            unconverged_df, "next", _solve_weighted_median("summary")
        ).selectExpr(
            *group_cols, "next.y AS at_y", "next.x AS at_x", "mean_distance AS before"
        )
    else:
        log.warning(
            "%d medians still moved after %d passes", num_unconverged, _MAX_PASSES
        )
        results.append(unconverged_df)
    return union_by_name(results).selectExpr(
        *group_cols, "weight", "at_y AS y", "at_x AS x", "mean_distance"
    )


def _solve_weighted_median(summary_col: str) -> Column:
    """Compute the geometric median of an array column of weighted points."""

    @arrow_udf("y double, x double")
    def solve(groups: pa.Array) -> pa.Array:
        sizes = groups.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        y, x, weights = (column.to_numpy() for column in groups.flatten().flatten())
        points = x + 1j * y
        normalized_weights = weights / np.repeat(
            np.add.reduceat(weights, starts), sizes
        )

        def weighted_mean(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(normalized_weights * values, starts)

        # The median lies in the ellipse with these semi-axes. Each step keeps its descent half.
        best = centre = weighted_mean(points)
        best_cost = weighted_mean(abs(np.repeat(centre, sizes) - points))
        axis_a, axis_b = best_cost + 0j, best_cost * 1j
        for _ in range(_SOLVER_ITERATIONS):
            offsets = np.repeat(centre, sizes) - points
            distances = abs(offsets)
            cost = weighted_mean(distances)
            improved = cost < best_cost * (1 - _NOISE_TOLERANCE)
            best = np.where(improved, centre, best)
            best_cost = np.where(improved, cost, best_cost)
            gradient_conj = weighted_mean(
                offsets / np.where(distances > 0, distances, 1)
            ).conj()
            angle = np.arctan2(
                (axis_b * gradient_conj).real, (axis_a * gradient_conj).real
            )
            ascent_axis = axis_a * np.cos(angle) + axis_b * np.sin(angle)
            cut_axis = axis_b * np.cos(angle) - axis_a * np.sin(angle)
            centre = centre - ascent_axis / 3
            axis_a = ascent_axis * 2 / 3
            axis_b = cut_axis * 2 / math.sqrt(3)
        return pa.record_batch({"y": best.imag, "x": best.real}).to_struct_array()

    return solve(summary_col)


def _evaluate_estimates(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's mean distance to its estimate, plus a ``summary`` if not converged.

    An estimate has converged if its gradient is near zero or the last pass left the cost unchanged.
    """
    estimate_cols = [*group_cols, "at_y", "at_x", "before"]
    not_coincident = f"distance > {_COINCIDENCE_TOLERANCE}"
    cells = (
        points.selectExpr("*", "hypot(y - at_y, x - at_x) AS distance")
        .groupBy(
            *estimate_cols,
            expr(
                f"IF({not_coincident}, floor(log2(distance) * {_RINGS_PER_DOUBLING}), NULL) AS ring"
            ),
            expr(
                f"floor(atan2(y - at_y, x - at_x) * {_NUM_SECTORS / math.tau}) AS sector"
            ),
        )
        .agg(
            _centroid("y", "y"),
            _centroid("x", "x"),
            expr("sum(weight) AS weight"),
            expr("sum(weight * distance) AS cost"),
            expr(
                f"sum(IF({not_coincident}, weight * (y - at_y) / distance, 0)) AS pull_y"
            ),
            expr(
                f"sum(IF({not_coincident}, weight * (x - at_x) / distance, 0)) AS pull_x"
            ),
        )
    )
    subgradient_norm = (
        "hypot(sum(pull_y), sum(pull_x)) - sum(IF(ring IS NULL, weight, 0))"
    )
    has_converged = (
        f"{subgradient_norm} <= {_GRADIENT_TOLERANCE} * sum(weight)"
        f" OR abs(sum(cost) - before * sum(weight)) <= {_NOISE_TOLERANCE} * sum(cost)"
    )
    return cells.groupBy(*estimate_cols).agg(
        expr(
            f"IF({has_converged}, NULL, sort_array(collect_list(struct(y, x, weight)))) AS summary"
        ),
        expr("sum(cost) / sum(weight) AS mean_distance"),
        expr("sum(weight) AS weight"),
    )


def _centroid(axis: str, output_col: str) -> Column:
    return expr(f"sum(weight * {axis}) / sum(weight) AS {output_col}")
