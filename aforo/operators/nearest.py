"""Exact nearest-neighbour search within a radius, robust to densely clustered targets.

Each probe (query point) starts with the surrounding 3x3 tiles, each at least as wide as the
radius. Comparing it with every target in those tiles would be quadratic in dense areas, so the
search refines a grid instead (branch and bound, after Roussopoulos, Kelley and Vincent, 1995).
Each iteration uses the bounding box of each cell's targets to prune cells that cannot contain the
nearest neighbour. Sparse cells are searched directly and dense cells are subdivided for the next
iteration.

Offsets within a tile are fixed-point integers at the scale of ``MEASURE``, so ties and radius
comparisons are exact.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, shiftright

from aforo.operators.checkpoints import checkpoint_concurrently, measured
from aforo.operators.frames import union_by_name
from aforo.operators.joins import lookup_join
from aforo.schema import MEASURE, POSITION

# Cells with more targets than this are subdivided instead of searched directly.
CROWDED = 64

# Beyond this radius, in degrees, squared distances would overflow 64 bits.
MAX_RADIUS = Decimal("0.1")

_UNITS = 10**MEASURE.scale
_BITS_PER_PASS = 2

# A cell groups the offsets in a tile that differ only in their lowest ``shift`` bits.
_CELL = ["tile", "shift", "cell_y", "cell_x"]

_SQUARED_DISTANCE = "(y - target_y) * (y - target_y) + (x - target_x) * (x - target_x)"

# Bounds on the squared distance from a probe to the nearest target in a bounding box (MINDIST and
# MINMAXDIST). The upper bound holds because every side of the box touches a target.
_SQUARED_DISTANCE_LOWER_BOUND = """
    greatest(south - y, y - north, 0) * greatest(south - y, y - north, 0)
    + greatest(west - x, x - east, 0) * greatest(west - x, x - east, 0)"""
_SQUARED_EDGE_DISTANCES_Y = "(y - south) * (y - south), (y - north) * (y - north)"
_SQUARED_EDGE_DISTANCES_X = "(x - west) * (x - west), (x - east) * (x - east)"
_SQUARED_DISTANCE_UPPER_BOUND = f"""least(
    least({_SQUARED_EDGE_DISTANCES_Y}) + greatest({_SQUARED_EDGE_DISTANCES_X}), greatest({_SQUARED_EDGE_DISTANCES_Y}) + least({_SQUARED_EDGE_DISTANCES_X}))"""


def find_nearest_within(
    probes: DataFrame, targets: DataFrame, radius: Decimal
) -> DataFrame:
    """Return the ``label`` and ``distance`` of each probe's nearest target within ``radius``.

    Positions must be unique in both inputs. Probes with no target in range are omitted, and ties
    are broken by the smallest ``label``.
    """
    if not 0 < radius <= MAX_RADIUS:
        raise ValueError(
            f"the radius must be above 0 and at most {MAX_RADIUS}, not {radius}"
        )
    decimal_places = -math.ceil(radius.log10())
    squared_radius = int(radius * _UNITS) ** 2
    shift = (_UNITS // 10**decimal_places).bit_length()
    candidates = _assign_tiles(
        probes.select(POSITION), decimal_places, steps=[-1, 0, 1]
    ).selectExpr("*", f"{shift} AS shift", "0L AS cell_y", "0L AS cell_x")
    targets = _assign_tiles(targets, decimal_places, steps=[0]).selectExpr(
        "tile", "y AS target_y", "x AS target_x", "label"
    )

    sparse_candidates, sparse_targets = [], []
    while True:
        targets = _assign_cells(targets, shift)
        boxes = measured(_compute_bounding_boxes(targets, candidates))
        targets = lookup_join(targets, boxes, _CELL).select(*targets.columns, "crowded")
        candidates = _prune_candidate_cells(
            lookup_join(candidates, boxes, _CELL), squared_radius
        )
        if boxes.frame.filter("crowded").isEmpty():
            break
        targets, candidates = checkpoint_concurrently(targets, candidates)
        sparse_targets.append(targets.filter("NOT crowded"))
        sparse_candidates.append(candidates.filter("NOT crowded"))
        bits = min(_BITS_PER_PASS, shift)
        shift -= bits
        targets = targets.filter("crowded").drop("crowded")
        candidates = _subdivide_cells(
            candidates.filter("crowded").drop("crowded"), bits
        )

    return (
        lookup_join(
            union_by_name([*sparse_candidates, candidates]),
            union_by_name([*sparse_targets, targets]),
            _CELL,
        )
        .selectExpr(*POSITION, f"{_SQUARED_DISTANCE} AS squared", "label")
        .filter(f"squared <= {squared_radius}")
        .groupBy(*POSITION)
        .agg(expr("min(struct(squared, label)) AS best"))
        .selectExpr(
            *POSITION, "best.label", f"sqrt(best.squared) / {_UNITS} AS distance"
        )
    )


def _assign_tiles(df: DataFrame, decimal_places: int, steps: list[int]) -> DataFrame:
    """Explode each row into one per ``tile`` ``steps`` away, with tile offsets ``y`` and ``x``.

    A tile is keyed by its south-west corner, floored to ``decimal_places``.
    """
    tile_size = Decimal(1).scaleb(-decimal_places)
    corners, offsets, exploded = [], [], df
    for axis, coordinate in zip("yx", POSITION):
        exploded = exploded.withColumn(f"step_{axis}", explode(lit(steps)))
        corner = (
            f"(floor({coordinate}, {decimal_places}) + step_{axis} * {tile_size:f})"
        )
        corners.append(f"string({corner})")
        offsets.append(f"bigint(({coordinate} - {corner}) * {_UNITS}) AS {axis}")
    return exploded.selectExpr(
        *df.columns, " || ' ' || ".join(corners) + " AS tile", *offsets
    )


def _assign_cells(targets: DataFrame, shift: int) -> DataFrame:
    cell_cols = {f"cell_{axis}": shiftright(f"target_{axis}", shift) for axis in "yx"}
    return targets.withColumns({"shift": lit(shift), **cell_cols})


def _compute_bounding_boxes(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the targets' bounding box per candidate cell and flag dense cells as ``crowded``."""
    return (
        union_by_name([targets, candidates.selectExpr(*_CELL, "true AS visited")])
        .groupBy(*_CELL)
        .agg(
            expr("bool_or(visited) AS visited"),
            expr(f"count(target_y) > {CROWDED} AS crowded"),
            expr("min(target_y) AS south"),
            expr("max(target_y) AS north"),
            expr("min(target_x) AS west"),
            expr("max(target_x) AS east"),
        )
        .filter("visited AND south IS NOT NULL")
    )


def _prune_candidate_cells(candidates: DataFrame, squared_radius: int) -> DataFrame:
    """Keep the candidate cells whose bounding box may contain the probe's nearest target."""
    upper_bound = expr(
        f"min(least({_SQUARED_DISTANCE_UPPER_BOUND}, {squared_radius}))"
    ).over(Window.partitionBy(*POSITION))
    return (
        candidates.withColumn("bound", upper_bound)
        .filter(f"{_SQUARED_DISTANCE_LOWER_BOUND} <= bound")
        .select(*POSITION, *_CELL, "y", "x", "crowded")
    )


def _subdivide_cells(candidates: DataFrame, bits: int) -> DataFrame:
    """Explode each candidate cell into subcells by halving its sides ``bits`` times."""
    for col_name in ("cell_y", "cell_x"):
        subcells = f"sequence({col_name} * {2**bits}, ({col_name} + 1) * {2**bits} - 1)"
        candidates = candidates.withColumn(col_name, expr(f"explode({subcells})"))
    return candidates.withColumn("shift", col("shift") - bits)
