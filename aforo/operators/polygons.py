"""Point-in-polygon lookup by ray casting, implemented as an equi-join on grid cells.

A point is inside a shape when an eastward ray from it crosses an odd number of the shape's edges.
An edge only affects points within its y-range that lie between it and the shape's western bound.
Each edge is therefore indexed by the grid cells covering that rectangle, and each point is joined
only to the edges in its own cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.operators.joins import lookup_join

_RAY_CROSSES_EDGE = """
    x >= _west AND (_y1 > y) != (_y2 > y)
    AND x < _x1 + (y - _y1) * (_x2 - _x1) / (_y2 - _y1)"""


def with_containing_shape(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the minimum ``shape`` value among the shapes containing each point, or null if none do.

    ``points`` must be distinct rows with double columns ``x`` and ``y``. ``shapes`` must have an
    orderable ``shape`` column, ``rings`` and ``min_lon``. Points in holes count as outside.
    """
    edges, (cell_width, cell_height) = checkpoint_with_metrics(
        _extract_edges(shapes),
        # With root-mean-square cell sizes, an edge is indexed in at most nine cells on average.
        expr("sqrt(avg(pow(greatest(_x1, _x2) - _west, 2)))"),
        expr("sqrt(avg(pow(_y2 - _y1, 2)))"),
    )

    def to_grid_col(x: str) -> str:
        return f"floor({x} / {cell_width or 1.0}D)"

    def to_grid_row(y: str) -> str:
        return f"floor({y} / {cell_height or 1.0}D)"

    indexed_edges = edges.selectExpr(
        "*",
        f"explode(sequence({to_grid_col('_west')}, {to_grid_col('greatest(_x1, _x2)')})) AS _column",
    ).selectExpr(
        "*",
        f"explode(sequence({to_grid_row('least(_y1, _y2)')}, {to_grid_row('greatest(_y1, _y2)')})) AS _row",
    )
    indexed_points = points.selectExpr(
        "*", f"{to_grid_col('x')} AS _column", f"{to_grid_row('y')} AS _row"
    )
    return (
        lookup_join(indexed_points, indexed_edges, ["_column", "_row"], "left")
        .groupBy(
            *points.columns,
            expr(f"IF({_RAY_CROSSES_EDGE}, shape, NULL)").alias("_crossed"),
        )
        .agg(expr("count(*) & 1 = 1 AS _inside"))
        .groupBy(*points.columns)
        .agg(expr("min(IF(_inside, _crossed, NULL)) AS shape"))
    )


def _extract_edges(shapes: DataFrame) -> DataFrame:
    """Extract the non-horizontal edges of each shape, closing any open rings."""
    endpoints_expr = """
        transform(ring, (point, index) -> named_struct(
            '_x1', get(point, 0), '_y1', get(point, 1),
            '_x2', get(coalesce(get(ring, index + 1), ring[0]), 0),
            '_y2', get(coalesce(get(ring, index + 1), ring[0]), 1)))"""
    return (
        shapes.selectExpr("shape", "min_lon AS _west", "explode(rings) AS ring")
        .selectExpr("shape", "_west", f"inline({endpoints_expr})")
        .filter("_y1 != _y2")
    )
