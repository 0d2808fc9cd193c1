"""Grid-based detection of contiguous high-consumption areas, regardless of borough boundaries."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from aforo.functions.decimals import to_unscaled
from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.operators.components import with_node_id, with_component_summary
from aforo.operators.frames import filter_not_null
from aforo.schema import POSITION

# Cells of 0.002 degrees, about 200 metres.
CELLS_PER_DEGREE = 500

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def find_hotspot_regions(
    facts: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Group grid cells with per-account consumption above the city mean into connected regions.

    Cells that share an edge or a corner belong to the same region, which is identified by its
    minimum ``(cell_y, cell_x)``.
    """
    cells, (city_sum, city_count) = checkpoint_with_metrics(
        filter_not_null(facts, [*POSITION, "consumo_prom"])
        .groupBy(
            floor(col("latitud") * cells_per_degree).cast("long").alias("cell_y"),
            floor(col("longitud") * cells_per_degree).cast("long").alias("cell_x"),
        )
        .agg(
            count("*").alias("registros"), to_unscaled("sum(consumo_prom)").alias("use")
        ),
        F.sum("use"),
        F.sum("registros"),
    )
    # Cross-multiply to avoid rounding, so a cell exactly at the city mean is never a hotspot.
    is_hotspot = col("use") * (city_count or 0) > col("registros") * (
        city_sum or Decimal(0)
    )
    hotspot_cells = with_node_id(cells.filter(is_hotspot).drop("use"))

    neighbours_sql = ", ".join(
        f"cell_y + {dy}, cell_x + {dx}" for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    edges = hotspot_cells.selectExpr(
        "node AS a", f"stack(4, {neighbours_sql}) AS (cell_y, cell_x)"
    ).join(
        hotspot_cells.selectExpr("node AS b", "cell_y", "cell_x"), ["cell_y", "cell_x"]
    )
    min_cell = F.min(struct("cell_y", "cell_x"))
    return with_component_summary(
        hotspot_cells,
        edges,
        min_cell["cell_y"].alias("region_y"),
        min_cell["cell_x"].alias("region_x"),
        count("*").alias("region_cells"),
    )
