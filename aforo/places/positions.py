"""Coordinate-based borough validation, location imputation and neighbourhood centres."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from aforo.functions.names import match_key
from aforo.operators.centres import compute_geometric_medians
from aforo.operators.checkpoints import checkpointed
from aforo.operators.frames import filter_not_null
from aforo.operators.joins import lookup_join
from aforo.operators.nearest import find_nearest_within
from aforo.operators.polygons import with_containing_shape
from aforo.schema import LOCATION, POSITION, SITE
from aforo.sources.geojson import FEATURE, extract_polygons

# Search radius in degrees, about one kilometre.
RECOVERY_RADIUS = Decimal("0.01")


def compare_boroughs_to_shapes(feed: DataFrame, features: DataFrame) -> DataFrame:
    """Count records per reported borough and containing polygon, flagging whether they match."""
    shapes = extract_polygons(features).withColumn("shape", struct(*FEATURE))
    borough_key = match_key("alcaldia")
    return (
        with_containing_shape(_get_weighted_points(feed, ["alcaldia"]), shapes)
        .select("alcaldia", "shape.*", "weight")
        .groupBy("alcaldia", *FEATURE)
        .agg(
            ((borough_key != "") & (borough_key == match_key("nombre"))).alias(
                "agrees"
            ),
            F.sum("weight").alias("registros"),
        )
    )


def impute_missing_locations(
    feed: DataFrame, radius: Decimal = RECOVERY_RADIUS
) -> DataFrame:
    """Return sites missing a name, with the names of the nearest named site within ``radius``.

    Most have the same coordinates as a named site, so only the rest need a nearest-neighbour
    search.
    """
    has_location = "alcaldia IS NOT NULL AND colonia IS NOT NULL"
    site_counts = checkpointed(
        filter_not_null(feed, POSITION)
        .groupBy(*SITE)
        .agg(count("*").alias("registros"))
    )
    positions = checkpointed(
        site_counts.groupBy(*POSITION).agg(
            expr(f"min(IF({has_location}, struct(alcaldia, colonia), NULL)) AS label"),
            expr(f"bool_or(NOT ({has_location})) AS wanted"),
        )
    )
    named_sites = filter_not_null(positions, ["label"])
    exact_matches = named_sites.filter("wanted").selectExpr(
        *POSITION, "label", "0D AS distance"
    )
    nearest_matches = find_nearest_within(
        positions.filter("label IS NULL"), named_sites, radius
    )
    incomplete_sites = site_counts.filter(f"NOT ({has_location})")
    return lookup_join(
        incomplete_sites, exact_matches.unionByName(nearest_matches), POSITION, "left"
    ).selectExpr(
        *site_counts.columns,
        "label.alcaldia AS found_alcaldia",
        "label.colonia AS found_colonia",
        "distance",
    )


def compute_robust_centres(feed: DataFrame) -> DataFrame:
    """Compute the geometric median of the record coordinates in each neighbourhood."""
    points = _get_weighted_points(filter_not_null(feed, LOCATION), LOCATION)
    column_mapping = {"weight": "registros", "y": "latitud", "x": "longitud"}
    return compute_geometric_medians(points, LOCATION).withColumnsRenamed(
        column_mapping
    )


def _get_weighted_points(feed: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the distinct coordinates in each group, weighted by record count."""
    return (
        filter_not_null(feed, POSITION)
        .selectExpr(*group_cols, "double(latitud) AS y", "double(longitud) AS x")
        .groupBy(*group_cols, "y", "x")
        .agg(count("*").alias("weight"))
    )
