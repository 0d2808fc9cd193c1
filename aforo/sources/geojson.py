"""Parse GeoJSON feature collections into one typed row per feature."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    transform,
    when,
)

from aforo.operators.frames import with_computed
from aforo.sources.files import source_file_name

# The feature property that holds a borough's name.
NAME_PROPERTY = "NOMGEO"

FEATURE = ["file_name", "feature_no", "nombre"]
BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON file or directory into one (``file_name``, ``body``) row per file."""
    return spark.read.text(path, wholetext=True).select(
        source_file_name().alias("file_name"), col("value").alias("body")
    )


def parse_features(
    documents_df: DataFrame, name_property: str = NAME_PROPERTY
) -> DataFrame:
    """Extract each feature's 1-based position, name, geometry type and, for a Polygon, its rings.

    Documents, features and coordinates are parsed in separate steps, so a Point or a malformed
    feature does not affect the other features. A body that is not valid JSON produces no rows.
    """
    # The parser tolerates truncated JSON and trailing content. Wrap the body in an array with a
    # sentinel it cannot contain (its own hash): the sentinel is the second element only if the
    # body is exactly one JSON value.
    sentinel = md5("body")
    wrapped_json = concat(lit("["), "body", lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = _parse(wrapped_json, "array<struct<features array<string>, seal string>>")
    features = when(
        get("parsed", 1)["seal"] == col("seal"), get("parsed", 0)["features"]
    )
    feature = _parse(
        col("text"),
        f"properties struct<`{name_property}` string>,"
        " geometry struct<type string, coordinates string>",
    )
    geometry_type = col("feature.geometry.type")
    rings = _parse(col("feature.geometry.coordinates"), "array<array<array<double>>>")
    return (
        documents_df.select("file_name", parsed.alias("parsed"), sentinel.alias("seal"))
        .select("file_name", posexplode(features).alias("index", "text"))
        .transform(with_computed, "feature", feature)
        .transform(with_computed, "rings", when(geometry_type == "Polygon", rings))
        .select(
            "file_name",
            (col("index") + 1).alias("feature_no"),
            col("feature.properties")[name_property].alias("nombre"),
            geometry_type.alias("geometry_type"),
            "rings",
        )
    )


def extract_polygons(features_df: DataFrame) -> DataFrame:
    """Filter to Polygon features and add their bounding box columns (`BOUNDS`)."""
    longitudes = transform(flatten("rings"), lambda point: get(point, 0))
    latitudes = transform(flatten("rings"), lambda point: get(point, 1))
    return features_df.filter("geometry_type = 'Polygon'").withColumns(
        {
            "min_lon": array_min(longitudes),
            "min_lat": array_min(latitudes),
            "max_lon": array_max(longitudes),
            "max_lat": array_max(latitudes),
        }
    )


def _parse(json_col: Column, schema: str) -> Column:
    return from_json(json_col, schema, _STRICT_JSON_OPTIONS)
