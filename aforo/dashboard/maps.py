"""Consumption map data: feature metrics, intensity bands, highlights and viewports.

Features, boroughs and selections are joined on normalized name (`match_key`), not on geometry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    isnotnull,
    struct,
    zeroifnull,
)

from aforo.functions.decimals import ratio
from aforo.functions.names import fold_accents, match_key
from aforo.operators.joins import lookup_join, cross_join
from aforo.operators.ordering import top_k
from aforo.sources.geojson import BOUNDS, FEATURE, extract_polygons

# Lower bounds of bands 1 to 4, as fractions of the maximum total. The legend starts at the first.
BAND_THRESHOLDS = (0.2, 0.4, 0.6, 0.8)


def compute_legend_ranges(boroughs: DataFrame) -> DataFrame:
    """Compute each filter's legend range. The upper bound is the maximum total, floored at zero."""
    upper_bound = expr("double(greatest(max(total_agua), 0))")
    return boroughs.groupBy("filtro").agg(
        (upper_bound * BAND_THRESHOLDS[0]).alias("legend_low"),
        upper_bound.alias("legend_high"),
    )


def with_bands(boroughs: DataFrame) -> DataFrame:
    """Add each borough's ``ratio`` to its filter's maximum total, ``band`` and legend range.

    The band is null when the total is null or zero. ``boroughs`` is read twice; the legend
    ranges, one row per filter, are broadcast.
    """
    band = expr(
        " + ".join(f"int(ratio >= {threshold}D)" for threshold in BAND_THRESHOLDS)
    )
    return (
        boroughs.join(broadcast(compute_legend_ranges(boroughs)), "filtro")
        .withColumn("ratio", ratio("nullif(total_agua, 0)", "legend_high"))
        .select(
            *boroughs.columns, "ratio", band.alias("band"), "legend_low", "legend_high"
        )
    )


def build_map_layer(features: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Join each feature to its ranked borough's metrics and band by normalized name.

    Both inputs must have a ``filtro`` column. If several spellings share a match key, the one
    ranked last is used. Unmatched features are kept with ``has_data`` set to false.
    """
    join_keys = ["filtro", "key"]
    metric_cols = ["total_agua", "consumo_promedio", "ranking", "band"]
    keyed = with_bands(boroughs).withColumn("key", match_key("alcaldia"))
    deduplicated = top_k(keyed, join_keys, [desc("ranking")], 1, "position").select(
        *join_keys, *metric_cols
    )
    return lookup_join(
        features.withColumn("key", match_key("nombre")), deduplicated, join_keys, "left"
    ).select("filtro", *FEATURE, isnotnull("ranking").alias("has_data"), *metric_cols)


def get_borough_status(
    expected: DataFrame, aggregates: DataFrame, layer: DataFrame
) -> DataFrame:
    """Join each ``expected`` borough to its fact count and first matching feature in ``layer``.

    ``layer`` is the output of `build_map_layer` for one filter. ``covered`` and ``has_data`` can
    differ because the map normalizes names more aggressively than the audit does.
    """
    fact_counts = aggregates.groupBy(fold_accents("alcaldia").alias("folded")).agg(
        F.sum("registros").alias("registros")
    )
    keyed = layer.withColumn("key", match_key("nombre")).drop("nombre")
    first_features = top_k(
        keyed, ["key"], ["file_name", "feature_no"], 1, "position"
    ).drop("position")
    boroughs = expected.withColumns(
        {"folded": fold_accents("alcaldia"), "key": match_key("alcaldia")}
    )
    joined = lookup_join(
        lookup_join(boroughs, fact_counts, ["folded"], "left"),
        first_features,
        ["key"],
        "left",
    )
    return joined.select(
        "alcaldia",
        zeroifnull("registros").alias("registros"),
        isnotnull("registros").alias("covered"),
        *first_features.drop("key").columns,
    ).fillna(False, ["has_data"])


def highlight_columns(selected_key: str, feature_key: str) -> dict[str, Column]:
    """Build ``selected`` and ``dimmed`` for ``withColumns``. Both are false without a selection."""
    return {
        "selected": expr(f"{selected_key} != '' AND {selected_key} = {feature_key}"),
        "dimmed": expr(f"{selected_key} != '' AND {selected_key} != {feature_key}"),
    }


def compute_selection_flags(selections: DataFrame, features: DataFrame) -> DataFrame:
    """Flag the highlighted and dimmed features for each ``selection``."""
    keyed = features.select(*FEATURE, match_key("nombre").alias("feature_key"))
    return (
        cross_join(selections.withColumn("key", match_key("selection")), keyed)
        .withColumns(highlight_columns("key", "feature_key"))
        .drop("key", "feature_key")
    )


def compute_viewports(
    selections: DataFrame, features: DataFrame, name: str = "selection"
) -> DataFrame:
    """Compute a bounding box per selection and map file.

    Uses the last polygon matching the ``name`` column, or the full map extent if none matches.
    """
    join_keys = ["file_name", "key"]
    polygons = extract_polygons(features).withColumn("key", match_key("nombre"))
    bound_aggs = zip([F.min, F.min, F.max, F.max], BOUNDS)
    full_extent = struct(*[agg_fn(bound).alias(bound) for agg_fn, bound in bound_aggs])
    map_extents = polygons.groupBy("file_name").agg(full_extent.alias("whole"))
    deduplicated = top_k(
        polygons.filter("key != ''"), join_keys, [desc("feature_no")], 1, "position"
    )
    viewports = cross_join(selections.withColumn("key", match_key(name)), map_extents)
    return (
        lookup_join(
            viewports,
            deduplicated.select(*join_keys, struct(*BOUNDS).alias("own")),
            join_keys,
            "left",
        )
        .withColumns({"matched": isnotnull("own"), "bounds": coalesce("own", "whole")})
        .select(*selections.columns, "file_name", "matched", "bounds.*")
    )
