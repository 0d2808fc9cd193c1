"""Jobs that analyse the place names and coordinates in a data directory's consumption feed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from aforo.places import hotspots, positions, spellings
from aforo.plans import inputs
from aforo.sources.deliveries import read_map_features
from aforo.sources.tables import read_consumption


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every borough and neighbourhood spelling to the two keys used for matching names."""
    return spellings.build_crosswalk(read_consumption(spark, data_dir))


def neighbourhood_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbourhood spellings that a load treats as distinct and pick a canonical name."""
    return spellings.cluster_spellings(read_consumption(spark, data_dir))


def coordinate_borough_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's reported borough against the polygon containing its coordinates."""
    features = read_map_features(spark, data_dir)
    return positions.compare_boroughs_to_shapes(
        read_consumption(spark, data_dir), features
    )


def missing_location_recovery(
    spark: SparkSession, data_dir: str, radius: Decimal = positions.RECOVERY_RADIUS
) -> DataFrame:
    """Suggest names from the nearest known site for records a load drops for a missing name."""
    return positions.impute_missing_locations(read_consumption(spark, data_dir), radius)


def robust_location_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood centres that are robust to swapped or zero coordinates."""
    return positions.compute_robust_centres(read_consumption(spark, data_dir))


def consumption_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of above-average consumption per account, across borough boundaries."""
    return hotspots.find_hotspot_regions(inputs.read_site_facts(spark, data_dir))
