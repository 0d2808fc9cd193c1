"""Readers that load analysis inputs from a data directory.

The directory contains either the staged feeds or a published warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aforo.plans import consumption, star, weather
from aforo.plans.summary import REPORT_GRAIN, Figures
from aforo.schema import LOCATION, PERIOD
from aforo.sources.store import Store
from aforo.sources.tables import read_consumption, read_weather


def read_site_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the staged feed, since the warehouse lacks their coordinates."""
    return consumption.build_facts(read_consumption(spark, data_dir))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consumption facts with their measures, date, period, location and tier."""
    if release := Store(spark, data_dir).latest():
        return star.join_dimensions(
            release, ["fecha", *PERIOD, *LOCATION, "indice_des"]
        )
    return read_site_facts(spark, data_dir)


def tallies(
    spark: SparkSession,
    data_dir: str,
    grain: Sequence[str] = REPORT_GRAIN,
    bimesters: Sequence[int] | None = None,
) -> DataFrame:
    """Read partial consumption aggregates that include at least the ``grain`` columns.

    Pass ``bimesters`` to skip the other bimesters when reading from a warehouse.
    """
    if release := Store(spark, data_dir).latest():
        return star.tallies(release, grain, bimesters)
    return consumption.tallies(read_site_facts(spark, data_dir))


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily weather aggregates for days with at least one reading."""
    if release := Store(spark, data_dir).latest():
        return star.get_daily_weather(release)
    return weather.aggregate_daily(read_weather(spark, data_dir))


def read_weather_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read per-period weather predictors for models, at the highest precision available."""
    if release := Store(spark, data_dir).latest():
        return weather.build_predictors(star.get_daily_weather(release))
    return weather.build_predictors(
        weather.aggregate_daily_unrounded(read_weather(spark, data_dir))
    )


def figures(
    spark: SparkSession,
    data_dir: str,
    grain: Sequence[str] = REPORT_GRAIN,
    bimesters: Sequence[int] | None = None,
) -> Figures:
    """Read partial consumption aggregates and weather, using a single release for a warehouse."""
    if release := Store(spark, data_dir).latest():
        return Figures.of_star(release, grain, bimesters)
    return Figures.of_feeds(
        read_consumption(spark, data_dir), read_weather(spark, data_dir)
    )
