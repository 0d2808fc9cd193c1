"""Extract dimension members from the source feeds.

Members are taken from all source records, including those that are never loaded as facts.
"""

from pyspark.sql import Column, DataFrame

from aforo.functions.calendar import calendar_attributes
from aforo.functions.decimals import mean
from aforo.operators.frames import filter_not_null, union_by_name
from aforo.schema import (
    DATES,
    FACT_KEY,
    LOCATION,
    LOCATIONS,
    POSITION,
    TIERS,
    Dimension,
)


def build_locations(consumption: DataFrame) -> DataFrame:
    """Return one row per borough and neighbourhood, with the mean coordinates of its records."""
    return (
        filter_not_null(consumption, LOCATION).groupBy(*LOCATION).agg(*_mean_position())
    )


def tiers(consumption: DataFrame) -> DataFrame:
    """Return the distinct development tiers. Any non-null string is accepted."""
    return filter_not_null(consumption, TIERS.key).select(TIERS.key).distinct()


def build_dates(
    consumption: DataFrame | None = None, weather: DataFrame | None = None
) -> DataFrame:
    """Return the distinct dates of both sources with calendar attributes. Gaps are not filled.

    ``weather`` may hold readings or daily aggregates. Both sources are used so that consumption on
    dates without weather data is not dropped.
    """
    sources = [(consumption, "fecha_referencia AS fecha"), (weather, "fecha")]
    dates_df = union_by_name(
        df.selectExpr(date_expr) for df, date_expr in sources if df is not None
    )
    return (
        filter_not_null(dates_df, DATES.key)
        .distinct()
        .withColumns(calendar_attributes("fecha"))
    )


def build_dimension_members(
    consumption: DataFrame, weather: DataFrame | None = None
) -> dict[Dimension, DataFrame]:
    """Build the members of all three dimensions.

    Each dimension uses different source columns, so no column is read twice.
    """
    return {
        DATES: build_dates(consumption, weather),
        TIERS: tiers(consumption),
        LOCATIONS: build_locations(consumption),
    }


def reduce_to_distinct_members(consumption: DataFrame) -> DataFrame:
    """Reduce a feed to one row per dimension member. The result yields the same members.

    Uses a single pass, which suits sources without column pruning, such as a streaming micro-batch.
    """
    grouping_sets = [LOCATION, TIERS.key, ["fecha_referencia"]]
    return consumption.groupingSets(grouping_sets, *FACT_KEY).agg(*_mean_position())


def _mean_position() -> list[Column]:
    return [mean(coordinate).alias(coordinate) for coordinate in POSITION]
