"""Period filters: ``filtro`` 0 matches all periods; other values match that bimester in every year.

Filters are applied to period totals rather than fact rows. Each total is duplicated for the two
filters that match it, so a single scan of the facts serves all filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from aforo.functions.calendar import PERIODS_PER_YEAR
from aforo.operators.frames import labels

Filters = Sequence[int]

ALL_PERIODS = 0
NO_PERIODS = PERIODS_PER_YEAR + 1

# Filters available in the UI. ALL_FILTERS adds the sentinel for out-of-range values.
SELECTABLE_FILTERS = tuple(range(ALL_PERIODS, NO_PERIODS))
ALL_FILTERS = (*SELECTABLE_FILTERS, NO_PERIODS)


def get_filter_bimesters(filters: Filters) -> Filters | None:
    """Return the bimesters matched by any of ``filters``, or None for all periods."""
    return None if ALL_PERIODS in filters else filters


def explode_by_filter(
    period_df: DataFrame, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Explode each row into one row per filter in ``filters`` that matches its period."""
    if ALL_PERIODS not in filters:
        period_df = period_df.filter(col("bimestre").isin(list(filters)))
    matching_filters = expr(f"explode(array_distinct(array({ALL_PERIODS}, bimestre)))")
    return period_df.withColumn("filtro", matching_filters).filter(
        col("filtro").isin(list(filters))
    )


def fill_missing_filters(df: DataFrame, filters: Filters = ALL_FILTERS) -> DataFrame:
    """Add a row of nulls for each missing filter. ``df`` must have at most one row per filter."""
    filters_df = labels(df.sparkSession, zip(filters), ["filtro"])
    return filters_df.join(broadcast(df), "filtro", "left")


def with_filter(requests: DataFrame) -> DataFrame:
    """Add each request's ``filtro``, defaulting to all periods when ``bimestre`` is null."""
    requested = f"coalesce(bimestre, {ALL_PERIODS})"
    return requests.withColumn(
        "filtro",
        expr(f"IF({requested} IN {SELECTABLE_FILTERS}, {requested}, {NO_PERIODS})"),
    )
