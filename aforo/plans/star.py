"""Queries over a stored star schema, passed as a mapping of table names to DataFrames."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from aforo.functions.calendar import period_folder_name
from aforo.operators.checkpoints import Measured, sized
from aforo.operators.joins import is_broadcastable, lookup_join
from aforo.plans import consumption
from aforo.runtime import run_concurrently
from aforo.schema import (
    CONSUMPTION_FACT,
    DATES,
    DIMENSIONS,
    STAR,
    WEATHER_FACT,
    Dimension,
)
from aforo.sources.store import Release

Star = Mapping[str, DataFrame]


def tallies(
    star: Star, attributes: Sequence[str], bimesters: Sequence[int] | None = None
) -> DataFrame:
    """Return partial consumption aggregates by ``attributes``, excluding unmatched facts.

    Only dimensions that contain a requested attribute are joined. Small ones are broadcast
    during the scan, so the facts are aggregated once. Larger ones are joined after aggregation,
    which reduces a skewed key (such as a location with a third of the facts) to a few rows.
    ``bimesters`` is a partition pruning hint: other bimesters may be omitted from the result.
    """
    cols_by_dimension = _group_by_dimension(attributes)
    df, keys, large_dimensions = (
        consumption.tallies(_read_consumption_facts(star, bimesters)),
        [],
        {},
    )
    for dimension, lookup in get_sized_dimensions(star, cols_by_dimension).items():
        if is_broadcastable(lookup):
            df = df.join(broadcast(lookup.frame), dimension.id)
            keys += cols_by_dimension[dimension]
        else:
            large_dimensions[dimension] = lookup.frame
            keys.append(dimension.id)
    df = consumption.merge_partial_aggregates(df, keys)
    for dimension, lookup in reversed(large_dimensions.items()):
        keys = [key for key in keys if key != dimension.id] + cols_by_dimension[
            dimension
        ]
        df = consumption.merge_partial_aggregates(df.join(lookup, dimension.id), keys)
    return df


def get_daily_weather(star: Star) -> DataFrame:
    """Inner join the weather facts to the date dimension to add their date and period."""
    return star[WEATHER_FACT].join(star[DATES.table], DATES.id)


def join_dimensions(
    star: Star, attributes: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the consumption facts to their dimensions to add ``attributes``.

    Facts with an unmatched foreign key are dropped, or get null attributes with ``how="left"``.
    """
    facts = star[CONSUMPTION_FACT]
    for dimension, lookup in get_sized_dimensions(
        star, _group_by_dimension(attributes)
    ).items():
        facts = lookup_join(facts, lookup, [dimension.id], how)
    return facts


def join_dimensions_with_match_flags(
    star: Star, attributes: Sequence[str] = ()
) -> DataFrame:
    """Left join the consumption facts to every dimension, adding ``attributes`` and match flags.

    Each flag is named after its dimension and is true if the foreign key matches, otherwise null.
    """
    cols_by_dimension = dict.fromkeys(DIMENSIONS, ()) | _group_by_dimension(attributes)
    facts = star[CONSUMPTION_FACT]
    for dimension, lookup in get_sized_dimensions(star, cols_by_dimension).items():
        flagged_lookup = lookup._replace(
            frame=lookup.frame.withColumn(dimension.table, lit(True))
        )
        facts = lookup_join(facts, flagged_lookup, [dimension.id], "left")
    return facts


def get_sized_dimensions(
    star: Star, columns: Mapping[Dimension, Sequence[str]]
) -> dict[Dimension, Measured]:
    """Return each dimension's ID, ``columns`` and size (from release metadata, else counted)."""
    if isinstance(star, Release):
        return {
            dim: star.measured(dim.table).select(dim.id, *columns[dim])
            for dim in columns
        }
    dfs = [star[dim.table].select(dim.id, *columns[dim]) for dim in columns]
    sizing_tasks = [partial(sized, df) for df in dfs]
    return dict(zip(columns, run_concurrently(dfs[0].sparkSession, *sizing_tasks)))


def _read_consumption_facts(star: Star, bimesters: Sequence[int] | None) -> DataFrame:
    if bimesters is None or not isinstance(star, Release):
        return star[CONSUMPTION_FACT]
    # Partitions derive from the date; reports use the stored bimester, which imports can get wrong.
    dates_df = star[DATES.table].filter(col("bimestre").isin(list(bimesters)))
    partitions = dates_df.select(period_folder_name("fecha")).distinct().collect()
    return star.parts(CONSUMPTION_FACT, [name for (name,) in partitions])


def _group_by_dimension(attributes: Sequence[str]) -> dict[Dimension, list[str]]:
    cols_by_dimension = {
        dimension: [name for name in attributes if name in STAR[dimension.table].names]
        for dimension in DIMENSIONS
    }
    return {dimension: names for dimension, names in cols_by_dimension.items() if names}
