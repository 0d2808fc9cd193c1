"""Table maintenance: weather corrections, period reloads and location deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from aforo.functions.calendar import period_folder_name, period_from_date
from aforo.operators.checkpoints import checkpointed, measured
from aforo.operators.frames import filter_not_null, union_by_name
from aforo.operators.joins import lookup_join
from aforo.operators.merge import upsert
from aforo.operators.ordering import top_k
from aforo.plans import star, weather
from aforo.runtime import run_concurrently
from aforo.schema import (
    CONSUMPTION_FACT,
    DAILY_WEATHER,
    DATES,
    LOCATION,
    LOCATIONS,
    PERIOD,
    STAR,
    WEATHER_FACT,
)
from aforo.sources.store import PARTITION_COLUMN, Draft, Release, repartition_for_write
from aforo.warehouse.inserts import (
    append_consumption,
    append_weather,
    build_id_lookup,
    ensure_max_ids,
)


def partition_by_period(tables: star.Star, facts_df: DataFrame) -> DataFrame:
    """Add the period partition column to consumption facts and repartition them for writing."""
    [dates] = star.get_sized_dimensions(tables, {DATES: DATES.key}).values()
    dated_df = lookup_join(facts_df, dates, [DATES.id], "left")
    return repartition_for_write(dated_df, period_folder_name("fecha")).select(
        *facts_df.columns, PARTITION_COLUMN
    )


def get_stored_daily_weather(tables: star.Star) -> DataFrame:
    """Return the weather facts deduplicated by date, keeping the row with the smallest id."""
    dated_df = filter_not_null(star.get_daily_weather(tables), DATES.key)
    deduplicated_df = top_k(dated_df, DATES.key, ["id_fact_clima"], 1, "position")
    return deduplicated_df.select(*DATES.key, *STAR[WEATHER_FACT].names)


def upsert_weather(draft: Draft, feed: DataFrame) -> DataFrame:
    """Aggregate ``feed`` by day and upsert the result into the weather fact table.

    Leaves one fact per date. Returns every date with the ``action`` taken.
    """
    incoming_df = weather.aggregate_daily(feed).select(*DATES.key, *DAILY_WEATHER)
    merged_df = checkpointed(
        upsert(get_stored_daily_weather(draft), incoming_df, DATES.key)
    )
    existing_df = merged_df.filter("action != 'inserted'").select(
        STAR[WEATHER_FACT].names
    )
    new_df = merged_df.filter("action = 'inserted'").select(incoming_df.columns)
    ensure_max_ids(draft)
    draft.write(WEATHER_FACT, existing_df)
    append_weather(draft, new_df)
    return merged_df.select(*DATES.key, "action")


def overwrite_weather_days(draft: Draft, daily_df: DataFrame) -> None:
    """Overwrite all weather facts for the dates in ``daily_df``, leaving other facts unchanged."""
    if WEATHER_FACT in draft:
        ensure_max_ids(draft)
        facts_df = draft[WEATHER_FACT]
        matched_dates_df = draft[DATES.table].join(daily_df, "fecha", "left_semi")
        unchanged_df = facts_df.join(matched_dates_df, DATES.id, "left_anti")
        draft.write(WEATHER_FACT, unchanged_df.select(facts_df.columns))
    append_weather(draft, daily_df)


def reload_periods(draft: Draft, feed: DataFrame) -> None:
    """Overwrite the consumption partitions of the periods that ``feed`` has facts for.

    Other partitions are neither read nor rewritten. Facts that were imported unpartitioned are
    first partitioned by period, as a one-time step.
    """
    draft.split(CONSUMPTION_FACT, lambda facts_df: partition_by_period(draft, facts_df))
    append_consumption(draft, feed, replacing=True)


def refresh(draft: Draft, consumption_feed: DataFrame, weather_feed: DataFrame) -> None:
    """Overwrite the periods and days in the feeds. Rerunning leaves all measures unchanged."""
    reload_periods(draft, consumption_feed)
    overwrite_weather_days(draft, checkpointed(weather.aggregate_daily(weather_feed)))


def summarise_stored_periods(release: Release) -> DataFrame:
    """Return each period's fact count, total consumption and the release that last wrote to it."""
    dates = release.measured(DATES.table).select(DATES.id, "fecha")
    dated_df = lookup_join(release.with_writers(CONSUMPTION_FACT), dates, [DATES.id])
    return (
        filter_not_null(dated_df, DATES.key)
        .withColumns(period_from_date("fecha"))
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("registros"),
            F.sum("consumo_total").alias("consumo_total"),
            F.max("written_by").alias("written_by"),
        )
    )


def merge_duplicate_locations(draft: Draft) -> DataFrame:
    """Deduplicate locations, keeping the smallest id and remapping fact foreign keys to it.

    Returns the mapping from each removed id to its ``survivor`` id.
    """
    locations_df = draft[LOCATIONS.table]
    facts_df = draft[CONSUMPTION_FACT]
    survivor_ids = build_id_lookup(locations_df, LOCATIONS).renamed(
        {LOCATIONS.id: "survivor"}
    )
    id_mapping = measured(
        lookup_join(locations_df, survivor_ids, LOCATION)
        .filter(f"{LOCATIONS.id} != survivor")
        .select(LOCATIONS.id, "survivor")
    )
    if id_mapping.rows:
        deduplicated_df = lookup_join(
            locations_df, id_mapping, [LOCATIONS.id], "left_anti"
        )
        remapped_df = (
            lookup_join(facts_df, id_mapping, [LOCATIONS.id], "left")
            .withColumn(LOCATIONS.id, coalesce("survivor", LOCATIONS.id))
            .select(facts_df.columns)
        )
        if DATES.table in draft:
            remapped_df = partition_by_period(draft, remapped_df)
        run_concurrently(
            draft.spark,
            lambda: draft.write(LOCATIONS.table, deduplicated_df),
            lambda: draft.write(CONSUMPTION_FACT, remapped_df),
        )
    return id_mapping.frame


def build_merge_report(
    before: star.Star, after: star.Star, id_mapping_df: DataFrame
) -> DataFrame:
    """Report duplicates removed, total and remapped facts, and consumption per surviving location."""
    key = LOCATIONS.id
    combined_df = union_by_name(
        [
            id_mapping_df.selectExpr(f"survivor AS {key}", "true AS removed"),
            before[CONSUMPTION_FACT].selectExpr(key, "true AS held_before"),
            after[CONSUMPTION_FACT].selectExpr(
                key, "true AS held_now", "consumo_total"
            ),
            after[LOCATIONS.table].select(key),
        ]
    )
    counts_df = combined_df.groupBy(key).agg(
        count("removed").alias("removed"),
        count("held_now").alias("registros"),
        (count("held_now") - count("held_before")).alias("repointed"),
        F.sum("consumo_total").alias("consumo_total"),
    )
    return after[LOCATIONS.table].select(key, *LOCATION).join(counts_df, key)
