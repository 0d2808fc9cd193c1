"""Jobs that build or update individual warehouse tables in ``out``, by default a new folder.

Jobs that update tables first import any that are missing from ``out`` from the legacy warehouse in
``data_dir``, and fail if their ids are incompatible with the stored ones. ``data_dir`` is never
written to.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from aforo.operators.checkpoints import checkpointed
from aforo.plans import star, weather
from aforo.runtime import resolve_output_dir
from aforo.schema import (
    CONSUMPTION_FACT,
    DAILY_WEATHER,
    DATES,
    DIMENSIONS,
    LOCATION,
    LOCATIONS,
    MEASURES,
    STAR,
    TIERS,
    WEATHER_FACT,
    Dimension,
)
from aforo.sources.store import Draft, Release, Store
from aforo.sources.tables import read_consumption, read_weather
from aforo.warehouse import inserts, maintenance, members
from aforo.warehouse.adoption import import_missing_tables
from aforo.warehouse.gates import EmptyFactError, LoadRefused

_NATURAL_KEYS = ["fecha", *LOCATION, "indice_des"]


def dim_location(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load one row per borough and neighbourhood, with mean coordinates and a stable id."""
    incoming_df = members.build_locations(read_consumption(spark, data_dir))
    return _extend_dimension(_open_store(spark, out), LOCATIONS, incoming_df)


def dim_tier(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load one row per development tier in the feed, with a stable id."""
    return _extend_dimension(
        _open_store(spark, out), TIERS, members.tiers(read_consumption(spark, data_dir))
    )


def dim_time(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load one row per date in either feed, with calendar attributes and a stable id."""
    return _extend_dimension(
        _open_store(spark, out), DATES, _read_source_dates(spark, data_dir)
    )


def fact_consumption(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the consumption fact table from the feed, and return it with its natural keys."""
    feed = read_consumption(spark, data_dir)
    release = _overwrite_fact(
        _open_store(spark, out), CONSUMPTION_FACT, inserts.append_consumption, feed
    )
    id_columns = [name for name in STAR[CONSUMPTION_FACT].names if name not in MEASURES]
    return star.join_dimensions(release, _NATURAL_KEYS).select(
        *id_columns, *_NATURAL_KEYS, *MEASURES
    )


def fact_weather_daily(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the weather fact table with the readings aggregated to one row per day."""
    daily_df = checkpointed(weather.aggregate_daily(read_weather(spark, data_dir)))
    release = _overwrite_fact(
        _open_store(spark, out), WEATHER_FACT, inserts.append_weather, daily_df
    )
    return star.get_daily_weather(release).select(
        "id_fact_clima", DATES.id, "fecha", *DAILY_WEATHER
    )


def dim_location_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert the feed's new locations into the dimension, preserving existing rows and ids."""
    incoming_df = members.build_locations(read_consumption(spark, data_dir))
    return _merge_dimension(
        _initialize_store(spark, data_dir, out, LOCATIONS.table), LOCATIONS, incoming_df
    )


def dim_time_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new dates from both feeds into the time dimension, preserving existing rows."""
    incoming_df = _read_source_dates(spark, data_dir)
    return _merge_dimension(
        _initialize_store(spark, data_dir, out, DATES.table), DATES, incoming_df
    )


def fact_consumption_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append a consumption batch to a warehouse, extending its three dimensions first.

    Returns all facts. ``old_id`` and ``old_location_id`` are set only for pre-existing ids.
    """
    store = _initialize_store(
        spark, data_dir, out, CONSUMPTION_FACT, *[dim.table for dim in DIMENSIONS]
    )
    with store.latest().amend() as draft:
        max_ids = inserts.ensure_max_ids(draft)
        inserts.append_consumption(draft, read_consumption(spark, data_dir))

    old_location_id = _id_if_existing(LOCATIONS.id, max_ids)
    return star.join_dimensions_with_match_flags(store.latest(), _NATURAL_KEYS).select(
        "id_fact",
        _id_if_existing("id_fact", max_ids).alias("old_id"),
        when(col(LOCATIONS.table), old_location_id).alias("old_location_id"),
        *_NATURAL_KEYS,
        "consumo_total",
        "consumo_prom",
    )


def fact_weather_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming readings into the daily weather facts, replacing provisional days."""
    store = _initialize_store(spark, data_dir, out, WEATHER_FACT, DATES.table)
    with store.latest().amend() as draft:
        actions_df = maintenance.upsert_weather(draft, read_weather(spark, data_dir))
    return (
        star.get_daily_weather(store.latest())
        .join(actions_df, "fecha")
        .select(*actions_df.columns, *DAILY_WEATHER)
    )


def consumption_period_reload(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the consumption periods in the feed, and return totals for every stored period."""
    store = _open_store(spark, out)
    with store.latest().amend() as draft:
        maintenance.reload_periods(draft, read_consumption(spark, data_dir))
    return maintenance.summarise_stored_periods(store.latest())


def duplicate_location_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge duplicate locations and remap their facts to the surviving id."""
    store = _initialize_store(spark, data_dir, out, CONSUMPTION_FACT, LOCATIONS.table)
    previous_release = store.latest()
    with previous_release.amend() as draft:
        id_mapping_df = maintenance.merge_duplicate_locations(draft)
    return maintenance.build_merge_report(
        previous_release, store.latest(), id_mapping_df
    )


def _open_store(spark: SparkSession, out: str | None) -> Store:
    return Store(spark, resolve_output_dir(spark, out))


def _initialize_store(
    spark: SparkSession, data_dir: str, out: str | None, *tables: str
) -> Store:
    store = _open_store(spark, out)
    import_missing_tables(store, data_dir, *tables)
    return store


def _overwrite_fact(
    store: Store,
    table: str,
    append: Callable[[Draft, DataFrame], int],
    incoming_df: DataFrame,
) -> Release:
    """Overwrite a fact table from ``incoming_df`` and return the resulting release.

    Raises `EmptyFactError` if a non-empty table would be replaced by an empty one.
    """
    previous_release = store.latest()
    with previous_release.amend() as draft:
        draft.drop(table)
        if (
            not append(draft, incoming_df)
            and table in previous_release
            and not previous_release[table].isEmpty()
        ):
            raise EmptyFactError(table)
    return store.latest()


def _read_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = weather.prepare_readings(read_weather(spark, data_dir))
    return members.build_dates(read_consumption(spark, data_dir), readings_df)


def _extend_dimension(
    store: Store, dimension: Dimension, incoming_df: DataFrame
) -> DataFrame:
    with store.latest().amend() as draft:
        inserts.extend(draft, dimension, incoming_df)
    return store.latest()[dimension.table]


def _merge_dimension(
    store: Store, dimension: Dimension, incoming_df: DataFrame
) -> DataFrame:
    """Insert new members and return the dimension, with ``old_id`` set on pre-existing rows."""
    incoming_df = checkpointed(incoming_df)
    with store.latest().amend() as draft:
        max_ids_before = inserts.ensure_max_ids(draft)
        inserts.extend(draft, dimension, incoming_df)
        # Repeat the merge to verify that all members were stored and that it is idempotent.
        max_ids_after = inserts.ensure_max_ids(draft)
        inserts.extend(draft, dimension, incoming_df)
        if inserts.ensure_max_ids(draft) != max_ids_after:
            raise LoadRefused(f"merging again would add rows to {dimension.table}")
    _, *attributes = STAR[dimension.table].names
    old_id = _id_if_existing(dimension.id, max_ids_before).alias("old_id")
    return store.latest()[dimension.table].select(dimension.id, old_id, *attributes)


def _id_if_existing(name: str, max_ids: dict[str, int]) -> Column:
    return when(col(name) <= max_ids[name], col(name))
