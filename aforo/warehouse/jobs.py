"""Jobs that load or read a whole warehouse. Loads write to ``out``, by default a new folder."""

from pyspark.sql import DataFrame, SparkSession

from aforo.operators.frames import labels
from aforo.plans import star
from aforo.runtime import resolve_output_dir
from aforo.schema import DATES, LOCATIONS, MEASURES, STAR, TIERS
from aforo.sources.csv import NULL_TOKEN
from aforo.sources.deliveries import FEEDS, staged_deliveries
from aforo.sources.sinks import write_json
from aforo.sources.store import Store
from aforo.sources.tables import (
    read_consumption,
    read_warehouse,
    read_weather,
    resolve_table_names,
)
from aforo.warehouse import loading, maintenance, migration, views
from aforo.warehouse.comparison import diff_warehouses
from aforo.warehouse.gates import LoadRefused

EXAMPLE_SQL = f"""
    SELECT anio, bimestre, alcaldia, borough.total_agua, city.temp_promedio,
           try_divide(double(borough.total_agua), city.total_agua) AS share_of_city
    FROM {views.BOROUGH_VIEW} AS borough JOIN {views.PERIOD_VIEW} AS city USING (anio, bimestre)
"""


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    weather_null_token: str = NULL_TOKEN,
    skip_if_loaded: bool = False,
) -> DataFrame:
    """Load the source CSV files into a validated star schema and publish it atomically.

    Files with a malformed line are skipped and listed in a ``rejected`` folder. The tables and
    views are registered as temp views in the session. Returns the tables' control totals.
    """
    store = Store(spark, resolve_output_dir(spark, out))
    if not (skip_if_loaded and loading.is_loaded(store)):
        _load_feeds(store, data_dir, weather_null_token)
    return views.compute_control_totals(views.attach(spark, store.root))


def csv_to_period_summary(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    weather_null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Load the source CSV files and return the view of consumption and weather by period."""
    warehouse_load(spark, data_dir, out, weather_null_token)
    return spark.table(views.PERIOD_VIEW)


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = True
) -> DataFrame:
    """Rebuild the warehouse from the staged feeds, and return its control totals."""
    store = Store(spark, resolve_output_dir(spark, out))
    feeds = read_consumption(spark, data_dir), read_weather(spark, data_dir)
    loading.rebuild(store, *feeds, strict=strict)
    return views.compute_control_totals(store.latest())


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = True
) -> DataFrame:
    """Load the staged feeds only if the warehouse has no data yet, and return the outcome."""
    store = Store(spark, resolve_output_dir(spark, out))
    feeds = read_consumption(spark, data_dir), read_weather(spark, data_dir)
    outcome = loading.bootstrap(store, *feeds, strict=strict)
    if outcome == "failed":
        raise LoadRefused(f"the feeds in {data_dir} would leave a fact empty")
    return labels(spark, [(outcome,)], ["outcome"])


def warehouse_import(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish an unmodified copy of another warehouse's five tables, and return control totals."""
    store = Store(spark, resolve_output_dir(spark, out))
    loading.import_tables(store, read_warehouse(spark, data_dir))
    return views.compute_control_totals(store.latest())


def warehouse_constrained_migration(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Migrate a warehouse to one that enforces constraints, and return an audit of every row.

    Duplicate dimension members are merged. Rows that violate a constraint go to quarantine tables,
    which are published with the warehouse. Later changes that violate a constraint are rejected.
    """
    store = Store(spark, resolve_output_dir(spark, out))
    release = migration.migrate(read_warehouse(spark, data_dir), store)
    views.register(release)
    return migration.build_audit_report(release, resolve_table_names(spark, data_dir))


def warehouse_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite only the periods and days in the staged feeds, and return control totals."""
    store = Store(spark, resolve_output_dir(spark, out))
    with store.latest().amend() as draft:
        maintenance.refresh(
            draft, read_consumption(spark, data_dir), read_weather(spark, data_dir)
        )
    return views.compute_control_totals(store.latest())


def warehouse_diff(
    spark: SparkSession, data_dir: str, other: str | None = None
) -> DataFrame:
    """List the keys added, removed or changed in the warehouse in ``other``.

    Without ``other``, compare the latest release in ``data_dir`` with the previous release.
    """
    if other:
        return diff_warehouses(
            read_warehouse(spark, data_dir), read_warehouse(spark, other)
        )
    latest = Store(spark, data_dir).latest()
    if latest.number < 2:
        raise FileNotFoundError(f"{data_dir} holds no two releases to compare")
    return diff_warehouses(latest.store.release(latest.number - 1), latest)


def adhoc_view_queries(
    spark: SparkSession, data_dir: str, sql: str = EXAMPLE_SQL
) -> DataFrame:
    """Run ad hoc SQL against the five tables and four views of the warehouse in ``data_dir``.

    The default query returns each borough's share of the city's water consumption per period.
    """
    views.attach(spark, data_dir)
    return spark.sql(sql)


def star_wide_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the consumption facts with all dimension attributes as flat JSON, and read it back."""
    attributes = [
        name for dim in (DATES, LOCATIONS, TIERS) for name in STAR[dim.table].names[1:]
    ]
    wide_df = star.join_dimensions(read_warehouse(spark, data_dir), attributes)
    path = f"{resolve_output_dir(spark, out)}/consumo"
    return write_json(wide_df.select("id_fact", *attributes, *MEASURES), path)


def _load_feeds(store: Store, data_dir: str, weather_null_token: str) -> None:
    with staged_deliveries(
        store.spark, data_dir, store.root, weather_null_token
    ) as staged_dfs:
        for feed, df in zip(FEEDS, staged_dfs):
            if df.isEmpty():
                raise LoadRefused(f"the {feed.name} feed has no data in a sound file")
        loading.rebuild(store, *staged_dfs, strict=True)
