"""Recovery drills that validate procedures against real feeds and storage before production use.

Each drill executes a fixed sequence of runs in a new directory and reports the published state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from aforo.operators.frames import labels, union_by_name
from aforo.plans import consumption
from aforo.runtime import resolve_output_dir, clone_session
from aforo.schema import CONSUMPTION_FACT, DATES, LOCATIONS, TIERS, WEATHER_FACT
from aforo.sources.sinks import write_table
from aforo.sources.store import Store
from aforo.sources.tables import read_consumption, read_weather
from aforo.warehouse import jobs, loading, maintenance, views

_COUNT_LABELS = {
    DATES.table: "dates",
    LOCATIONS.table: "locations",
    TIERS.table: "tiers",
    CONSUMPTION_FACT: "consumption_rows",
    WEATHER_FACT: "weather_rows",
}


def warehouse_bootstrap_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap three times, interrupting the first load, and count the visible rows after each.

    The second run must load without creating duplicates, and the third must skip the load.
    """
    store = Store(spark, resolve_output_dir(spark))
    staging_dfs = read_consumption(spark, data_dir), read_weather(spark, data_dir)
    outcomes, visible_dfs = [], []
    for run_no, stop_requested in enumerate([lambda: True, None, None], start=1):
        outcomes.append(
            (run_no, loading.bootstrap(store, *staging_dfs, stop_requested))
        )
        visible_dfs += [
            df.selectExpr(f"{run_no} AS run_no", f"true AS {_COUNT_LABELS[table]}")
            for table, df in store.latest().items()
        ]

    runs_df = labels(spark, outcomes, ["run_no", "outcome"])
    placeholder_df = runs_df.selectExpr(
        "run_no", *[f"NULL AS {name}" for name in _COUNT_LABELS.values()]
    )
    count_exprs = [count(name).alias(name) for name in _COUNT_LABELS.values()]
    return runs_df.join(
        union_by_name([placeholder_df, *visible_dfs])
        .groupBy("run_no")
        .agg(*count_exprs),
        "run_no",
    )


def consumption_period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all years but the last, reload the last two, and return totals per stored period.

    The overlapping year must be overwritten, not duplicated, and earlier years must not change.
    """
    store = Store(spark, resolve_output_dir(spark))
    consumption_df = read_consumption(spark, data_dir)
    latest_year = (
        consumption.build_facts(consumption_df).agg(F.max("anio")).first()[0] or 0
    )
    reference_date = col("fecha_referencia")
    for date_filter in (
        reference_date < _year_start(latest_year),
        reference_date >= _year_start(latest_year - 1),
    ):
        with store.latest().amend() as draft:
            maintenance.reload_periods(draft, consumption_df.filter(date_filter))
    return maintenance.summarise_stored_periods(store.latest())


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy warehouse and refresh it twice, summarising each step in a new session.

    The first refresh must preserve historical data, and the second must not change any values.
    """
    warehouse_dir = resolve_output_dir(spark)
    summaries_dir = resolve_output_dir(spark)
    steps = [jobs.warehouse_import, jobs.warehouse_refresh, jobs.warehouse_refresh]
    for stage, step in enumerate(steps):
        step(spark, data_dir, warehouse_dir)
        reader_session = clone_session(spark)
        views.attach(reader_session, warehouse_dir)
        summary_df = reader_session.sql(
            f"SELECT {stage} AS stage, * FROM {views.PERIOD_VIEW}"
        )
        write_table(summary_df, f"{summaries_dir}/{stage}")
    return spark.read.parquet(f"{summaries_dir}/*")


def _year_start(year: int) -> Column:
    return expr(f"make_date({year}, 1, 1)")
