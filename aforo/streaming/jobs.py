"""Jobs that process a data directory's available feeds into the tables in ``out``, then stop.

Rerunning a job with the same ``out`` resumes from its checkpoint, even after a crash. It reads
unprocessed files from any data directory and fails if a processed file has been modified.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aforo.runtime import resolve_output_dir
from aforo.schema import CONSUMPTION_FEED, FACT_KEY, WEATHER_FEED
from aforo.sources.store import Release, Store
from aforo.streaming import flows
from aforo.streaming.arrivals import process_available
from aforo.streaming.sink import Flow
from aforo.warehouse.views import compute_location_totals

_RECORDS = {"staging_consumo": CONSUMPTION_FEED.names}
_WATER = {"staging_consumo": [*FACT_KEY, "consumo_total", "consumo_prom"]}
_WEATHER = {"staging_clima": WEATHER_FEED.names}


def stream_consumption_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load consumption into the star schema and return totals by location."""
    return compute_location_totals(
        _run(spark, data_dir, out, flows.consumption_ingest, _RECORDS)
    )


def stream_weather_daily(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the daily weather aggregates, correcting days that receive late readings."""
    return _run(spark, data_dir, out, flows.weather_daily, _WEATHER)["weather_daily"]


def stream_period_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the period summary from the independent consumption and weather feeds."""
    return _run(spark, data_dir, out, flows.period_summary, _WATER | _WEATHER)[
        "period_summary"
    ]


def stream_borough_ranking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each period's borough ranking as consumption records arrive."""
    return _run(spark, data_dir, out, flows.borough_ranking, _WATER)["borough_ranking"]


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one alert per day and kind as soon as the station reports a hot or a cold reading."""
    return _run(spark, data_dir, out, flows.threshold_alerts, _WEATHER)[
        "threshold_alerts"
    ]


def stream_rain_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize rain readings, including late data, into events split by a six-hour dry gap."""
    return _run(spark, data_dir, out, flows.rain_events, _WEATHER)["rain_events"]


def _run(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    build: Callable[..., Flow],
    feeds: dict,
) -> Release:
    return process_available(
        Store(spark, resolve_output_dir(spark, out)), data_dir, feeds, build
    )
