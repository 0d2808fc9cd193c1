"""Aggregations of weather station readings by day, period and weather event.

Every plan starts with a map-side aggregation into time buckets, so downstream row counts depend
on the date range rather than the frequency of the readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    floor,
    hour,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from aforo.functions.calendar import period_from_date
from aforo.functions.decimals import mean, ratio, round_for_report
from aforo.operators.frames import filter_not_null
from aforo.operators.spans import sessionize
from aforo.schema import PERIOD, REPORTED

# In degrees Celsius. A day is hot if max >= HOT_THRESHOLD and cold if min <= COLD_THRESHOLD.
HOT_THRESHOLD = 28
COLD_THRESHOLD = 10

MIN_HEAT_WAVE_DAYS = 3
RAIN_EVENT_GAP_HOURS = 6


def prepare_readings(feed: DataFrame) -> DataFrame:
    """Drop readings without a timestamp and add the local date as ``fecha``."""
    return filter_not_null(feed, ["fecha_hora"]).withColumn(
        "fecha", F.col("fecha_hora").cast("date")
    )


def daily_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for daily weather metrics."""
    return [
        count("fecha_hora").alias("lecturas"),
        F.max("temperatura").alias("temp_maxima"),
        F.min("temperatura").alias("temp_minima"),
        mean("temperatura").alias("temp_promedio"),
        mean("humedad_relativa").alias("humedad_promedio"),
        F.sum("lluvia").alias("lluvia_total"),
    ]


def aggregate_daily(feed: DataFrame) -> DataFrame:
    """Aggregate readings by day, including days whose measurements are all null."""
    return prepare_readings(feed).groupBy("fecha").agg(*daily_agg_exprs())


def aggregate_daily_unrounded(feed: DataFrame) -> DataFrame:
    """Compute only the daily metrics that `build_predictors` needs, with double-precision means."""
    source_cols = {
        "temp_promedio": "temperatura",
        "humedad_promedio": "humedad_relativa",
    }
    mean_exprs = [
        ratio(f"sum({col})", f"count({col})").alias(name)
        for name, col in source_cols.items()
    ]
    return (
        prepare_readings(feed)
        .groupBy("fecha")
        .agg(*mean_exprs, F.sum("lluvia").alias("lluvia_total"))
    )


def periods(
    daily_df: DataFrame,
    hot_threshold: float = HOT_THRESHOLD,
    cold_threshold: float = COLD_THRESHOLD,
) -> DataFrame:
    """Aggregate daily weather by period, weighting each day equally in the means.

    Existing period columns, such as those from the warehouse, are used as is.
    """
    if "bimestre" not in daily_df.columns:
        daily_df = daily_df.withColumns(period_from_date("fecha"))
    return daily_df.groupBy(*PERIOD).agg(
        count("*").alias("dias"),
        expr(f"count_if(temp_maxima >= {hot_threshold}) AS dias_ola_calor"),
        expr(f"count_if(temp_minima <= {cold_threshold}) AS dias_frio"),
        mean("temp_promedio", REPORTED).alias("temp_promedio"),
        mean("humedad_promedio", REPORTED).alias("humedad_promedio"),
        F.max("temp_maxima").alias("temp_maxima"),
        F.min("temp_minima").alias("temp_minima"),
        F.sum("lluvia_total").alias("lluvia_total"),
    )


def period_number() -> Column:
    """Return each period's chronological row number. Assumes one row per period."""
    return row_number().over(Window.orderBy(*PERIOD)).cast("long")


def build_period_listing(periods_df: DataFrame) -> DataFrame:
    """List rounded mean, max and min temperature and total rain, with chronological row numbers."""
    return periods_df.select(
        *PERIOD,
        "temp_promedio",
        round_for_report("temp_maxima").alias("temp_maxima_periodo"),
        round_for_report("temp_minima").alias("temp_minima_periodo"),
        round_for_report("lluvia_total").alias("lluvia_total"),
        period_number().alias("row_no"),
    )


def build_predictors(daily_df: DataFrame) -> DataFrame:
    """Build unrounded ``temperatura``, ``humedad`` and ``lluvia`` model features per period."""
    return (
        daily_df.withColumns(period_from_date("fecha"))
        .groupBy(*PERIOD)
        .agg(
            avg("temp_promedio").cast("double").alias("temperatura"),
            avg("humedad_promedio").cast("double").alias("humedad"),
            F.sum("lluvia_total").cast("double").alias("lluvia"),
        )
    )


def detect_heat_waves(
    daily_df: DataFrame,
    hot_threshold: float = HOT_THRESHOLD,
    min_days: int = MIN_HEAT_WAVE_DAYS,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive hot days and each run's earliest peak day."""
    hot_days_df = daily_df.filter(F.col("temp_maxima") >= hot_threshold)
    peak_sort_key = struct(-F.col("temp_maxima"), "fecha")
    return (
        sessionize(hot_days_df, "fecha", "fecha", pause=lit(2))
        .groupBy("run")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").cast("int").alias("dias"),
            F.max("temp_maxima").alias("peak_temp"),
            min_by("fecha", peak_sort_key).alias("peak_day"),
        )
        .filter(F.col("dias") >= min_days)
        .drop("run")
    )


def get_first_extreme_readings(
    feed: DataFrame,
    hot_threshold: float = HOT_THRESHOLD,
    cold_threshold: float = COLD_THRESHOLD,
) -> DataFrame:
    """Return the earliest extreme reading per day and ``kind``: hot (``calor``) or cold (``frio``)."""
    is_hot = F.col("temperatura") >= hot_threshold
    is_cold = F.col("temperatura") <= cold_threshold
    return (
        prepare_readings(feed)
        .filter(is_hot | is_cold)
        .groupBy("fecha", when(is_hot, "calor").otherwise("frio").alias("kind"))
        .agg(
            F.min("fecha_hora").alias("fecha_hora"),
            min_by("temperatura", "fecha_hora").alias("temperatura"),
        )
    )


def aggregate_rain_slots(feed: DataFrame) -> DataFrame:
    """Aggregate readings with rain into six-hour slots.

    A gap long enough to split events cannot fit in a slot, so its readings belong to one event.
    """
    return (
        prepare_readings(feed)
        .filter(F.col("lluvia") > 0)
        .groupBy(
            "fecha", floor(hour("fecha_hora") / RAIN_EVENT_GAP_HOURS).alias("slot")
        )
        .agg(
            F.min("fecha_hora").alias("started"),
            F.max("fecha_hora").alias("ended"),
            count("*").alias("lecturas"),
            F.sum("lluvia").alias("lluvia_total"),
        )
    )


def sessionize_rain_events(rain_slots_df: DataFrame) -> DataFrame:
    """Sessionize rain slots into events. A gap of six hours or more starts a new event."""
    return (
        sessionize(
            rain_slots_df,
            "started",
            "ended",
            pause=expr(f"INTERVAL {RAIN_EVENT_GAP_HOURS} HOURS"),
        )
        .groupBy("run")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("lecturas").alias("lecturas"),
            F.sum("lluvia_total").alias("lluvia_total"),
        )
        .drop("run")
    )
