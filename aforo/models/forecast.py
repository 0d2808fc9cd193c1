"""Forecast consumption per account as a neighbourhood's recent level times a citywide factor.

A period's factor depends on its season and its temperature anomaly relative to the seasonal mean.
The level is the median of the latest periods after dividing out their factors, so that an outlier
such as a leak or a bad meter reading does not carry into the next year.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    first,
    lit,
    log,
    sort_array,
    when,
)

from aforo.functions.calendar import PERIODS_PER_YEAR, period_index
from aforo.functions.lookup import lookup
from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.plans.neighbourhoods import compute_period_means
from aforo.plans.summary import with_weather
from aforo.schema import LOCATION, PERIOD

RECENT_PERIODS = 6

# Ridge penalties to avoid overfitting a short history: one per season and one for temperature.
_PENALTIES = [0.01] * PERIODS_PER_YEAR + [1.0]

# Clip temperature anomalies to this many degrees to limit the impact of faulty sensors.
_MAX_ANOMALY = 5.0


def backtest(facts: DataFrame, predictors: DataFrame) -> DataFrame:
    """Return the latest year's ``actual`` consumption and two predictions from earlier years only.

    ``baseline`` carries the neighbourhood's last training value forward; ``forecast`` is the model's.
    """
    actuals, [latest_year] = checkpoint_with_metrics(
        compute_period_means(facts, "actual"), F.max("anio")
    )
    actuals = actuals.withColumn(
        "known", when(col("anio") < lit(latest_year), col("actual"))
    )
    factor = lookup(_fit_period_factors(actuals, predictors), period_index())

    # A neighbourhood has one row per period, which bounds the window and the collected list.
    history_window = (
        Window.partitionBy(*LOCATION)
        .orderBy(period_index().desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    levels = collect_list(col("known") / factor).over(history_window)
    median = expr(
        "(get(recent, (size(recent) - 1) >> 1) + get(recent, size(recent) >> 1)) / 2"
    )
    return (
        actuals.withColumns(
            {
                "baseline": first("known", ignorenulls=True).over(history_window),
                "recent": sort_array(F.slice(levels, 1, RECENT_PERIODS)),
            }
        )
        .filter("known IS NULL AND baseline IS NOT NULL")
        .select(
            *LOCATION,
            *PERIOD,
            "actual",
            "baseline",
            (median * factor).alias("forecast")
        )
    )


def error_metrics() -> list[Column]:
    """Return backtest aggregates: row count and mean absolute error of the model and baseline."""
    return [
        expr("count(*) AS held_out"),
        expr("avg(abs(forecast - actual)) AS error"),
        expr("avg(abs(baseline - actual)) AS baseline_error"),
    ]


def _fit_period_factors(actuals: DataFrame, predictors: DataFrame) -> dict[int, float]:
    """Fit period factors by ridge regression on log consumption demeaned by neighbourhood."""
    log_consumption = log("known")
    periods = (
        actuals.withColumn(
            "excess",
            log_consumption - avg(log_consumption).over(Window.partitionBy(*LOCATION)),
        )
        .groupBy(*PERIOD)
        .agg(F.round(avg("excess"), 8).alias("excess"))
    )
    rows = (
        with_weather(periods, predictors, "left")
        .withColumn("period", period_index())
        .collect()
    )
    rows.sort(key=lambda row: row.period)
    train_rows = [row for row in rows if row.excess is not None]

    def build_features(row: Row) -> list[float]:
        same_season = [other for other in train_rows if other.bimestre == row.bimestre]
        season_temps = [
            other.temperatura for other in same_season if other.temperatura is not None
        ]
        anomaly = (
            row.temperatura - np.mean(season_temps)
            if season_temps and row.temperatura is not None
            else 0
        )
        season_one_hot = np.eye(PERIODS_PER_YEAR)[row.bimestre - 1]
        return [*season_one_hot, np.clip(anomaly, -_MAX_ANOMALY, _MAX_ANOMALY)]

    design = np.array([build_features(row) for row in train_rows]).reshape(
        -1, len(_PENALTIES)
    )
    targets = np.array([row.excess for row in train_rows])
    weights = np.linalg.solve(
        design.T @ design + np.diag(_PENALTIES), design.T @ targets
    )
    return {row.period: np.exp(weights @ build_features(row)) for row in rows}
