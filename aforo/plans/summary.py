"""Combined consumption and weather summaries.

Consumption is reported per period and weather per day. Both are aggregated to period grain before
the join, because joining on date would keep only one day of weather per period.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count

from aforo.functions.decimals import round_for_report
from aforo.functions.statistics import pearson
from aforo.operators.checkpoints import checkpoint_concurrently
from aforo.plans import consumption, star, weather
from aforo.schema import PERIOD

# The finest grain used by the reports and the dashboard.
REPORT_GRAIN = [*PERIOD, "alcaldia", "indice_des"]

_DAY_COUNTS = ["dias_ola_calor", "dias_frio"]


class Figures(NamedTuple):
    """Inputs shared by all reports: partial consumption aggregates and per-period weather."""

    tallies: DataFrame
    weather: DataFrame

    @classmethod
    def of_feeds(
        cls, consumption_feed: DataFrame, weather_feed: DataFrame
    ) -> "Figures":
        return cls(
            consumption.tallies(consumption.build_facts(consumption_feed)),
            weather.periods(weather.aggregate_daily(weather_feed)),
        )

    @classmethod
    def of_star(
        cls,
        tables: star.Star,
        grain: Sequence[str] = REPORT_GRAIN,
        bimesters: Sequence[int] | None = None,
    ) -> "Figures":
        return cls(
            star.tallies(tables, grain, bimesters),
            weather.periods(star.get_daily_weather(tables)),
        )

    def pinned(self) -> "Figures":
        """Checkpoint the inputs so that reports share one source scan and stay consistent."""
        aggregates_df = consumption.merge_partial_aggregates(self.tallies, REPORT_GRAIN)
        return Figures(*checkpoint_concurrently(aggregates_df, self.weather))


def with_weather(df: DataFrame, weather_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join weather on the period. ``weather_df`` is broadcast as it has at most six rows a year."""
    return df.join(broadcast(weather_df), PERIOD, how)


def period_summary(figures: Figures) -> DataFrame:
    """Summarize consumption, temperature, hot and cold days and rain for periods in both feeds."""
    return with_weather(
        consumption.compute_period_totals(figures.tallies), figures.weather
    ).select(
        *PERIOD,
        "total_agua",
        "consumo_promedio",
        "temp_promedio",
        *_DAY_COUNTS,
        round_for_report("lluvia_total").alias("total_lluvia"),
    )


def build_exact_period_summary(figures: Figures) -> DataFrame:
    """Build the period summary with unrounded consumption and rain, for source reconciliation."""
    return with_weather(
        consumption.merge_partial_aggregates(figures.tallies, PERIOD), figures.weather
    ).select(
        *PERIOD,
        col("total_sum").alias("total_agua"),
        "temp_promedio",
        *_DAY_COUNTS,
        col("lluvia_total").alias("total_lluvia"),
    )


def correlation_exprs() -> list[Column]:
    """Return aggregates that correlate a period summary's consumption with temperature and rain."""
    return [
        pearson("total_agua", "temp_promedio").alias("correlacion_consumo_temperatura"),
        pearson("total_agua", "total_lluvia").alias("correlacion_consumo_lluvia"),
    ]


def compute_correlations_by(figures: Figures, *keys: str) -> DataFrame:
    """Correlate consumption with temperature, rain and humidity, grouped by ``keys``."""
    return (
        with_weather(
            consumption.compute_period_totals(figures.tallies, *keys), figures.weather
        )
        .withColumn("total_lluvia", round_for_report("lluvia_total"))
        .groupBy(*keys)
        .agg(
            count("*").alias("bimestres"),
            pearson("total_agua", "temp_promedio").alias("r_temperatura"),
            pearson("total_agua", "total_lluvia").alias("r_lluvia"),
            pearson("total_agua", "humedad_promedio").alias("r_humedad"),
        )
    )
