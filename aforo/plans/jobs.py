"""Analysis jobs over the feeds or the warehouse in a data directory.

Jobs that write output save it to ``out``, which defaults to a new directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.operators.frames import union_by_name
from aforo.plans import (
    consumption,
    inputs,
    listings,
    neighbourhoods,
    sites,
    spread,
    summary,
    weather,
)
from aforo.runtime import resolve_output_dir
from aforo.schema import LOCATION, PERIOD
from aforo.sources.sinks import write_table, write_tables

# Row limit for the borough listing in the supplementary report.
BOROUGH_LISTING_LENGTH = 20


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise consumption, temperature, hot days, cold days and rainfall per period."""
    return summary.period_summary(inputs.figures(spark, data_dir, PERIOD)).orderBy(
        *PERIOD
    )


def period_summary_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise consumption and weather per period with exact totals, for source reconciliation."""
    return summary.build_exact_period_summary(
        inputs.figures(spark, data_dir, PERIOD)
    ).orderBy(*PERIOD)


def consumption_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate citywide consumption with temperature and rainfall across periods."""
    summary_df = summary.period_summary(inputs.figures(spark, data_dir, PERIOD))
    return summary_df.agg(*summary.correlation_exprs())


def borough_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate consumption with temperature, rainfall and humidity per borough and tier."""
    return summary.compute_correlations_by(
        inputs.figures(spark, data_dir), "alcaldia", "indice_des"
    )


def threshold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded, hot and cold days of each period."""
    period_weather = weather.periods(inputs.read_daily_weather(spark, data_dir))
    return period_weather.select(*PERIOD, "dias", "dias_ola_calor", "dias_frio")


def weather_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rainfall and mean, maximum and minimum temperature per period."""
    return weather.build_period_listing(
        weather.periods(inputs.read_daily_weather(spark, data_dir))
    )


def heat_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of three or more consecutive hot days, which per-period counts do not show."""
    return weather.detect_heat_waves(inputs.read_daily_weather(spark, data_dir))


def borough_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean consumption and record count per period and borough."""
    return consumption.compute_period_totals(
        inputs.tallies(spark, data_dir), "alcaldia"
    )


def tier_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean consumption and record count per period and development tier."""
    return consumption.compute_period_totals(
        inputs.tallies(spark, data_dir), "indice_des"
    )


def top_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten boroughs by total consumption, with their record-level mean."""
    return listings.top_boroughs(inputs.tallies(spark, data_dir))


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tiers by total consumption, with their record-level mean."""
    return listings.list_tier_totals(inputs.tallies(spark, data_dir))


def top_borough_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten borough-period pairs by total consumption."""
    return listings.list_top_borough_periods(inputs.tallies(spark, data_dir)).select(
        "row_no", *PERIOD, "alcaldia", "total_agua", "consumo_promedio", "registros"
    )


def main_analysis_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the period summary, its correlations and the breakdown by borough and tier.

    Returns the breakdown.
    """
    report_inputs = inputs.figures(spark, data_dir).pinned()
    summary_df = summary.period_summary(report_inputs)
    breakdown = listings.list_totals_by_period(
        report_inputs.tallies, "alcaldia", "indice_des"
    )
    results = {
        "period_summary": summary_df.orderBy(*PERIOD),
        "breakdown": breakdown.drop("registros"),
        "correlations": summary_df.agg(*summary.correlation_exprs()),
    }
    return write_tables(results, resolve_output_dir(spark, out))["breakdown"]


def extra_analysis_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the top boroughs, tier totals, per-period listings of both and the weather summary.

    Returns the union of the four consumption sections.
    """
    partials, period_weather = inputs.figures(spark, data_dir).pinned()
    sections = {
        "top_boroughs": listings.top_boroughs(partials),
        "tier_totals": listings.list_tier_totals(partials),
        "borough_periods": listings.list_totals_by_period(
            partials, "alcaldia", length=BOROUGH_LISTING_LENGTH
        ),
        "tier_periods": listings.list_totals_by_period(partials, "indice_des"),
    }
    results = {
        **sections,
        "weather": weather.build_period_listing(period_weather).orderBy("row_no"),
    }
    written_tables = write_tables(results, resolve_output_dir(spark, out))
    return union_by_name(
        written_tables[section]
        .withColumnsRenamed({"alcaldia": "name", "indice_des": "name"})
        .withColumn("section", lit(section))
        for section in sections
    ).select(
        "section",
        "row_no",
        *PERIOD,
        "name",
        "total_agua",
        "consumo_promedio",
        "registros",
    )


def consumption_hierarchy_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a drill-down table of totals at every level of the time and place hierarchies."""
    totals = consumption.compute_hierarchy_totals(
        inputs.tallies(spark, data_dir, [*PERIOD, *LOCATION])
    )
    return write_table(totals, f"{resolve_output_dir(spark, out)}/hierarchy_totals")


def use_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down consumption per borough and period into domestic, non-domestic and mixed use."""
    return consumption.compute_usage_shares(inputs.read_facts(spark, data_dir))


def neighbourhood_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change and year-to-date consumption per neighbourhood and period."""
    return neighbourhoods.compute_year_over_year(inputs.read_facts(spark, data_dir))


def top_neighbourhoods_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five neighbourhoods by consumption in each borough and period."""
    return neighbourhoods.rank_within_borough(inputs.read_facts(spark, data_dir))


def approx_heavy_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the neighbourhoods that account for at least one percent of their borough's records."""
    return neighbourhoods.heavy(inputs.read_facts(spark, data_dir))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site and neighbourhood counts per period, per year and overall."""
    return sites.estimate_distinct_sites(inputs.read_site_facts(spark, data_dir))


def approx_consumption_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-account consumption for each borough and tier."""
    return spread.estimate_percentiles(
        inputs.read_facts(spark, data_dir), ["alcaldia", "indice_des"]
    )


def consumption_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly inequality in per-account consumption, citywide and within tiers."""
    return spread.compute_inequality(inputs.read_facts(spark, data_dir))


def consumption_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely leaks or misreadings: records above three times their site's median."""
    return sites.detect_spikes(inputs.read_site_facts(spark, data_dir))


def consumption_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's period-over-period change into consumption and coverage changes."""
    return sites.compute_change_breakdown(inputs.read_site_facts(spark, data_dir))


def site_tier_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the history of each site's development tier, with validity dates for each version."""
    history = sites.build_tier_history(inputs.read_site_facts(spark, data_dir))
    return write_table(history, f"{resolve_output_dir(spark, out)}/site_tier_history")
