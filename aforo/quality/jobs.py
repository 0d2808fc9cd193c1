"""Data quality jobs for the feeds or warehouse in a data directory. No job modifies its input.

``side_dir`` is the directory containing the expected boroughs and defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from aforo.plans import inputs
from aforo.quality import constraints, feeds, validation
from aforo.quality.profile import profile_tables
from aforo.runtime import resolve_output_dir
from aforo.sources.sinks import write_tables
from aforo.sources.tables import (
    read_consumption,
    read_table,
    read_warehouse,
    read_weather,
    resolve_table_names,
)


def warehouse_validation_report(
    spark: SparkSession, data_dir: str, side_dir: str | None = None
) -> DataFrame:
    """Report row counts, orphaned facts, duplicate dates and locations, and map coverage."""
    return validation.build_report(
        read_warehouse(spark, data_dir),
        resolve_table_names(spark, data_dir),
        read_table(spark, side_dir or data_dir, "alcaldias_mapa"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every not-null, range, length and uniqueness rule."""
    violations_df = constraints.count_rule_violations(read_warehouse(spark, data_dir))
    return violations_df.replace(
        resolve_table_names(spark, data_dir), subset=["table_name"]
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IDs referenced by facts but missing from their dimension, for all four foreign keys."""
    violations_df = constraints.find_missing_references(read_warehouse(spark, data_dir))
    return violations_df.replace(
        resolve_table_names(spark, data_dir), subset=["table_name"]
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the consumption facts dropped by dimension joins, with their unmatched foreign keys."""
    return validation.find_orphan_facts(read_warehouse(spark, data_dir))


def coverage_gaps(
    spark: SparkSession, data_dir: str, side_dir: str | None = None
) -> DataFrame:
    """Find the expected boroughs that would have no data on the map."""
    expected_df = read_table(spark, side_dir or data_dir, "alcaldias_mapa")
    reported_df = inputs.tallies(spark, data_dir, ["alcaldia"])
    missing_df = validation.find_missing_boroughs(expected_df, reported_df)
    return missing_df.orderBy("alcaldia").toDF("alcaldia_sin_datos")


def load_reconciliation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reconcile all staged rows and quarantine those a load would reject, with the reason."""
    staged = {
        name: read_table(spark, data_dir, f"staging_{name}")
        for name in feeds.LOAD_CRITERIA
    }
    rejected = {name: feeds.find_rejected_rows(name, df) for name, df in staged.items()}
    quarantined = write_tables(rejected, f"{resolve_output_dir(spark, out)}/quarantine")
    return feeds.reconcile_feeds(staged, quarantined)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both feeds: nulls, distinct values, ranges and string lengths."""
    table_names = ["staging_consumo", "staging_clima"]
    return profile_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def consumption_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per borough with an inconsistent period or inconsistent measures."""
    return feeds.count_inconsistencies(read_consumption(spark, data_dir))


def repeated_site_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites reported more than once in a period. Loads do not deduplicate these reports."""
    return feeds.find_duplicate_reports(inputs.read_site_facts(spark, data_dir))


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods between a site's reports, where totals are understated."""
    return feeds.find_reporting_gaps(inputs.read_site_facts(spark, data_dir))


def weather_reading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with out-of-range, duplicate or conflicting readings. Loads include them all."""
    return feeds.audit_weather_readings(read_weather(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges without temperature data and count the consumption facts in each."""
    return feeds.weather_gaps(
        inputs.read_daily_weather(spark, data_dir), inputs.read_facts(spark, data_dir)
    )
