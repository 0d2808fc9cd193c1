"""Compare each job's output with its reference SQL, run in DuckDB on the same tables."""

import pytest

from aforo.catalog import JOBS
from aforo.definitions import statements
from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_matches_reference_sql,
    write_data_dir,
    settings,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in statements()]

# Jobs that must return rows for empty groups, or that branch on runtime data statistics.
EMPTY_INPUT_JOBS = [
    "borough_extremes",
    "constraint_violations",
    "consumption_change_breakdown",
    "consumption_hierarchy_totals",
    "consumption_hotspot_regions",
    "consumption_period_backfill",
    "consumption_weather_correlation",
    "coordinate_borough_audit",
    "fact_consumption_append",
    "kpi_report",
    "load_reconciliation",
    "missing_location_recovery",
    "stream_period_summary",
    "warehouse_bootstrap_restart",
    "warehouse_incremental_refresh",
    "warehouse_release_diff",
    "warehouse_validation_report",
]

# Together, these jobs cover every operator that has a separate code path for large inputs.
SIZE_DEPENDENT_JOBS = [
    "borough_lookup",
    "boroughs_collated",
    "consumption_hotspot_regions",
    "consumption_inequality",
    "consumption_spikes",
    "coordinate_borough_audit",
    "fact_consumption_append",
    "main_analysis_report",
    "map_selection_flags",
    "map_viewport_bounds",
    "missing_location_recovery",
    "neighbourhood_name_clusters",
    "warehouse_constrained_migration",
]


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_data_dir(tmp_path)
    assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_matches_reference_sql_on_large_input_code_paths(spark, awkward_data, name):
    with settings(spark, LOW_THRESHOLD_CONF):
        assert_matches_reference_sql(
            JOBS[name](spark, awkward_data), name, awkward_data
        )
