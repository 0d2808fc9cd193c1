from pathlib import Path

import pytest

from aforo.schema import CONSUMPTION_FACT, DATES, LOCATIONS, STAR, TIERS, WEATHER_FACT
from aforo.sources.store import Store
from aforo.sources.tables import LEGACY_TABLE_NAMES
from aforo.warehouse import jobs, table_jobs
from aforo.warehouse.gates import (
    ConstraintViolationError,
    EmptyFactError,
    checked_change,
)
from aforo.warehouse.migration import build_audit_report, quarantine_table_name
from tests.support import write_data_dir, frame, make_weather_reading, record, values

DAY = ("2018-02-28", 2018, 2, 28, 1)
LEGACY_TABLES = {
    "old_dim_tiempo": [
        (1, *DAY[:-1], 7),
        (2, *DAY),
        (3, *DAY),
        (4, None, 2018, 13, 1, 1),
    ],
    "old_dim_ubicacion": [
        (9, "Sur", "Lago", 1, 1),
        (8, "Sur", "Lago"),
        (7, "Sur", "x" * 256),
    ],
    "old_dim_indice_des": [(5, "BAJO"), (6, None)],
    "old_fact_consumo": [*[(1, 3, 9, 5)] * 3, *[(2, 1, 8, 5)] * 2, (3, 2, 99, None)],
    "old_fact_clima": [(1, 1, 30), (3, 2, 20), (2, 3, 10)],
}


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory) -> Store:
    base_dir = tmp_path_factory.mktemp("migration")
    jobs.warehouse_constrained_migration(
        spark, write_data_dir(base_dir, **LEGACY_TABLES), str(base_dir / "new")
    )
    return Store(spark, str(base_dir / "new"))


def test_migration_assigns_first_matching_outcome_to_each_row(migrated):
    release = migrated.release(1)
    null_keys = (None, None, None)
    assert values(build_audit_report(release, LEGACY_TABLE_NAMES)) == [
        ("old_dim_indice_des", 5, "loaded", 1, None, None, 5),
        ("old_dim_indice_des", 6, "not_null", 1, *null_keys),
        ("old_dim_tiempo", 1, "range", 1, *null_keys),
        ("old_dim_tiempo", 2, "loaded", 1, 2, None, None),
        ("old_dim_tiempo", 3, "merged", 1, 2, None, None),
        ("old_dim_tiempo", 4, "not_null", 1, *null_keys),
        ("old_dim_ubicacion", 7, "length", 1, *null_keys),
        ("old_dim_ubicacion", 8, "loaded", 1, None, 8, None),
        ("old_dim_ubicacion", 9, "merged", 1, None, 8, None),
        ("old_fact_clima", 1, "foreign_key", 1, *null_keys),
        ("old_fact_clima", 2, "loaded", 1, 2, None, None),
        ("old_fact_clima", 3, "unique", 1, *null_keys),
        ("old_fact_consumo", 1, "loaded", 1, 2, 8, 5),
        ("old_fact_consumo", 1, "unique", 2, *null_keys),
        ("old_fact_consumo", 2, "foreign_key", 2, *null_keys),
        ("old_fact_consumo", 3, "not_null", 1, *null_keys),
    ]
    assert {table: release[table].schema for table in STAR} == STAR
    quarantined_df = release[quarantine_table_name(WEATHER_FACT)]
    assert values(quarantined_df, "id_tiempo", "temp_maxima") == [(1, 30), (2, 20)]


@pytest.mark.parametrize(
    "table, row, rule",
    [
        (TIERS.table, (50, None), "not_null"),
        (DATES.table, (50, "2018-03-01", 2018, 3, 32, 2), "range"),
        (LOCATIONS.table, (50, "Sur", "Lago"), "unique"),
        (CONSUMPTION_FACT, (50, 2, 9, 5), "foreign_key"),
    ],
)
def test_manual_change_is_rolled_back_on_constraint_violation(
    spark, migrated, table, row, rule
):
    files_before = set(Path(migrated.root).rglob("*"))
    with pytest.raises(ConstraintViolationError, match=rule), checked_change(
        migrated
    ) as draft:
        draft.append(table, frame(spark, LEGACY_TABLE_NAMES[table], [row]))
    assert set(Path(migrated.root).rglob("*")) == files_before


@pytest.mark.parametrize(
    "job",
    [table_jobs.fact_consumption_append, jobs.warehouse_refresh, jobs.warehouse_import],
)
def test_jobs_enforce_constraints_after_migration(spark, migrated, tmp_path, job):
    feeds = {
        "staging_consumo": [record(indice_des="x" * 51)],
        "staging_clima": [make_weather_reading()],
    }
    with pytest.raises(ConstraintViolationError, match="length"):
        job(spark, write_data_dir(tmp_path, **feeds, **LEGACY_TABLES), migrated.root)
    assert migrated.latest().number == 1


def test_migration_does_not_publish_if_fact_table_is_empty(spark, store, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "in", **LEGACY_TABLES | {"old_fact_clima": [(1, 1)]}
    )
    with pytest.raises(EmptyFactError, match=WEATHER_FACT):
        jobs.warehouse_constrained_migration(spark, data_dir, store.root)
    assert not store.latest()
