from collections import Counter
from datetime import date

import pytest

from aforo.plans import star
from aforo.plans.jobs import period_summary
from aforo.quality.constraints import list_violated_constraints
from aforo.quality.validation import find_orphan_facts
from aforo.schema import CONSUMPTION_FACT, MEASURES, STAR, WEATHER_FACT
from aforo.sources.tables import read_table, read_warehouse
from aforo.warehouse import table_jobs as jobs
from aforo.warehouse.gates import EmptyFactError, LoadRefused
from aforo.warehouse.jobs import warehouse_rebuild, warehouse_refresh
from tests.support import (
    assert_matches_reference_sql,
    write_data_dir,
    make_weather_reading,
    record,
    values,
)


def test_existing_locations_keep_id_and_original_coordinates(spark, store, tmp_path):
    initial_dir = write_data_dir(
        tmp_path / "1", staging_consumo=[record(colonia="M", latitud=1)]
    )
    new_records = [record(colonia=name, latitud=2) for name in "AMZ"]
    [original_row] = values(jobs.dim_location(spark, initial_dir, store.root))
    updated_df = jobs.dim_location(
        spark, write_data_dir(tmp_path / "2", staging_consumo=new_records), store.root
    )
    assert values(updated_df)[0] == original_row
    assert len(set(values(updated_df, "id_ubicacion"))) == updated_df.count() == 3


def test_merge_assigns_ids_above_existing_max_and_rerun_is_noop(
    spark, store, awkward_data
):
    id_pairs = values(
        jobs.dim_time_merge(spark, awkward_data, store.root), "id_tiempo", "old_id"
    )
    inserted_ids = [new_id for new_id, old_id in id_pairs if old_id is None]
    assert len(set(inserted_ids)) == len(inserted_ids) and min(inserted_ids) > 2**40
    release_number = store.latest().number
    jobs.dim_time_merge(spark, awkward_data, store.root)
    assert store.latest().number == release_number


def test_new_dimension_ids_skip_orphan_keys_and_fact_ids_stay_unique(
    spark, store, tmp_path
):
    data_dir = write_data_dir(
        tmp_path / "in",
        old_dim_tiempo=[(1, "2018-02-28")],
        old_dim_ubicacion=[(1, "Sur", "Lago")],
        old_dim_indice_des=[(1, "BAJO")],
        old_fact_consumo=[(1, 2, 1, 1), (2, 1, 2, 1), (3, 1, 1, 2)],
        staging_consumo=[record()] * 2,
    )
    for _ in range(2):
        facts_df = jobs.fact_consumption_append(spark, data_dir, store.root)
    assert len(set(values(facts_df, "id_fact"))) == facts_df.count() == 7
    assert values(find_orphan_facts(store.latest()), "id_fact") == [(1,), (2,), (3,)]


def test_weather_upsert_preserves_ids_and_satisfies_constraints(spark, store, tmp_path):
    initial_readings = [
        make_weather_reading("2019-01-01T08:00", 5),
        make_weather_reading("2019-01-02T08:00", 6),
    ]
    initial_dir = write_data_dir(
        tmp_path / "1", staging_consumo=[record()], staging_clima=initial_readings
    )
    warehouse_rebuild(spark, initial_dir, store.root)
    original_ids = values(
        star.get_daily_weather(store.latest()), "fecha", "id_fact_clima"
    )

    new_readings = [
        make_weather_reading("2019-01-02T09:00", None),
        make_weather_reading("2019-01-03T09:00", 8),
    ]
    batch_dir = write_data_dir(tmp_path / "2", staging_clima=new_readings)
    assert values(
        jobs.fact_weather_upsert(spark, batch_dir, store.root), "fecha", "action"
    ) == [
        (date(2019, 1, 1), "kept"),
        (date(2019, 1, 2), "updated"),
        (date(2019, 1, 3), "inserted"),
    ]
    upserted_release = store.latest()
    assert values(star.get_daily_weather(upserted_release), "dia", "temp_maxima") == [
        (1, 5),
        (2, None),
        (3, 8),
    ]
    assert (
        values(star.get_daily_weather(upserted_release), "fecha", "id_fact_clima")[:2]
        == original_ids
    )
    assert list_violated_constraints(upserted_release) == []

    jobs.fact_weather_upsert(spark, batch_dir, store.root)
    assert values(store.latest()[WEATHER_FACT]) == values(
        upserted_release[WEATHER_FACT]
    )


def test_period_reload_overwrites_whole_period_and_is_idempotent(
    spark, store, tmp_path
):
    initial_records = [
        record("2019-01-31", 1),
        record("2019-02-28", 2),
        record("2019-04-30", 3),
    ]
    corrected_records = [record("2019-02-28", 7), record("2019-04-30", 9, colonia=None)]
    for run, records in enumerate(
        [initial_records, corrected_records, corrected_records]
    ):
        batch_dir = write_data_dir(tmp_path / str(run), staging_consumo=records)
        result_df = jobs.consumption_period_reload(spark, batch_dir, store.root)
    assert values(result_df) == [(2019, 1, 1, 7, 3), (2019, 2, 1, 3, 1)]


def test_location_repair_changes_only_location_ids_and_is_idempotent(
    spark, store, awkward_data
):
    jobs.duplicate_location_repair(spark, awkward_data, store.root)
    repaired_release = store.latest()
    unchanged_columns = ["id_fact", "id_tiempo", "id_indice_des", *MEASURES]
    original_df = read_table(spark, awkward_data, "old_fact_consumo")
    assert values(repaired_release[CONSUMPTION_FACT], *unchanged_columns) == values(
        original_df, *unchanged_columns
    )

    rerun_df = jobs.duplicate_location_repair(spark, awkward_data, store.root)
    assert set(values(rerun_df, "removed", "repointed")) == {(0, 0)}
    assert store.latest().number == repaired_release.number


def test_individually_built_tables_have_unique_ids_and_valid_foreign_keys(
    spark, store, awkward_data
):
    builders = [
        jobs.dim_time,
        jobs.dim_location,
        jobs.dim_tier,
        jobs.fact_consumption,
        jobs.fact_weather_daily,
    ]
    result_dfs = [build(spark, awkward_data, store.root) for build in builders]
    for result_df, (table, schema) in zip(result_dfs, STAR.items()):
        id_columns = [name for name in schema.names if name.startswith("id_")]
        assert values(result_df, *id_columns) == values(
            store.latest()[table].dropna(subset=id_columns), *id_columns
        )
    assert list_violated_constraints(store.latest()) == []


@pytest.mark.parametrize(
    "names",
    [
        ["dim_location_merge", "fact_consumption_append", "dim_time_merge"],
        ["dim_time_merge", "dim_location_merge", "fact_consumption_append"],
        ["fact_weather_upsert", "fact_consumption_append", "dim_location_merge"],
    ],
)
def test_jobs_preserve_existing_rows_regardless_of_run_order(
    spark, store, awkward_data, names
):
    results = {
        name: getattr(jobs, name)(spark, awkward_data, store.root) for name in names
    }
    for table, original_df in read_warehouse(spark, awkward_data).items():
        if table != WEATHER_FACT:
            assert Counter(values(original_df)) <= Counter(
                values(store.latest()[table])
            )
    standalone_df = jobs.fact_consumption_append(spark, awkward_data)
    compared_columns = standalone_df.drop("id_fact", "old_location_id").columns
    assert values(results["fact_consumption_append"], *compared_columns) == values(
        standalone_df, *compared_columns
    )


@pytest.mark.parametrize(
    "first, then",
    [
        ("dim_time_merge", "duplicate_location_repair"),
        ("dim_location_merge", "fact_weather_upsert"),
    ],
)
def test_job_seeds_missing_tables_in_partially_loaded_store(
    spark, store, awkward_data, first, then
):
    getattr(jobs, first)(spark, awkward_data, store.root)
    assert_matches_reference_sql(
        getattr(jobs, then)(spark, awkward_data, store.root), then, awkward_data
    )


def test_legacy_facts_are_rejected_when_dimension_ids_differ(
    spark, store, awkward_data
):
    jobs.dim_location(spark, awkward_data, store.root)
    with pytest.raises(LoadRefused, match="would not fit dim_ubicacion"):
        jobs.fact_consumption_append(spark, awkward_data, store.root)
    assert store.latest().number == 1


@pytest.fixture
def live(spark, store, tmp_path) -> str:
    """Build a two-period warehouse with one consumption record and one weather day per period."""
    records = [record("2019-02-28", 1), record("2019-04-30", 2)]
    readings = [
        make_weather_reading("2019-01-01T12:00", rain=3),
        make_weather_reading("2019-03-01T12:00", rain=4),
    ]
    data_dir = write_data_dir(
        tmp_path / "live", staging_consumo=records, staging_clima=readings
    )
    warehouse_rebuild(spark, data_dir, store.root)
    return store.root


def test_empty_batch_leaves_published_fact_tables_unchanged(
    spark, store, live, tmp_path
):
    for job in (jobs.fact_consumption, jobs.fact_weather_daily):
        with pytest.raises(EmptyFactError):
            job(spark, write_data_dir(tmp_path / "empty"), live)
    assert store.latest().number == 1


def test_reload_updates_reports_without_rewriting_other_partitions(
    spark, store, live, tmp_path
):
    def get_period_totals() -> list[tuple]:
        return values(
            period_summary(spark, live), "bimestre", "total_agua", "total_lluvia"
        )

    feeds = {
        "staging_consumo": [record("2019-01-15", 7)],
        "staging_clima": [make_weather_reading(rain=8)],
    }
    batch_dir = write_data_dir(tmp_path / "later", **feeds)
    jobs.consumption_period_reload(spark, batch_dir, live)
    assert get_period_totals() == [(1, 7, 3), (2, 2, 4)]
    warehouse_refresh(spark, batch_dir, live)
    assert get_period_totals() == [(1, 7, 8), (2, 2, 4)]
    partitions_before, partitions_after = (
        set(store.release(number).folders(CONSUMPTION_FACT)) for number in (1, 3)
    )
    assert [
        path.rpartition("=")[2] for path in partitions_before & partitions_after
    ] == ["2019-B2"]
