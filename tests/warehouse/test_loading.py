from pathlib import Path

import pytest
from aforo.quality.constraints import list_violated_constraints, has_duplicate_ids
from aforo.schema import CONSUMPTION_FACT, STAR, WEATHER_FACT
from aforo.sources.store import Store
from aforo.sources.tables import read_warehouse
from aforo.warehouse import jobs, loading, views
from aforo.warehouse.gates import EmptyFactError, LoadRefused
from tests.support import (
    write_data_dir,
    frame,
    make_weather_reading,
    record,
    table,
    values,
)


def make_staging_dfs(spark, records, readings):
    return frame(spark, "staging_consumo", records), frame(
        spark, "staging_clima", readings
    )


@pytest.fixture(scope="module")
def published(spark, awkward_data, tmp_path_factory) -> Store:
    root = str(tmp_path_factory.mktemp("warehouse"))
    jobs.warehouse_rebuild(spark, awkward_data, root)
    return Store(spark, root)


def test_load_publishes_all_tables_with_expected_schemas(published):
    assert {name: df.schema for name, df in published.latest().items()} == STAR


@pytest.mark.parametrize(
    "records, readings, message",
    [
        (
            [record(colonia=None)],
            [make_weather_reading(None)],
            f"{CONSUMPTION_FACT} would be empty",
        ),
        ([record()], [make_weather_reading(None)], f"{WEATHER_FACT} would be empty"),
        (
            [record(indice_des="x" * 51)],
            [make_weather_reading()],
            "length on dim_indice_des",
        ),
    ],
)
def test_rejected_rebuild_leaves_files_unchanged(
    spark, published, records, readings, message
):
    files_before = set(Path(published.root).rglob("*"))
    with pytest.raises(LoadRefused, match=message):
        loading.rebuild(
            published, *make_staging_dfs(spark, records, readings), strict=True
        )
    assert set(Path(published.root).rglob("*")) == files_before


def test_rebuild_drops_old_rows_and_keeps_facts_without_matching_weather(
    spark, store, awkward_data
):
    jobs.warehouse_import(spark, awkward_data, store.root)
    loading.rebuild(
        store,
        *make_staging_dfs(
            spark, [record("2019-02-28")] * 2, [make_weather_reading(rain=3)]
        ),
    )
    assert values(views.compute_control_totals(store.latest())) == [
        ("dim_indice_des", 1, None),
        ("dim_tiempo", 2, None),
        ("dim_ubicacion", 1, None),
        ("fact_clima", 1, 3),
        ("fact_consumo_agua", 2, 20),
    ]


def test_rebuild_with_empty_fact_table_preserves_imported_warehouse(
    spark, store, awkward_data
):
    imported_totals = values(jobs.warehouse_import(spark, awkward_data, store.root))
    for records, fact_table in [
        ([record(None)], CONSUMPTION_FACT),
        ([record()], WEATHER_FACT),
    ]:
        with pytest.raises(EmptyFactError, match=fact_table):
            loading.rebuild(
                store, *make_staging_dfs(spark, records, [make_weather_reading(None)])
            )
        assert values(views.compute_control_totals(store.latest())) == imported_totals


def test_bootstrap_enforces_schema_constraints(spark, store, tmp_path):
    invalid_feeds = {
        "staging_consumo": [record(indice_des="x" * 51)],
        "staging_clima": [make_weather_reading()],
    }
    with pytest.raises(LoadRefused, match="length on dim_indice_des"):
        jobs.warehouse_bootstrap(
            spark, write_data_dir(tmp_path / "in", **invalid_feeds), store.root
        )
    assert not store.latest()


def test_bootstrap_recovers_from_interruption_and_skips_once_loaded(spark, store):
    valid_dfs = make_staging_dfs(spark, [record()], [make_weather_reading()])
    assert (
        loading.bootstrap(store, *valid_dfs, stop_requested=lambda: True) == "stopped"
    )
    [unpublished_dir] = Path(store.root).glob("data/*")
    assert (
        list(unpublished_dir.glob(f"{CONSUMPTION_FACT}-*/*/*.parquet"))
        and not store.latest()
    )

    assert loading.bootstrap(store, *valid_dfs) == "loaded"
    assert store.unused_folders() == [str(unpublished_dir)] and not list(
        unpublished_dir.rglob("*.parquet")
    )
    assert (
        loading.bootstrap(
            store, *make_staging_dfs(spark, [record()] * 5, [make_weather_reading()])
        )
        == "skipped"
    )
    assert (store.latest().number, store.latest()[CONSUMPTION_FACT].count()) == (1, 1)
    assert values(spark.table(views.BOROUGH_VIEW)) == [(2019, 1, "Norte", 10, 1, 1)]


def test_csv_load_reports_rejected_files_and_cleans_up_staging(
    spark, awkward_data, tmp_path
):
    jobs.warehouse_load(spark, awkward_data, str(tmp_path))
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "data",
        "rejected",
        "releases",
    ]
    assert ("c0.csv",) in values(
        spark.read.parquet(f"{tmp_path}/rejected-*/consumo"), "file_name"
    )


def test_startup_skips_already_loaded_warehouse(spark, published, awkward_data):
    assert values(jobs.warehouse_bootstrap(spark, awkward_data, published.root)) == [
        ("skipped",)
    ]
    jobs.warehouse_load(spark, "no such folder", published.root, skip_if_loaded=True)
    assert published.latest().number == 1


def test_load_rejects_missing_or_empty_feed(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="consumo_csv"):
        jobs.warehouse_load(spark, str(tmp_path / "nowhere"), store.root)
    header_only_dir = write_data_dir(
        tmp_path / "in", consumo_csv=[("a.csv", 1, "header")]
    )
    with pytest.raises(LoadRefused, match="consumo feed"):
        jobs.warehouse_load(spark, header_only_dir, store.root)
    assert not store.latest()


def test_constraint_check_detects_every_violation_type(spark, awkward_data):
    assert set(list_violated_constraints(read_warehouse(spark, awkward_data))) >= {
        "not_null on dim_indice_des(indice_des)",
        "range on dim_tiempo(mes)",
        "length on dim_ubicacion(alcaldia)",
        "unique on dim_ubicacion(alcaldia,colonia)",
        "unique on fact_consumo_agua(id_fact)",
        "foreign_key on fact_consumo_agua(id_ubicacion)",
    }


@pytest.mark.parametrize(
    "extra, repeated", [(2**40 + 1, False), (-1, True), (63, True)]
)
def test_detects_duplicate_ids_at_bitmask_boundaries(spark, extra, repeated):
    ids_df = table(spark, zip([*range(-130, 130), 2**40, None, None, extra]), "id long")
    assert has_duplicate_ids(ids_df, "id") == repeated
