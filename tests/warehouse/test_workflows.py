from datetime import date
from pathlib import Path

import pytest

from aforo.catalog import JOBS
from aforo.dashboard.jobs import largest_boroughs
from aforo.plans import inputs
from aforo.quality import validation
from aforo.schema import CONSUMPTION_FACT
from aforo.sources.store import Store
from aforo.warehouse import jobs, workflows
from tests.support import (
    assert_matches_reference_sql,
    write_data_dir,
    get_query_plan,
    make_weather_reading,
    record,
    values,
)


@pytest.fixture(scope="module")
def loaded(spark, awkward_data, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("loaded"))
    jobs.warehouse_rebuild(spark, awkward_data, root)
    return root


@pytest.mark.parametrize(
    "name",
    ["coverage_gaps", "consumption_map_layer", "top_boroughs_rollup", "borough_lookup"],
)
def test_reads_side_inputs_from_outside_warehouse(spark, loaded, awkward_data, name):
    assert_matches_reference_sql(
        JOBS[name](spark, loaded, side_dir=awkward_data), name, awkward_data
    )


def test_page_snapshots_match_between_warehouse_and_staging(
    spark, loaded, awkward_data
):
    snapshot_job = JOBS["dashboard_page_snapshot"]
    compared_columns = [
        "bimestre",
        "selection",
        "panel",
        "file_name",
        "position",
        "label",
        "text",
    ]
    expected = values(snapshot_job(spark, awkward_data), *compared_columns)
    assert (
        values(snapshot_job(spark, loaded, side_dir=awkward_data), *compared_columns)
        == expected
    )


def test_load_validation_scans_fact_table_once_and_finds_no_violations(
    spark, loaded, awkward_data
):
    counts_df = validation.count_facts_by_borough(Store(spark, loaded).latest())
    scans = [
        line
        for line in get_query_plan(counts_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert len(scans) == 4 and sum(scan.count("id_") == 3 for scan in scans) == 1

    report_df = JOBS["warehouse_validation_report"](
        spark, loaded, side_dir=awkward_data
    )
    assert not [file for file in report_df.inputFiles() if CONSUMPTION_FACT in file]
    violations_df = report_df.filter(
        "check_name = 'orphans' OR check_name LIKE 'duplicate%'"
    )
    assert values(violations_df) == [("orphans", None, None, 0)]


def test_bimester_filter_prunes_partitions(spark, loaded, awkward_data):
    def get_scanned_partitions(bimesters: list[int] | None) -> set[str]:
        files = inputs.tallies(spark, loaded, bimesters=bimesters).inputFiles()
        return {Path(file).parent.name for file in files if CONSUMPTION_FACT in file}

    all_partitions = get_scanned_partitions(None)
    assert (
        set()
        < get_scanned_partitions([2])
        == {name for name in all_partitions if name.endswith("-B2")}
        < all_partitions
    )
    for name in ("borough_ranking", "period_series"):
        warehouse_df, staging_df = (
            JOBS[name](spark, data_dir, [2, 7]) for data_dir in (loaded, awkward_data)
        )
        assert values(warehouse_df) == values(staging_df) != []


@pytest.mark.parametrize("limit, length", [(0, 1), (10, 10), (99, 20)])
def test_top_n_limit_is_clamped_between_one_and_twenty(spark, tmp_path, limit, length):
    records = [record("2019-04-30", total, alcaldia=f"B{total}") for total in range(25)]
    data_dir = write_data_dir(tmp_path, staging_consumo=[*records, record(total=999)])
    top_rows = largest_boroughs(spark, data_dir, limit, filtro=2).collect()
    assert [row.alcaldia for row in top_rows] == [
        f"B{24 - rank}" for rank in range(length)
    ]


def test_workflow_loads_warehouse_and_writes_all_reports(spark, awkward_data, store):
    workflows.load_warehouse_and_validate_map(
        spark, awkward_data, store.root, filtro=1, limit=0
    )
    [reports_dir] = Path(store.root).glob("reports/*")
    reports = {
        path.name: spark.read.parquet(str(path)) for path in reports_dir.iterdir()
    }
    assert sorted(reports) == [
        "map_layer",
        "period_report",
        "top_boroughs",
        "validation",
    ]
    assert values(reports["top_boroughs"]) == values(
        largest_boroughs(spark, store.root, 1, 1)
    )
    assert values(reports["period_report"]) == values(
        JOBS["period_report"](spark, store.root, 1)
    )
    assert store.latest().number == 1


def test_warehouse_diff_ignores_surrogate_keys_and_row_order(spark, store, tmp_path):
    unchanged_records = [record(total=total, colonia="Same") for total in (1, 2, 2)]
    releases = [
        [*unchanged_records, record(total=1, prom=None), record(colonia="Gone")],
        [
            record(colonia="New"),
            record(total=None, prom=1),
            *reversed(unchanged_records),
        ],
    ]
    for index, records in enumerate(releases):
        feeds = {
            "staging_consumo": records,
            "staging_clima": [make_weather_reading(rain=2, humidity=index)],
        }
        jobs.warehouse_rebuild(
            spark, write_data_dir(tmp_path / str(index), **feeds), store.root
        )
    day = date(2019, 2, 28)
    assert values(
        jobs.warehouse_diff(spark, store.root).drop("alcaldia", "indice_des")
    ) == [
        ("dim_ubicacion", None, "Gone", "removed", 1, 0, None, None),
        ("dim_ubicacion", None, "New", "added", 0, 1, None, None),
        ("fact_clima", date(2019, 1, 1), None, "changed", 1, 1, 2, 2),
        ("fact_consumo_agua", day, "Centro", "changed", 1, 1, 1, None),
        ("fact_consumo_agua", day, "Gone", "removed", 1, 0, 10, None),
        ("fact_consumo_agua", day, "New", "added", 0, 1, None, 10),
    ]
    assert values(jobs.warehouse_diff(spark, store.root, store.root)) == []
