"""Test reports against a small dataset with hand-calculated expected results."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aforo.dashboard import jobs as dashboard
from aforo.dashboard.filters import explode_by_filter
from aforo.plans import jobs as plans
from aforo.quality import jobs as quality
from tests.support import (
    write_data_dir,
    make_geojson_row,
    make_weather_reading,
    record,
    make_square_ring,
    table,
    values,
)

RECORDS = [
    record("2019-02-28", 100, 10, alcaldia="ROBLEDAL"),
    record("2019-02-28", 100, 10, alcaldia="ROBLEDAL"),
    record("2019-02-28", "50.005", 40, alcaldia="PINAR", indice_des="BAJO"),
    record("2019-04-30", 300, "30.01", alcaldia="ROBLEDAL", bimestre=1),
    record("2019-04-30", "249.99", None, alcaldia="PINAR", indice_des="BAJO"),
    record("2019-06-30", None, None, alcaldia="VILLA A MAR"),
    record("2019-06-30", 80, 8, alcaldia="ÁLAMO"),
    record("2019-08-31", 20, 2, alcaldia="ÁLAMO"),
    record("2019-02-28", 999, 9, alcaldia="ROBLEDAL", indice_des=None),
    record(None, 999, 9, alcaldia="LAGUNA"),
]
READINGS = [
    make_weather_reading("2019-01-01T00:00", 10),
    make_weather_reading("2019-01-01T14:00", 28),
    make_weather_reading("2019-01-02T12:00", 16),
    make_weather_reading("2019-04-07T02:30", "10.1"),
    make_weather_reading("2019-04-07T15:00", "27.9"),
    make_weather_reading("2019-06-29T12:00", None, None, None),
    make_weather_reading("2019-06-30T12:00", 30),
    make_weather_reading(None, 99, 9),
]
REQUESTS = [(1, None, 1, "pinár"), (2, None, 2, "pinár"), (3, 2, 3, "Álamo"), (4, 9)]
MAPPED_BOROUGHS = ["Robledal", "Pinar", "Álamo", "Villa A. Mar", "Laguna"]


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    shapes = [
        (name, make_square_ring(west, 0)) for west, name in enumerate(MAPPED_BOROUGHS)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("town"),
        staging_consumo=RECORDS,
        staging_clima=READINGS,
        mapa_geojson=[make_geojson_row("town", *shapes)],
        alcaldias_mapa=zip(MAPPED_BOROUGHS),
        dashboard_requests=REQUESTS,
    )


def format_rows(rows: list[tuple]) -> list[str]:
    return [" ".join(map(str, row)) for row in rows]


def test_period_summary_includes_only_periods_in_both_feeds(spark, town):
    assert format_rows(plans.period_summary(spark, town).collect()) == [
        "2019 1 250.01 20.00 17.50 1 1 0.00",
        "2019 2 549.99 30.01 19.00 0 0 0.00",
        "2019 3 80.00 8.00 30.00 1 0 0.00",
    ]


def test_dashboard_kpis_for_all_single_and_missing_periods(spark, town):
    assert values(dashboard.dashboard_kpis(spark, town, [0, 2, 9])) == [
        (0, 880, Decimal("19.34"), 3, pytest.approx(-0.702401), None),
        (2, Decimal("549.99"), Decimal("30.01"), 1, None, None),
        (9, None, None, 0, None, None),
    ]


def test_dashboard_averages_periods_and_report_averages_records(spark, town):
    period_avg_df = dashboard.borough_ranking(spark, town, [0])
    record_avg_df = plans.top_boroughs(spark, town)
    means = [
        dict(values(df, "alcaldia", "consumo_promedio"))
        for df in (period_avg_df, record_avg_df)
    ]
    assert [str(mean["ROBLEDAL"]) for mean in means] == ["20.01", "16.67"]


def test_borough_with_null_total_ranks_first_and_is_reported_as_minimum(spark, town):
    ranked_rows = dashboard.borough_ranking(spark, town, [0]).collect()
    assert [row.alcaldia for row in ranked_rows] == [
        "VILLA A MAR",
        "ROBLEDAL",
        "PINAR",
        "ÁLAMO",
    ]
    extremes_df = dashboard.borough_extremes(spark, town, [0])
    assert values(extremes_df) == [(0, "ROBLEDAL", 500, 2, "VILLA A MAR", None, 1)]


def test_map_join_ignores_punctuation_but_coverage_audit_does_not(spark, town):
    assert format_rows(values(dashboard.consumption_map_layer(spark, town))) == [
        "town 1 Robledal True 500.00 20.01 2 4",
        "town 2 Pinar True 300.00 40.00 3 3",
        "town 3 Álamo True 100.00 5.00 4 1",
        "town 4 Villa A. Mar True None None 1 None",
        "town 5 Laguna False None None None None",
    ]
    assert values(quality.coverage_gaps(spark, town)) == [
        ("Laguna",),
        ("Villa A. Mar",),
    ]


def test_report_files_are_written_in_sorted_order(
    spark, awkward_data, tmp_path, either_route
):
    plans.main_analysis_report(spark, awkward_data, str(tmp_path))
    plans.extra_analysis_report(spark, awkward_data, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 8
    for report_dir in tmp_path.iterdir():
        files = sorted(report_dir.glob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        sort_keys = [
            (row.get("row_no"), row.get("anio"), row.get("bimestre")) for row in rows
        ]
        assert sort_keys and sort_keys == sorted(sort_keys), report_dir.name


def test_json_export(spark, town, tmp_path):
    control_df = dashboard.dashboard_json_export(spark, town, str(tmp_path))
    control_totals = {
        (name, filtro): tuple(rest) for name, filtro, *rest in values(control_df)
    }

    def read_export(endpoint: str, filtro: int) -> list[dict]:
        files = sorted(Path(tmp_path, endpoint, f"by_filtro={filtro}").glob("part-*"))
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert len(control_totals) == 36
    assert all(
        len(read_export(*key)) == row_count
        for key, (row_count, _) in control_totals.items()
    )
    assert {
        name: totals for (name, filtro), totals in control_totals.items() if filtro == 0
    } == {
        "kpis": (1, 880),
        "consumo-clima": (3, 880),
        "mapa-consumo": (4, 900),
        "consumo-alcaldia": (4, 900),
        "consumo-indice": (2, 900),
        "correlacion": (1, None),
    }
    assert (control_totals["kpis", 4], control_totals["consumo-clima", 4]) == (
        (1, None),
        (0, None),
    )
    assert [row["bimestre"] for row in read_export("consumo-clima", 0)] == [1, 2, 3]
    assert [row["total_agua"] for row in read_export("consumo-alcaldia", 0)] == [
        None,
        500,
        300,
        100,
    ]
    assert read_export("kpis", 2)[0]["correlacion_consumo_lluvia"] is None


def test_page_snapshots(spark, town):
    elements = (
        dashboard.dashboard_page_snapshot(spark, town).orderBy("position").collect()
    )

    def get_panel(page: tuple, name: str, *columns: str) -> list[str]:
        panel_rows = [
            row
            for row in elements
            if (row.bimestre, row.selection, row.panel) == (*page, name)
        ]
        return format_rows([[row[column] for column in columns] for row in panel_rows])

    selected_page = (None, "pinár")
    stale_page = (2, "Álamo")
    empty_page = (9, None)
    assert {(row.bimestre, row.selection) for row in elements} == {
        selected_page,
        stale_page,
        empty_page,
    }

    assert get_panel(selected_page, "kpis", "text") == ["880", "19.34", "3", "-0.7"]
    assert get_panel(selected_page, "options", "label") == [
        "ÁLAMO",
        "PINAR",
        "ROBLEDAL",
        "VILLA A MAR",
    ]
    assert get_panel(selected_page, "extremes", "label", "text") == [
        "ROBLEDAL 500 | #2",
        "VILLA A MAR 0 | #1",
    ]
    assert get_panel(selected_page, "selection", "label", "text") == [
        "PINAR 300 | promedio 40 | #3"
    ]
    assert get_panel(selected_page, "top_boroughs", "selected") == [
        "False",
        "False",
        "True",
        "False",
    ]
    assert get_panel(selected_page, "tiers", "label", "text") == [
        "ALTO 600",
        "BAJO 300",
    ]
    assert get_panel(selected_page, "map", "band") == ["4", "3", "1", "None", "None"]
    assert get_panel(selected_page, "map", "selected", "dimmed")[:2] == [
        "False True",
        "True False",
    ]
    assert get_panel(selected_page, "legend", "text") == ["100", "500"]
    assert get_panel(selected_page, "viewport", "value") == ["1.0", "0.0", "2.0", "1.0"]
    assert get_panel(selected_page, "temperature_series", "value") == [
        "17.5",
        "19.0",
        "30.0",
    ]

    assert get_panel(stale_page, "selection", "label", "text") == ["Todas Bimestre 2"]
    assert get_panel(stale_page, "period_table", "text") == [
        "550 | 30.01 | 19 C | 0 mm | 0"
    ]
    assert get_panel(stale_page, "map", "dimmed") == ["False"] * 5
    assert get_panel(stale_page, "viewport", "value") == ["0.0", "0.0", "5.0", "1.0"]

    assert get_panel(empty_page, "kpis", "text") == ["0", "0", "0", "N/D"]
    assert get_panel(empty_page, "extremes", "label", "text") == ["-- --"] * 2
    assert get_panel(empty_page, "map", "text") == ["Sin datos de consumo"] * 5


def test_rejected_rows_are_quarantined_with_reason(spark, town, tmp_path):
    quality.load_reconciliation(spark, town, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/consumo")
    outcomes = dict(values(quarantined_df, "alcaldia", "outcome"))
    assert outcomes == {"LAGUNA": "no_date", "ROBLEDAL": "no_tier"}


def test_profile_covers_every_column_of_empty_feeds(spark, tmp_path):
    profile_df = quality.staging_profile(spark, write_data_dir(tmp_path))
    assert [row[2:] for row in values(profile_df)] == [(0, 0, 0, *[None] * 5)] * 20


def test_gini_is_zero_for_equal_consumption(spark, tmp_path):
    tiers = ["ALTO"] * 3 + ["BAJO"] * 7 + ["MEDIO"] * 11
    records = [record(prom="7.1", indice_des=tier) for tier in tiers]
    inequality_df = plans.consumption_inequality(
        spark, write_data_dir(tmp_path, staging_consumo=records)
    )
    assert values(inequality_df, "mediana", "gini") == [(7.1, 0)] * 4


def test_invalid_bimester_is_counted_once_in_all_periods_filter(spark):
    totals_df = table(spark, [(0,), (None,), (2,)], "bimestre int")
    assert values(explode_by_filter(totals_df)) == [(None, 0), (0, 0), (2, 0), (2, 2)]
