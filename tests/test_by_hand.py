"""Test analytics and data quality jobs on small inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from aforo.plans import jobs as plans
from aforo.quality import jobs as quality
from tests.support import write_data_dir, make_weather_reading, record, values


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, records=(), readings=()) -> list[tuple]:
        data_dir = write_data_dir(
            tmp_path, staging_consumo=records, staging_clima=readings
        )
        return values(job(spark, data_dir))

    return run_job


def make_noon_readings(temperatures: dict[str, object]) -> list[dict]:
    return [
        make_weather_reading(f"{day}T12:00", temperature)
        for day, temperature in temperatures.items()
    ]


def test_heat_wave_spans_year_boundary_and_ends_at_missing_temperature(run):
    heat_wave = {
        "2019-12-30": "27.9",
        "2019-12-31": 28,
        "2020-01-01": 31,
        "2020-01-02": 31,
    }
    too_short = {
        "2020-01-03": None,
        "2020-01-04": 30,
        "2020-01-05": 30,
        "2020-01-07": 30,
    }
    assert run(
        plans.heat_wave_spells, readings=make_noon_readings(heat_wave | too_short)
    ) == [(date(2019, 12, 31), date(2020, 1, 2), 3, 31, date(2020, 1, 1))]


def test_reverting_to_previous_tier_creates_new_version(run):
    tiers_by_date = {
        "2019-02-28": ["BAJO", "ALTO"],
        "2019-08-31": ["ALTO"],
        "2019-10-31": ["MEDIO", "ALTO", "MEDIO"],
        "2020-02-29": ["ALTO"],
    }
    records = [
        record(day, indice_des=tier)
        for day, tiers in tiers_by_date.items()
        for tier in tiers
    ]
    history = run(
        plans.site_tier_history, [*records, record(indice_des="BAJO", latitud=None)]
    )
    assert [version[4:] for version in history] == [
        (1, "ALTO", date(2019, 2, 28), date(2019, 10, 31)),
        (2, "MEDIO", date(2019, 10, 31), date(2020, 2, 29)),
        (3, "ALTO", date(2020, 2, 29), None),
    ]


def test_use_type_shares_are_based_on_rounded_totals_and_ignore_nulls(run):
    records = [
        record(consumo_total_dom="29.995", consumo_prom_dom=1, consumo_total_no_dom=10),
        record(consumo_total_dom=0, consumo_prom_dom="2.01"),
    ]
    assert [row[3:] for row in run(plans.use_type_mix, records)] == [
        ("dom", 30, Decimal("1.51"), 2, 0.75),
        ("mixto", None, None, 0, None),
        ("no_dom", 10, None, 1, 0.25),
    ]


def test_consumption_change_is_split_by_retained_new_and_churned_sites(run):
    # Sites are keyed by latitude. Site 2 has a null total in January, so it counts as churned.
    december = [(1, 10), (1, 10), (2, 7), (None, 100)]
    january = [(1, 23), (2, None), (3, 5), (None, 90)]
    records = [record("2019-12-31", total, latitud=site) for site, total in december]
    records += [record("2020-01-31", total, latitud=site) for site, total in january]
    records += [record("2020-06-30", 4, alcaldia="Sur")]
    assert run(plans.consumption_change_breakdown, records) == [
        ("Norte", 2020, 1, 1, 1, 1, 127, 118, 3, 5, 7, -10),
        ("Norte", 2020, 2, 0, 0, 2, 118, 0, 0, 0, 28, -90),
        ("Sur", 2020, 3, 0, 1, 0, 0, 4, 0, 4, 0, 0),
    ]


def test_weather_gaps_include_null_reading_days_and_count_affected_facts(run):
    temperatures = {
        "2019-02-26": 5,
        "2019-02-28": None,
        "2019-03-02": 5,
        "2019-03-03": 5,
        "2019-03-05": 5,
    }
    records = [
        record(),
        record(),
        record(colonia=None),
        record("2019-03-02"),
        record("2019-09-01"),
    ]
    assert run(quality.weather_gaps, records, make_noon_readings(temperatures)) == [
        (date(2019, 2, 27), date(2019, 3, 1), 3, 2),
        (date(2019, 3, 4), date(2019, 3, 4), 1, 0),
    ]


def test_reporting_gaps_only_cover_periods_between_reports_of_same_site(run):
    days = ["2019-08-31", "2019-09-01", "2019-10-31", "2020-04-30"]
    records = [*map(record, days), record("2019-12-31", latitud=20)]
    gaps = run(quality.site_reporting_gaps, records)
    assert gaps == [("Norte", "Centro", 19, -99, "2019 B5", "2020 B2", 2)]


def test_reading_faults_are_counted_by_type_and_valid_days_are_excluded(run):
    duplicates = [make_weather_reading("2019-01-01T01:00")] * 3
    conflicting = [make_weather_reading(rain=0), make_weather_reading(rain=1)]
    out_of_range = [
        make_weather_reading("2019-01-01T02:00", "-99.9"),
        make_weather_reading("2019-01-01T03:00", humidity=255),
    ]
    readings = [
        *duplicates,
        *conflicting,
        *out_of_range,
        make_weather_reading("2019-01-02T12:00"),
    ]
    faults = run(quality.weather_reading_faults, readings=readings)
    assert faults == [(date(2019, 1, 1), 7, 2, 3, 1)]
