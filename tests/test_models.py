"""Compare models with dense reference solvers and evaluate them on held-out data."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from aforo.definitions import build_definition_query
from aforo.models import jobs
from aforo.models.segments import SHARE_COLUMNS
from aforo.models.tiers import TIER_NAMES
from aforo.schema import LOCATION, PERIOD
from tests.support import (
    assert_same_rows,
    write_data_dir,
    query_duckdb,
    make_weather_reading,
    record,
    values,
)


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def write_data_with_modified_last_year(
    source_dir: str, target_dir, get_overrides
) -> str:
    records = pq.read_table(f"{source_dir}/staging_consumo.parquet").to_pylist()
    years = [(row["fecha_referencia"] or date.min).year for row in records]
    last_year = max(years)
    modified_records = [
        row | get_overrides(row) if year == last_year else row
        for row, year in zip(records, years)
    ]
    readings = pq.read_table(f"{source_dir}/staging_clima.parquet").to_pylist()
    return write_data_dir(
        target_dir, staging_consumo=modified_records, staging_clima=readings
    )


def test_weather_regression_matches_row_level_least_squares(spark, sample):
    columns, rows = query_duckdb(
        sample,
        f"""SELECT indice_des, consumo_prom::DOUBLE AS y, 1 AS one, warmth, damp, rain
            FROM ({build_definition_query("facts")})
            JOIN (SELECT year(fecha) AS anio, (month(fecha) + 1) // 2 AS bimestre,
                         avg(temp_promedio) AS warmth, avg(humedad_promedio) AS damp,
                         sum(lluvia_total)::DOUBLE AS rain
                  FROM ({build_definition_query("daily_weather")}) GROUP BY ALL) USING (anio, bimestre)""",
    )
    tier_groups = pd.DataFrame(rows, columns=columns).dropna().groupby("indice_des")
    fits = values(jobs.consumption_weather_regression(spark, sample))
    assert [fit[:2] for fit in fits] == list(tier_groups.size().items())
    for (_, _, *fit), (_, tier_pdf) in zip(fits, tier_groups):
        design_matrix = tier_pdf[columns[2:]].to_numpy()
        coefficients = np.linalg.lstsq(design_matrix, tier_pdf.y)[0]
        expected = [
            *coefficients,
            1 - np.var(tier_pdf.y - design_matrix @ coefficients) / np.var(tier_pdf.y),
        ]
        assert fit == pytest.approx(
            expected if tier_pdf.warmth.nunique() >= 6 else [None] * 5
        )


def test_weather_regression_returns_null_when_fit_is_undefined(spark, tmp_path):
    days = [
        f"{year}-{month:02}-15"
        for year in (2019, 2020, 2021)
        for month in range(1, 12, 2)
    ]
    # Rain is constant in the first year and collinear with temperature in the second.
    rain = [0] * 6 + list(range(6, 12)) + [5, 1, 9, 2, 2, 7]
    readings = [
        make_weather_reading(f"{day}T12:00", i, rain[i], i**2)
        for i, day in enumerate(days)
    ]
    days_by_tier = {
        "dry": days[:6],
        "dependent": days[6:12],
        "short": days[12:17],
        "flat": days,
    }
    records = [
        record(day, prom="0.1" if tier == "flat" else i, indice_des=tier)
        for tier, tier_days in days_by_tier.items()
        for i, day in enumerate(tier_days)
    ]
    data_dir = write_data_dir(tmp_path, staging_consumo=records, staging_clima=readings)
    rows = values(jobs.consumption_weather_regression(spark, data_dir))
    fits = {tier: fit for tier, _, *fit in rows}
    assert fits.pop("flat") == pytest.approx([0.1, 0, 0, 0, None])
    assert fits == dict.fromkeys(["dry", "dependent", "short"], [None] * 5)


def test_heat_sensitivity_handles_constant_consumption_or_temperature(spark, tmp_path):
    days = [
        f"{year}-{month:02}-15" for year in (2019, 2020) for month in range(1, 12, 2)
    ]
    readings = [
        make_weather_reading(f"{day}T12:00", max(i, 5)) for i, day in enumerate(days)
    ]
    records = [
        record(day, prom=i, colonia="even weather") for i, day in enumerate(days[:6])
    ]
    for num_copies, day in enumerate(days, start=1):
        records += [record(day, prom="0.1", colonia="even use")] * num_copies
    data_dir = write_data_dir(tmp_path, staging_consumo=records, staging_clima=readings)
    assert [
        fit[1:] for fit in values(jobs.neighbourhood_heat_sensitivity(spark, data_dir))
    ] == [
        ("even use", 12, 0, pytest.approx(0.1), None),
        ("even weather", 6, None, None, None),
    ]


def test_rounding_error_in_daily_means_is_not_treated_as_variance(spark, tmp_path):
    # The daily means of both patterns average to exactly 20.5.
    patterns = [
        [[20, 20, 21], [20, 21, 21]],
        [[20, 20, 21], [20, 20, 21], [20, *[21] * 5]],
    ]
    months = [
        f"{year}-{month:02}" for year in (2019, 2020) for month in range(1, 12, 2)
    ]
    readings = [
        make_weather_reading(
            f"{month}-0{day}T12:00", temperature, rain=i % 5, humidity=i**2 % 17
        )
        for i, month in enumerate(months)
        for day, temperatures in enumerate(patterns[i % 2], start=1)
        for temperature in temperatures
    ]
    records = [record(f"{month}-15", prom=i % 2) for i, month in enumerate(months)]
    data_dir = write_data_dir(tmp_path, staging_consumo=records, staging_clima=readings)
    [sensitivity] = values(jobs.neighbourhood_heat_sensitivity(spark, data_dir))
    [regression] = values(jobs.consumption_weather_regression(spark, data_dir))
    assert sensitivity[2:] == (12, *[None] * 3) and regression[1:] == (12, *[None] * 5)


def test_effects_raise_when_period_count_exceeds_driver_limit(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr("aforo.models.effects.MAX_PERIODS", 2)
    with pytest.raises(ValueError, match="mistyped years"):
        jobs.location_period_effects(spark, awkward_data)


def assert_least_squares_effects(fitted_pdf: pd.DataFrame) -> None:
    group_ids = [fitted_pdf.groupby(key).ngroup() for key in (LOCATION, PERIOD)]
    design_matrix = np.hstack([pd.get_dummies(ids, dtype=float) for ids in group_ids])
    expected = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(fitted_pdf.observed))[0]
    )
    assert fitted_pdf.expected.to_numpy() == pytest.approx(expected, rel=1e-9)
    assert fitted_pdf.ratio.to_numpy() == pytest.approx(
        fitted_pdf.observed / expected, rel=1e-9
    )


def test_effects_match_dense_least_squares(spark, awkward_data):
    fitted_df = jobs.location_period_effects(spark, awkward_data)
    _, observed = query_duckdb(
        awkward_data,
        f"""SELECT alcaldia, colonia, anio, bimestre, avg(consumo_prom)
            FROM ({build_definition_query("facts")}) WHERE consumo_prom > 0 GROUP BY ALL""",
    )
    assert_same_rows(values(fitted_df.drop("expected", "ratio")), observed)
    assert_least_squares_effects(fitted_df.toPandas())


def test_effects_handle_long_period_chains_and_disconnected_components(spark, tmp_path):
    year_ranges = (
        [range(year, year + 3) for year in range(1980, 2020)]
        + [[2030, 2031]] * 2
        + [[2040]]
    )
    records = [
        record(f"{year}-01-31", prom=1 + year * (i + 3) % 17, colonia=str(i))
        for i, years in enumerate(year_ranges)
        for year in years
    ]
    fitted_df = jobs.location_period_effects(
        spark, write_data_dir(tmp_path, staging_consumo=records)
    )
    assert_least_squares_effects(fitted_df.toPandas())


def test_segments_are_locally_optimal_and_explain_half_the_variance(spark, sample):
    segments_pdf = jobs.neighbourhood_segments(spark, sample).toPandas()
    shares = segments_pdf[SHARE_COLUMNS].to_numpy()
    centroids = segments_pdf.groupby("segment")[SHARE_COLUMNS].mean()
    distances = np.linalg.norm(shares[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert shares.sum(axis=1) == pytest.approx(1)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= (
        (shares - shares.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("mixes", [[0], [0, 1, 3], [0, "0.000001", "0.000002", 1000]])
def test_segment_count_matches_distinct_mixes_up_to_four(spark, tmp_path, mixes):
    base_totals = {"consumo_total_dom": 1, "consumo_total_mixto": -5}
    records = [
        record(colonia=str(i), consumo_total_no_dom=non_domestic, **base_totals)
        for i, non_domestic in enumerate(mixes + mixes[:1] * 40)
    ]
    data_dir = write_data_dir(
        tmp_path, staging_consumo=[*records, record(colonia="no uses")]
    )
    rows = values(jobs.neighbourhood_segments(spark, data_dir), "segment", "share_dom")
    assert len(rows) == len(records)
    assert sorted(segment for segment, _ in set(rows)) == list(range(len(mixes)))
    expected_shares = sorted(1 / (1 + float(non_domestic)) for non_domestic in mixes)
    assert sorted(share for _, share in set(rows)) == pytest.approx(expected_shares)


def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    predictions_df = jobs.tier_classifier(spark, sample, str(tmp_path))
    held_out = values(predictions_df.where("split = 'test'"), "indice_des", "predicted")
    report = json.loads((tmp_path / "evaluation.json").read_text())
    assert report["accuracy"] == pytest.approx(
        np.mean([label == predicted for label, predicted in held_out])
    )
    assert report["accuracy"] >= report["baseline_accuracy"] + 0.1
    _, [(unlabelled_count,)] = query_duckdb(
        sample, "SELECT count(*) - count(indice_des) FROM staging_consumo"
    )
    assert predictions_df.where("split = 'missing'").count() == unlabelled_count

    label_mapping = dict(zip(TIER_NAMES, reversed(TIER_NAMES)))
    relabelled_dir = write_data_with_modified_last_year(
        sample,
        tmp_path / "in",
        lambda row: {
            "indice_des": label_mapping.get(row["indice_des"], row["indice_des"])
        },
    )
    rerun_df = jobs.tier_classifier(spark, relabelled_dir)
    assert values(rerun_df.drop("indice_des")) == values(
        predictions_df.drop("indice_des")
    )


@pytest.mark.parametrize("training", [[], ["BAJO"], ["BAJO", "BAJO", "ALTO"]])
def test_classifier_handles_small_training_sets_and_unseen_values(
    spark, tmp_path, training
):
    records = [record("2019-01-31", indice_des=tier) for tier in training]
    records += [
        record("2020-01-31", "9" * 18, "-" + "9" * 18),
        record(None, None, indice_des=None),
    ]
    predictions_df = jobs.tier_classifier(
        spark, write_data_dir(tmp_path, staging_consumo=records)
    )
    expected_tier = "BAJO" if training else None
    assert values(predictions_df, "split", "predicted") == [
        ("missing", expected_tier),
        ("test", expected_tier),
    ]


def test_forecast_beats_last_value_baseline_without_target_leakage(
    spark, sample, tmp_path
):
    forecasts_df = jobs.neighbourhood_demand_forecast(spark, sample, str(tmp_path))
    _, expected = query_duckdb(
        sample,
        f"""WITH means AS (
                SELECT alcaldia, colonia, anio, bimestre, avg(consumo_prom) AS actual,
                       anio = max(anio) OVER () AS held_out
                FROM ({build_definition_query("facts")}) WHERE consumo_prom IS NOT NULL GROUP BY 1, 2, 3, 4)
            SELECT * EXCLUDE (held_out) FROM means
            JOIN (SELECT alcaldia, colonia, last(actual ORDER BY anio, bimestre)
                  FROM means WHERE NOT held_out GROUP BY ALL) USING (alcaldia, colonia)
            WHERE held_out""",
    )
    assert_same_rows(values(forecasts_df.drop("forecast")), expected)
    actual, baseline, forecast = np.array(
        values(forecasts_df, "actual", "baseline", "forecast")
    ).T
    report = json.loads((tmp_path / "evaluation.json").read_text())
    assert report["error"] == pytest.approx(abs(forecast - actual).mean())
    assert report["error"] <= 0.95 * abs(baseline - actual).mean()

    modified_dir = write_data_with_modified_last_year(
        sample,
        tmp_path / "in",
        lambda row: {"consumo_prom": row["consumo_prom"] and 777},
    )
    rerun_df = jobs.neighbourhood_demand_forecast(spark, modified_dir)
    assert values(rerun_df.drop("actual")) == values(forecasts_df.drop("actual"))


def test_forecast_works_without_weather_seasonality_or_positive_history(
    spark, tmp_path
):
    history = {"zero": 0, "negative": -4, "positive": 6}
    records = [
        record("2018-01-31", prom=consumption, colonia=name)
        for name, consumption in history.items()
    ]
    records += [record("2020-07-31", colonia=name) for name in [*history, "new"]]
    data_dir = write_data_dir(tmp_path, staging_consumo=records)
    forecasts = dict(
        values(
            jobs.neighbourhood_demand_forecast(spark, data_dir), "colonia", "forecast"
        )
    )
    assert forecasts == history and all(map(math.isfinite, forecasts.values()))
