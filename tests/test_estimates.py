"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from aforo.definitions import build_definition_query
from aforo.plans import jobs
from tests.support import write_data_dir, query_duckdb, record, values

FACTS_SUBQUERY = f"({build_definition_query('facts')})"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_data) -> str:
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.1")


def test_approx_percentiles_are_group_values_within_rank_tolerance(spark, data_dir):
    _, groups = query_duckdb(
        data_dir,
        f"""SELECT (alcaldia, indice_des), list(consumo_prom ORDER BY consumo_prom)
            FROM {FACTS_SUBQUERY} WHERE consumo_prom IS NOT NULL GROUP BY ALL""",
    )
    groups = dict(groups)
    approx_rows = values(jobs.approx_consumption_percentiles(spark, data_dir))
    assert [row[:2] for row in approx_rows] == sorted(groups)
    for borough, tier, count, *estimates in approx_rows:
        sorted_values = groups[borough, tier]
        tolerance = 0.001 * count + 1
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_distinct_sites_are_within_five_percent(spark, data_dir):
    _, exact_rows = query_duckdb(
        data_dir,
        f"""SELECT anio, bimestre, count(*),
                   count(DISTINCT (alcaldia, colonia, latitud, longitud))
                       FILTER (latitud + longitud IS NOT NULL),
                   count(DISTINCT (alcaldia, colonia))
            FROM {FACTS_SUBQUERY} GROUP BY ROLLUP (anio, bimestre) ORDER BY ALL NULLS FIRST""",
    )
    approx_rows = values(jobs.approx_distinct_sites(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_period_without_coordinates_has_zero_sites(spark, tmp_path):
    records = [
        record("2019-02-28", latitud=None),
        record("2019-04-30"),
        record("2019-06-30"),
    ]
    result_df = jobs.approx_distinct_sites(
        spark, write_data_dir(tmp_path, staging_consumo=records)
    )
    assert values(result_df)[:3] == [
        (None, None, 3, 1, 1),
        (2019, None, 3, 1, 1),
        (2019, 1, 1, 0, 1),
    ]
