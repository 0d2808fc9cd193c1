"""Export the dashboard's six data endpoints as JSON files for static hosting.

Each response is written as JSON Lines to ``<output_dir>/<endpoint>/by_filtro=<filtro>/``. Read the
files in name order to preserve row order.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from aforo.dashboard import panels
from aforo.dashboard.filters import (
    ALL_PERIODS,
    SELECTABLE_FILTERS,
    Filters,
    explode_by_filter,
)
from aforo.functions.decimals import round_for_report
from aforo.operators.frames import labels, union_by_name
from aforo.plans import summary
from aforo.runtime import run_concurrently
from aforo.schema import PERIOD
from aforo.sources.sinks import write_json


class Endpoint(NamedTuple):
    """An endpoint's sorted rows, consumption column name (``water``) and supported filters."""

    rows: DataFrame
    water: str | None
    filters: Filters = SELECTABLE_FILTERS


def build_endpoints(figures: summary.Figures) -> dict[str, Endpoint]:
    """Build all endpoints, keyed by name, from a single scan of the sources."""
    periods, boroughs, tiers = panels.compute_panel_aggregates(figures)
    sort_cols = ["filtro", "ranking"]
    measure_cols = ["total_agua", "consumo_promedio"]
    top_boroughs = boroughs.filter(col("ranking") <= panels.TOP_DEFAULT)
    correlations = periods.agg(
        lit(ALL_PERIODS).alias("filtro"), *summary.correlation_exprs()
    )
    return {
        "kpis": Endpoint(
            panels.compute_kpis(periods, SELECTABLE_FILTERS), "consumo_total"
        ),
        "consumo-clima": Endpoint(
            explode_by_filter(periods).orderBy("filtro", *PERIOD), "total_agua"
        ),
        "mapa-consumo": Endpoint(boroughs.orderBy(sort_cols), "total_agua"),
        "consumo-alcaldia": Endpoint(
            top_boroughs.orderBy(sort_cols).select("filtro", "alcaldia", *measure_cols),
            "total_agua",
        ),
        "consumo-indice": Endpoint(
            tiers.orderBy(sort_cols).select("filtro", "indice_des", *measure_cols),
            "total_agua",
        ),
        "correlacion": Endpoint(correlations, None, [ALL_PERIODS]),
    }


def export_endpoints(figures: summary.Figures, output_dir: str) -> DataFrame:
    """Write all endpoints, then read back each response's row count and total consumption."""
    spark = figures.tallies.sparkSession

    def write_endpoint(name: str, endpoint: Endpoint) -> DataFrame:
        return write_json(endpoint.rows, f"{output_dir}/{name}", "filtro").select(
            lit(name).alias("endpoint"),
            "filtro",
            lit(True).alias("object"),
            round_for_report(endpoint.water or "NULL").alias("water"),
        )

    endpoints = build_endpoints(figures)
    exported_dfs = run_concurrently(
        spark, *[partial(write_endpoint, *item) for item in endpoints.items()]
    )
    expected_keys = [
        (name, filtro)
        for name, endpoint in endpoints.items()
        for filtro in endpoint.filters
    ]
    return (
        union_by_name(
            [*exported_dfs, labels(spark, expected_keys, ["endpoint", "filtro"])]
        )
        .groupBy("endpoint", "filtro")
        .agg(
            count("object").alias("objects"),
            F.sum("water").cast("double").alias("total"),
        )
    )
