"""Aggregates for the dashboard panels, per period filter."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by, min_by, when

from aforo.dashboard.filters import (
    ALL_FILTERS,
    Filters,
    fill_missing_filters,
    explode_by_filter,
    with_filter,
)
from aforo.functions.decimals import mean
from aforo.functions.names import match_key, spanish_sort_keys
from aforo.operators.checkpoints import checkpointed
from aforo.operators.joins import lookup_join
from aforo.operators.ordering import with_row_number, top_k
from aforo.plans import summary
from aforo.plans.consumption import order_by_total_desc, compute_period_totals, roll_up
from aforo.runtime import run_concurrently
from aforo.schema import REPORTED

# Default, minimum and maximum N for the top-N borough list.
TOP_DEFAULT, TOP_MIN, TOP_MAX = 10, 1, 20


class PanelAggregates(NamedTuple):
    """Materialized period summary and per-filter borough and tier rankings."""

    periods: DataFrame
    boroughs: DataFrame
    tiers: DataFrame


def compute_panel_aggregates(figures: summary.Figures) -> PanelAggregates:
    """Compute the aggregates shared by all panels from a single scan of the sources."""
    figures = figures.pinned()
    return PanelAggregates(
        *run_concurrently(
            figures.tallies.sparkSession,
            lambda: checkpointed(summary.period_summary(figures)),
            lambda: rank_by_total(figures.tallies, "alcaldia"),
            lambda: rank_by_total(figures.tallies, "indice_des"),
        )
    )


def compute_kpis(
    period_summary: DataFrame, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Compute the KPIs for each filter, including filters that match no periods."""
    by_filter = explode_by_filter(period_summary, filters).groupBy("filtro")
    kpis = by_filter.agg(
        F.sum("total_agua").alias("consumo_total"),
        mean("consumo_promedio", REPORTED).alias("consumo_promedio"),
        count("*").alias("bimestres"),
        *summary.correlation_exprs(),
    )
    return fill_missing_filters(kpis, filters).fillna(0, ["bimestres"])


def aggregate_by_filter(
    aggregates: DataFrame, group_col: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Roll up period totals by filter and ``group_col``."""
    return roll_up(
        explode_by_filter(compute_period_totals(aggregates, group_col), filters),
        ["filtro", group_col],
    )


def rank_by_total(
    aggregates: DataFrame, group_col: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Rank `aggregate_by_filter` rows by descending total per filter, from 1 and without ties."""
    totals = aggregate_by_filter(aggregates, group_col, filters)
    return with_row_number(
        totals, ["filtro"], order_by_total_desc(group_col), "ranking"
    )


def get_top_boroughs(aggregates: DataFrame, limit: int, filtro: int) -> DataFrame:
    """Return one filter's top boroughs by total, clamping ``limit`` to [TOP_MIN, TOP_MAX]."""
    totals = aggregate_by_filter(aggregates, "alcaldia", [filtro])
    limit = min(max(limit, TOP_MIN), TOP_MAX)
    top_boroughs = top_k(
        totals, [], order_by_total_desc("alcaldia"), limit, "row_no"
    ).orderBy("row_no")
    return top_boroughs.select("row_no", "alcaldia", "total_agua", "consumo_promedio")


def get_top_boroughs_per_request(
    aggregates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the top boroughs by total for each distinct requested ``bimestre`` and ``top_n``."""
    totals = aggregate_by_filter(aggregates, "alcaldia")
    # At most `TOP_MAX` rows for each of seven filters, so this can be broadcast.
    top_boroughs = top_k(
        totals, ["filtro"], order_by_total_desc("alcaldia"), TOP_MAX, "row_no"
    )
    return (
        with_filter(requests.select("bimestre", "top_n").distinct())
        .join(broadcast(top_boroughs), "filtro")
        .filter(f"row_no <= greatest(coalesce(top_n, {TOP_DEFAULT}), {TOP_MIN})")
        .select(
            "bimestre", "top_n", "row_no", "alcaldia", "total_agua", "consumo_promedio"
        )
    )


def get_borough_extremes(
    boroughs: DataFrame, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Return the ranked ``boroughs`` with the highest and lowest totals for each filter.

    Null totals are treated as zero here, so the lowest borough can be the one ranked first.
    """
    sort_key = expr("struct(coalesce(total_agua, 0), -ranking)")
    cols_by_suffix = {
        "alcaldia": "alcaldia",
        "total": "total_agua",
        "ranking": "ranking",
    }
    agg_exprs = [
        agg_fn(column, sort_key).alias(f"{prefix}_{suffix}")
        for prefix, agg_fn in (("high", max_by), ("low", min_by))
        for suffix, column in cols_by_suffix.items()
    ]
    return fill_missing_filters(boroughs.groupBy("filtro").agg(*agg_exprs), filters)


def rank_alphabetically(boroughs: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate boroughs within each group and assign ``row_no`` in Spanish collation order."""
    distinct_boroughs = boroughs.select(*group_cols, "alcaldia").distinct()
    return with_row_number(
        distinct_boroughs, list(group_cols), spanish_sort_keys("alcaldia"), "row_no"
    )


def with_selected_borough(
    selections: DataFrame, boroughs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each ``filtro`` and ``selection`` to the top-ranked borough with the same match key.

    Rows with a null or empty selection, or whose borough has no data for the filter, are dropped.
    With ``how="left"`` they are kept with null borough columns.
    """
    keyed_boroughs = boroughs.withColumn("key", match_key("alcaldia"))
    deduplicated = top_k(
        keyed_boroughs, ["filtro", "key"], ["ranking"], 1, "position"
    ).drop("position")
    keyed_selections = selections.withColumn(
        "key", when(col("selection") != "", match_key("selection"))
    )
    return lookup_join(keyed_selections, deduplicated, ["filtro", "key"], how).drop(
        "key"
    )
