"""Jobs that build dashboard data from the feeds or the warehouse in a data directory.

``filters`` lists the period filters to compute: 0 for all periods, or a bimester number.
``side_dir`` is the directory containing the map files and requests; it defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.dashboard import maps, page, panels, texts
from aforo.dashboard.export import export_endpoints
from aforo.dashboard.filters import (
    ALL_PERIODS,
    ALL_FILTERS,
    Filters,
    get_filter_bimesters,
    explode_by_filter,
    with_filter,
)
from aforo.operators.checkpoints import checkpointed
from aforo.plans import inputs, summary
from aforo.runtime import resolve_output_dir
from aforo.schema import PERIOD
from aforo.sources.deliveries import read_map_features
from aforo.sources.tables import read_table


def dashboard_kpis(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Compute total and mean consumption, period count and both weather correlations per filter."""
    return panels.compute_kpis(_load_period_summary(spark, data_dir, filters), filters)


def kpi_report(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Format each filter's KPIs, with placeholders for missing values."""
    return texts.build_kpi_cards(dashboard_kpis(spark, data_dir, filters))


def period_series(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Return the chart's consumption and weather time series, sorted by filter and period."""
    periods = _load_period_summary(spark, data_dir, filters)
    series = explode_by_filter(periods, filters).select("filtro", *periods.columns)
    return series.orderBy("filtro", *PERIOD)


def period_report(
    spark: SparkSession, data_dir: str, filtro: int = ALL_PERIODS
) -> DataFrame:
    """Format the period summary as a table for display."""
    return texts.period_table(
        explode_by_filter(_load_period_summary(spark, data_dir, [filtro]), [filtro])
    )


def borough_ranking(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Rank all boroughs by total consumption for each filter."""
    return _load_ranked_boroughs(spark, data_dir, filters).orderBy("filtro", "ranking")


def tier_rollup(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Rank the development tiers by total consumption for each filter."""
    ranked = panels.rank_by_total(
        _load_period_totals(spark, data_dir, "indice_des", filters),
        "indice_des",
        filters,
    )
    sorted_tiers = ranked.orderBy("filtro", "ranking")
    return sorted_tiers.drop("registros").withColumnRenamed("ranking", "row_no")


def largest_boroughs(
    spark: SparkSession,
    data_dir: str,
    limit: int = panels.TOP_DEFAULT,
    filtro: int = ALL_PERIODS,
) -> DataFrame:
    """Return the top N boroughs by consumption for one filter, with N clamped to [1, 20]."""
    return panels.get_top_boroughs(
        _load_period_totals(spark, data_dir, "alcaldia", [filtro]), limit, filtro
    )


def top_boroughs_rollup(
    spark: SparkSession, data_dir: str, side_dir: str | None = None
) -> DataFrame:
    """Return the top N boroughs by consumption per distinct request, with N clamped to [1, 20]."""
    requests = _read_requests(spark, side_dir or data_dir)
    return panels.get_top_boroughs_per_request(
        _load_period_totals(spark, data_dir, "alcaldia"), requests
    )


def intensity_bands(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Bin boroughs into five bands relative to the maximum total and add the legend range."""
    period_totals = _load_period_totals(spark, data_dir, "alcaldia", filters)
    totals = panels.aggregate_by_filter(period_totals, "alcaldia", filters)
    return maps.with_bands(
        checkpointed(totals.select("filtro", "alcaldia", "total_agua"))
    )


def borough_extremes(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    """Return the boroughs with the highest and lowest consumption for each filter."""
    return panels.get_borough_extremes(
        _load_ranked_boroughs(spark, data_dir, filters), filters
    )


def boroughs_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boroughs that have data, sorted using Spanish collation."""
    boroughs = inputs.tallies(spark, data_dir, ["alcaldia"])
    return panels.rank_alphabetically(boroughs).orderBy("row_no")


def borough_lookup(
    spark: SparkSession, data_dir: str, side_dir: str | None = None
) -> DataFrame:
    """Look up the total and overall rank of each request's borough by normalized name."""
    requests = with_filter(_read_requests(spark, side_dir or data_dir))
    selections = requests.withColumnRenamed("alcaldia", "selection")
    matched = panels.with_selected_borough(
        selections, _load_ranked_boroughs(spark, data_dir)
    )
    return matched.select("request_id", "alcaldia", "total_agua", "ranking")


def consumption_map_layer(
    spark: SparkSession,
    data_dir: str,
    filtro: int = ALL_PERIODS,
    side_dir: str | None = None,
) -> DataFrame:
    """Enrich each map feature with its borough's total, mean, rank and intensity band."""
    features = read_map_features(spark, side_dir or data_dir).withColumn(
        "filtro", lit(filtro)
    )
    return maps.build_map_layer(
        features, _load_ranked_boroughs(spark, data_dir, [filtro])
    ).drop("filtro")


def map_selection_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the highlighted and dimmed map features for each selection."""
    return maps.compute_selection_flags(
        _read_selections(spark, data_dir), read_map_features(spark, data_dir)
    )


def map_viewport_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's bounding box, falling back to the full map extent."""
    return maps.compute_viewports(
        _read_selections(spark, data_dir), read_map_features(spark, data_dir)
    )


def dashboard_json_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all six endpoints as JSON for every filter, then read back control totals."""
    return export_endpoints(
        inputs.figures(spark, data_dir), resolve_output_dir(spark, out)
    )


def dashboard_page_snapshot(
    spark: SparkSession, data_dir: str, side_dir: str | None = None
) -> DataFrame:
    """Compute all elements of each requested page from a consistent snapshot of the data."""
    features = read_map_features(spark, side_dir or data_dir)
    requests = _read_requests(spark, side_dir or data_dir)
    return page.build_page_snapshots(
        inputs.figures(spark, data_dir), features, requests
    )


def _load_period_summary(
    spark: SparkSession, data_dir: str, filters: Filters
) -> DataFrame:
    return summary.period_summary(
        inputs.figures(spark, data_dir, PERIOD, get_filter_bimesters(filters))
    )


def _load_period_totals(
    spark: SparkSession, data_dir: str, name: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    return inputs.tallies(
        spark, data_dir, [*PERIOD, name], get_filter_bimesters(filters)
    )


def _load_ranked_boroughs(
    spark: SparkSession, data_dir: str, filters: Filters = ALL_FILTERS
) -> DataFrame:
    return panels.rank_by_total(
        _load_period_totals(spark, data_dir, "alcaldia", filters), "alcaldia", filters
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_requests(spark, data_dir).selectExpr("alcaldia AS selection").distinct()
    )
