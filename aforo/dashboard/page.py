"""Dashboard page snapshots, with one row per page and element.

A page is keyed by the requested ``bimestre`` and ``selection``. Each element has a ``panel``, a
``position`` in that panel, a ``label``, a chart ``value`` and display ``text``. Borough elements
can be ``selected``; map features also have a ``file_name`` and a ``band`` and can be ``dimmed``.
The schema is flat, so a page never has to fit in a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from aforo.dashboard import maps, panels, texts
from aforo.dashboard.filters import (
    ALL_PERIODS,
    ALL_FILTERS,
    fill_missing_filters,
    explode_by_filter,
    with_filter,
)
from aforo.functions.calendar import period_label
from aforo.functions.names import match_key
from aforo.functions.text import format_measure
from aforo.operators.checkpoints import Measured, checkpointed, measured
from aforo.operators.frames import union_by_name
from aforo.operators.joins import cross_join
from aforo.plans.summary import Figures
from aforo.runtime import run_concurrently
from aforo.schema import PERIOD
from aforo.sources.geojson import BOUNDS

PAGE_KEYS = ["bimestre", "selection"]
ELEMENT_COLUMNS = ["panel", "file_name", "position", "label", "value", "text", "band"]

# Fallback text for an unselected borough or period, a feature without data and a missing extreme.
ALL_BOROUGHS_TEXT = "Todas"
ALL_PERIODS_TEXT = "Todos los bimestres"
NO_DATA_TEXT = "Sin datos de consumo"
PLACEHOLDER_TEXT = "--"

_BOROUGH_PANELS = ["top_boroughs", "options", "map"]


def build_page_snapshots(
    figures: Figures, features: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build the elements of each distinct page in ``requests`` from a single scan of ``figures``.

    A selection with no data for the page's filter is treated as no selection.
    """
    spark = requests.sparkSession
    aggregates = panels.compute_panel_aggregates(figures)

    def build_page_elements() -> tuple[DataFrame, list[DataFrame]]:
        selections = with_filter(
            requests.selectExpr("bimestre", "alcaldia AS selection").distinct()
        )
        pages = checkpointed(
            panels.with_selected_borough(selections, aggregates.boroughs, "left")
        )
        return pages, [
            _build_selection_elements(pages),
            _build_viewport_elements(pages, features),
        ]

    (pages, page_elements), shared_elements = run_concurrently(
        spark, build_page_elements, lambda: _build_shared_elements(aggregates, features)
    )
    flags = maps.highlight_columns("selected_key", "key")
    flags["dimmed"] &= col("panel") == "map"
    keyed_pages = pages.select(
        *PAGE_KEYS, "filtro", match_key("alcaldia").alias("selected_key")
    )
    flagged = cross_join(keyed_pages, shared_elements, within="filtro").withColumns(
        flags
    )
    return (
        union_by_name([flagged, *page_elements])
        .select(*PAGE_KEYS, *ELEMENT_COLUMNS, *flags)
        .fillna(False, list(flags))
    )


def _build_shared_elements(
    aggregates: panels.PanelAggregates, features: DataFrame
) -> Measured:
    """Build the elements shared by all pages of a filter. Borough elements get a match ``key``."""
    top_boroughs = aggregates.boroughs.filter(col("ranking") <= panels.TOP_DEFAULT)
    option_elements, map_elements = run_concurrently(
        features.sparkSession,
        lambda: _build_option_elements(aggregates.boroughs),
        lambda: _build_map_elements(aggregates.boroughs, features),
    )
    elements = [
        _build_kpi_elements(aggregates.periods),
        _build_period_elements(aggregates.periods),
        _build_bar_elements(top_boroughs, "top_boroughs", "alcaldia"),
        _build_bar_elements(aggregates.tiers, "tiers", "indice_des"),
        _build_extreme_elements(aggregates.boroughs),
        _build_legend_elements(aggregates.boroughs),
        option_elements,
        map_elements,
    ]
    borough_key = when(col("panel").isin(_BOROUGH_PANELS), match_key("label"))
    return measured(union_by_name(elements).withColumn("key", borough_key))


def _element_struct(
    panel: str,
    position: Column | int,
    label: Column | str,
    value: Column | None = None,
    text: Column | None = None,
) -> Column:
    """Build a page element struct from columns or literals."""
    return struct(
        lit(panel).alias("panel"),
        lit(position).cast("long").alias("position"),
        lit(label).alias("label"),
        lit(value).cast("double").alias("value"),
        lit(text).cast("string").alias("text"),
    )


def _explode_elements(*elements: Column) -> Column:
    return inline(array(*elements))


def _format_borough_summary(
    total_col: str, rank_col: str, mean_col: str | None = None
) -> Column:
    """Format a borough's metrics, e.g. ``1,204 | promedio 35.5 | #3``; null if unranked."""
    parts = [format_measure(total_col), concat(lit("#"), rank_col)]
    if mean_col:
        parts.insert(1, concat(lit("promedio "), format_measure(mean_col, 2)))
    return when(isnotnull(rank_col), concat_ws(" | ", *parts))


def _build_kpi_elements(periods: DataFrame) -> DataFrame:
    cards = [
        _element_struct("kpis", position, name, col(source_col), text)
        for position, (name, (source_col, text)) in enumerate(
            texts.format_kpi_cells().items(), start=1
        )
    ]
    return panels.compute_kpis(periods).select("filtro", _explode_elements(*cards))


def _build_period_elements(periods: DataFrame) -> DataFrame:
    period_window = Window.partitionBy("filtro").orderBy(*PERIOD)
    numbered_periods = explode_by_filter(periods).withColumn(
        "row_no", row_number().over(period_window)
    )
    position_and_label = (col("row_no"), period_label())
    cells = texts.format_period_cells()
    row_text = concat_ws(" | ", *cells.values(), "dias_ola_calor")
    return numbered_periods.select(
        "filtro",
        _explode_elements(
            _element_struct(
                "water_series", *position_and_label, col("total_agua"), cells["total"]
            ),
            _element_struct(
                "temperature_series",
                *position_and_label,
                col("temp_promedio"),
                cells["temperatura"],
            ),
            _element_struct("period_table", *position_and_label, text=row_text),
        ),
    )


def _build_bar_elements(ranked: DataFrame, panel: str, label_col: str) -> DataFrame:
    bar = _element_struct(
        panel,
        col("ranking"),
        col(label_col),
        col("total_agua"),
        format_measure("total_agua"),
    )
    return ranked.select("filtro", _explode_elements(bar))


def _build_option_elements(boroughs: DataFrame) -> DataFrame:
    option = _element_struct("options", col("row_no"), col("alcaldia"))
    return panels.rank_alphabetically(boroughs, "filtro").select(
        "filtro", _explode_elements(option)
    )


def _build_extreme_elements(boroughs: DataFrame) -> DataFrame:
    elements = [
        _element_struct(
            "extremes",
            position,
            coalesce(f"{prefix}_alcaldia", lit(PLACEHOLDER_TEXT)),
            col(f"{prefix}_total"),
            coalesce(
                _format_borough_summary(f"{prefix}_total", f"{prefix}_ranking"),
                lit(PLACEHOLDER_TEXT),
            ),
        )
        for position, prefix in enumerate(["high", "low"], start=1)
    ]
    return panels.get_borough_extremes(boroughs).select(
        "filtro", _explode_elements(*elements)
    )


def _build_map_elements(boroughs: DataFrame, features: DataFrame) -> DataFrame:
    features_by_filter = features.withColumn("filtro", explode(lit(list(ALL_FILTERS))))
    text = coalesce(
        _format_borough_summary("total_agua", "ranking", "consumo_promedio"),
        lit(NO_DATA_TEXT),
    )
    element = _element_struct(
        "map", col("feature_no"), col("nombre"), col("total_agua"), text
    )
    return maps.build_map_layer(features_by_filter, boroughs).select(
        "filtro", "file_name", "band", _explode_elements(element)
    )


def _build_legend_elements(boroughs: DataFrame) -> DataFrame:
    elements = [
        _element_struct(
            "legend",
            position,
            bound,
            col(f"legend_{bound}"),
            format_measure(f"legend_{bound}"),
        )
        for position, bound in enumerate(["low", "high"], start=1)
    ]
    return (
        fill_missing_filters(maps.compute_legend_ranges(boroughs))
        .fillna(0)
        .select("filtro", _explode_elements(*elements))
    )


def _build_selection_elements(pages: DataFrame) -> DataFrame:
    period_text = when(col("filtro") == ALL_PERIODS, ALL_PERIODS_TEXT).otherwise(
        concat(lit("Bimestre "), "bimestre")
    )
    card = _element_struct(
        "selection",
        1,
        coalesce("alcaldia", lit(ALL_BOROUGHS_TEXT)),
        col("total_agua"),
        coalesce(
            _format_borough_summary("total_agua", "ranking", "consumo_promedio"),
            period_text,
        ),
    )
    return pages.select(*PAGE_KEYS, _explode_elements(card))


def _build_viewport_elements(pages: DataFrame, features: DataFrame) -> DataFrame:
    elements = [
        _element_struct("viewport", position, bound, col(bound))
        for position, bound in enumerate(BOUNDS, start=1)
    ]
    viewports = maps.compute_viewports(
        pages.select(*PAGE_KEYS, "alcaldia"), features, name="alcaldia"
    )
    return viewports.select(*PAGE_KEYS, "file_name", _explode_elements(*elements))
