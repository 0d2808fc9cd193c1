"""Display formatting for panel metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from aforo.functions.calendar import period_label
from aforo.functions.text import format_measure
from aforo.plans.weather import period_number

# Placeholder for an undefined correlation.
NOT_AVAILABLE = "N/D"

# Decimal places to keep in a correlation. Further digits are floating-point noise that depends
# on summation order and must not affect the sign or break a rounding tie.
_CORRELATION_DECIMALS = 12


def format_period_cells() -> dict[str, Column]:
    """Return formatting expressions for the period summary measures, keyed by output column."""
    return {
        "total": format_measure("total_agua"),
        "promedio": format_measure("consumo_promedio", 2),
        "temperatura": format_measure("temp_promedio", 2, "C"),
        "lluvia": format_measure("total_lluvia", 2, "mm"),
    }


def period_table(period_summary: DataFrame) -> DataFrame:
    """Format the period summary as a display table with chronological row numbers."""
    return period_summary.select(
        period_label().alias("periodo"),
        period_number().alias("row_no"),
        *[cell.alias(name) for name, cell in format_period_cells().items()],
        "dias_ola_calor",
    )


def format_kpi_cells() -> dict[str, tuple[str, Column]]:
    """Map each KPI card to its source column and display expression."""
    correlation_col = "correlacion_consumo_temperatura"
    correlation_text = format_measure(
        f"round({correlation_col}, {_CORRELATION_DECIMALS})", 2
    )
    return {
        "total": ("consumo_total", format_measure("consumo_total")),
        "promedio": ("consumo_promedio", format_measure("consumo_promedio", 2)),
        "bimestres": ("bimestres", col("bimestres")),
        "correlacion": (
            correlation_col,
            when(isnull(correlation_col), NOT_AVAILABLE).otherwise(correlation_text),
        ),
    }


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format the four KPI cards for each filter."""
    return kpis.select(
        "filtro", *[text.alias(name) for name, (_, text) in format_kpi_cells().items()]
    )
