"""Date and bimester (two-month period) expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, dayofmonth, expr, lit, month

PERIODS_PER_YEAR = 6


def bimester(date_col: str) -> Column:
    """Return a date's bimester, from 1 (January-February) to 6 (November-December)."""
    return expr(f"int((month({date_col}) + 1) DIV 2)")


def period_from_date(date_col: str) -> dict[str, Column]:
    """Derive ``anio`` and ``bimestre`` from a date, for ``withColumns``."""
    return {"anio": F.year(date_col), "bimestre": bimester(date_col)}


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Derive the time dimension attributes from a date, for ``withColumns``."""
    return {
        "anio": F.year(date_col),
        "mes": month(date_col),
        "dia": dayofmonth(date_col),
        "bimestre": bimester(date_col),
    }


def period_index() -> Column:
    """Encode ``anio`` and ``bimestre`` as an index that increases by one per period."""
    return expr(f"anio * {PERIODS_PER_YEAR} + bimestre")


def period_from_index(index_col: str) -> dict[str, Column]:
    """Decode the `period_index` in ``index_col`` into ``anio`` and ``bimestre``."""
    year = expr(f"int(({index_col} - 1) DIV {PERIODS_PER_YEAR})")
    return {"anio": year, "bimestre": col(index_col) - year * PERIODS_PER_YEAR}


def period_folder_name(date_col: str) -> Column:
    """Format a date's period as a directory name, e.g. ``2021-B4``; null if the date is null."""
    return concat(F.year(date_col), lit("-B"), bimester(date_col))


def period_label(
    year_col: Column | str = "anio", bimester_col: Column | str = "bimestre"
) -> Column:
    """Format a period for display, e.g. ``2021 B4``."""
    return concat_ws(" B", year_col, bimester_col)


def period_label_from_index(index_col: str) -> Column:
    """Return the `period_label` for the `period_index` in ``index_col``."""
    return period_label(*period_from_index(index_col).values())
