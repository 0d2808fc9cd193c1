"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit


def format_measure(value: str, decimals: int = 0, unit: str = "") -> Column:
    """Format a column or expression with thousands separators and up to ``decimals`` places.

    For example, ``1,204.5 mm``. Ties round away from zero, null is formatted as 0, and negative
    values keep their sign even when they round to zero.
    """
    pattern = "#,##0." + "#" * decimals if decimals else "#,##0"
    abs_value = f"cast(coalesce(abs({value}), 0) AS decimal(38, {decimals}))"
    formatted = expr(
        f"IF({value} < 0, '-', '') || format_number({abs_value}, '{pattern}')"
    )
    return concat(formatted, lit(f" {unit}")) if unit else formatted
