"""Exact decimal sums and means. Rounding is always HALF_UP (ties away from zero).

Operands are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from aforo.schema import EXACT_SUM, MEASURE, REPORTED


def round_for_report(value: str) -> Column:
    """Round a value to the two decimal places used in reports."""
    return expr(_cast_sql(value, REPORTED))


def divide_rounded(total: str, count: str, result_type: DecimalType) -> Column:
    """Return ``total / count`` rounded once to the scale of ``result_type``; null for a zero count.

    ``round(avg(x), n)`` rounds twice, which can round up a mean just below the midpoint.
    Division of a maximum-precision decimal rounds at the tenth decimal place, so the divisor is
    scaled to shift the target digit to that position.
    """
    scale_factor = 10 ** (EXACT_SUM.scale - result_type.scale)
    scaled_quotient = f"try_divide({_cast_sql(total, EXACT_SUM)}, {_cast_sql(count, DecimalType(19))} * {scale_factor})"
    return expr(
        _cast_sql(
            (
                f"{scaled_quotient} * {scale_factor}"
                if scale_factor > 1
                else scaled_quotient
            ),
            result_type,
        )
    )


def mean(value: str, result_type: DecimalType = MEASURE) -> Column:
    """Aggregate: return the correctly rounded mean of the non-null values."""
    return divide_rounded(f"sum({value})", f"count({value})", result_type)


def ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double; null when ``denominator`` is zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def to_unscaled(value: str) -> Column:
    """Convert a measure to its unscaled integer value to avoid precision loss in multiplication."""
    return expr(_cast_sql(f"({value}) * {10**MEASURE.scale}", DecimalType(38)))


def _cast_sql(value: str, data_type: DecimalType) -> str:
    return f"cast({value} AS {data_type.simpleString()})"
