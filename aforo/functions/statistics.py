"""Statistical aggregates that return null when undefined, rather than NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def has_multiple_values(*exprs: str) -> Column:
    """Aggregate: check whether every column or expression has multiple distinct non-null values.

    Variance is unreliable for this check, because merging partial aggregates introduces
    floating-point error even for a constant series.
    """
    return F.expr(" AND ".join(f"min({expr}) < max({expr})" for expr in exprs))


def varies_beyond_noise(expr: str, tolerance: float) -> Column:
    """Aggregate: check whether the range of ``expr`` exceeds ``tolerance`` plus rounding error."""
    return F.expr(f"max({expr}) - min({expr}) > {tolerance} + 1e-14 * max(abs({expr}))")


def pearson(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs; null unless both inputs vary."""
    is_defined = has_multiple_values(
        f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    )
    denominator = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return when(is_defined, F.expr(f"try_divide(regr_sxy({y}, {x}), {denominator})"))
