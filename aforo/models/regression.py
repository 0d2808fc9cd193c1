"""Least-squares regressions of water consumption on weather, solved in column expressions.

All records in a period share the same weather, so they are pre-aggregated by period. The
regressions then run in parallel, one row per group, and nothing is collected to the driver.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from aforo.functions.statistics import pearson, varies_beyond_noise, has_multiple_values
from aforo.operators.frames import filter_not_null
from aforo.plans.neighbourhoods import compute_period_means
from aforo.plans.summary import with_weather
from aforo.schema import LOCATION, PERIOD

PREDICTORS = ["temperatura", "humedad", "lluvia"]

# A fit needs a full year of periods.
MIN_PERIODS = 6

# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-12

# The warehouse rounds daily means to ten decimals, so equal period means can differ by this much.
_ROUNDING_TOLERANCE = 1e-10


def fit_heat_sensitivity(facts: DataFrame, predictors: DataFrame) -> DataFrame:
    """Regress mean consumption per account on period temperature for each neighbourhood."""
    points = with_weather(
        compute_period_means(facts, "use"), filter_not_null(predictors, ["temperatura"])
    )
    slope = expr("try_divide(regr_sxy(use, temperatura), regr_sxx(use, temperatura))")
    weather_varies = varies_beyond_noise("temperatura", _ROUNDING_TOLERANCE)
    slope = when(weather_varies, when(has_multiple_values("use"), slope).otherwise(0.0))
    return (
        points.groupBy(*LOCATION)
        .agg(
            count("*").alias("bimestres"),
            slope.alias("slope"),
            (avg("use") - slope * avg("temperatura")).alias("intercept"),
            when(weather_varies, F.pow(pearson("temperatura", "use"), 2)).alias("r2"),
        )
        .filter(col("bimestres") >= MIN_PERIODS)
    )


def fit_weather_regression(
    facts: DataFrame, predictors: DataFrame, group_col: str
) -> DataFrame:
    """Regress record-level consumption per account on all three predictors, by ``group_col``.

    Coefficients and ``r2`` are null if there are too few periods or no unique solution.
    """
    xtx = [
        [_cross_product_name(row, column) for column in PREDICTORS]
        for row in PREDICTORS
    ]
    xty = [_cross_product_name(name, "use") for name in PREDICTORS]
    diagonal_product = " * ".join(
        _cross_product_name(name, name) for name in PREDICTORS
    )
    is_solvable = f"periods >= {MIN_PERIODS} AND weather_varies AND volume > {_SINGULARITY_TOLERANCE} * {diagonal_product}"
    # Use Cramer's rule, which is numerically adequate for three centred predictors.
    slope_numerators = {
        f"b_{name}": _determinant_sql([*xtx[:row], xty, *xtx[row + 1 :]])
        for row, name in enumerate(PREDICTORS)
    }
    mean_offset = " + ".join(f"b_{name} * mean_{name}" for name in PREDICTORS)
    explained_ss = " + ".join(
        f"{slope} * {product}" for slope, product in zip(slope_numerators, xty)
    )
    return (
        _compute_moments(facts, predictors, group_col)
        .selectExpr("*", f"{_determinant_sql(xtx)} AS volume")
        .selectExpr("*", f"IF({is_solvable}, volume, NULL) AS divisor")
        .selectExpr(
            "*",
            *[
                f"{numerator} / divisor AS {slope}"
                for slope, numerator in slope_numerators.items()
            ],
        )
        .selectExpr(
            group_col,
            "registros",
            f"mean_use - ({mean_offset}) AS intercept",
            *slope_numerators,
            f"IF(use_varies, try_divide({explained_ss}, use_by_use + within_periods), NULL) AS r2",
        )
    )


def _compute_moments(
    facts: DataFrame, predictors: DataFrame, group_col: str
) -> DataFrame:
    """Compute record-level means and centred cross products of weather and consumption by group."""
    period_stats = (
        filter_not_null(facts, ["consumo_prom"])
        .selectExpr(group_col, *PERIOD, "double(consumo_prom) AS value")
        .groupBy(group_col, *PERIOD)
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS use"),
            expr("var_pop(value) * count(*) AS squares"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )
    variables = [*PREDICTORS, "use"]
    means_vary = varies_beyond_noise(
        "temperatura", _ROUNDING_TOLERANCE
    ) & varies_beyond_noise("humedad", _ROUNDING_TOLERANCE)
    group_window = Window.partitionBy(group_col)
    means = {
        f"mean_{name}": expr(f"sum(n * {name})").over(group_window)
        / F.sum("n").over(group_window)
        for name in variables
    }
    return (
        with_weather(period_stats, filter_not_null(predictors, PREDICTORS))
        .withColumns(means)
        .groupBy(group_col)
        .agg(
            expr("sum(n) AS registros"),
            expr("count(*) AS periods"),
            expr("sum(squares) AS within_periods"),
            expr("min(lowest) < max(highest) AS use_varies"),
            (means_vary & has_multiple_values("lluvia")).alias("weather_varies"),
            *[F.first(name).alias(name) for name in means],
            *[
                expr(
                    f"sum(n * ({a} - mean_{a}) * ({b} - mean_{b})) AS {_cross_product_name(a, b)}"
                )
                for a, b in combinations_with_replacement(variables, 2)
            ],
        )
    )


def _cross_product_name(first: str, second: str) -> str:
    return "_by_".join(sorted([first, second]))


def _determinant_sql(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e}*{i} - {f}*{h}) - {b} * ({d}*{i} - {f}*{g}) + {c} * ({d}*{h} - {e}*{g}))"
