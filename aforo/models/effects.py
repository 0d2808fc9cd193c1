"""Two-way fixed effects: log consumption = neighbourhood effect + citywide period effect.

Alternating between the two sets of effects would take one pass over the data per iteration, and
converge slowly when periods overlap little. Instead, the neighbourhood effects are partialled out
(Frisch-Waugh-Lovell), leaving one normal equation per period. Spark aggregates these equations;
their number is bounded by the calendar, and they are solved directly on the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    exp,
    expr,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
)

from aforo.functions.calendar import period_index
from aforo.functions.lookup import lookup
from aforo.operators.checkpoints import checkpointed
from aforo.plans.neighbourhoods import compute_period_means
from aforo.schema import LOCATION, PERIOD

# The matrix takes eight bytes per pair of periods. Exceeding this limit indicates mistyped years.
MAX_PERIODS = 3000


def compute_expected_consumption(facts: DataFrame) -> DataFrame:
    """Return ``observed`` and ``expected`` mean positive consumption by neighbourhood and period."""
    point = struct(*PERIOD, "observed", period_index().alias("period"))
    histories = checkpointed(
        compute_period_means(facts.filter("consumo_prom > 0"), "observed")
        .groupBy(*LOCATION)
        .agg(sort_array(collect_list(point)).alias("history"))
        .withColumn(
            "mean_log", _mean_over_history(lambda point: log(point["observed"]))
        )
    )
    effects = fit_period_effects(histories)
    location_effect = col("mean_log") - _mean_over_history(
        lambda point: lookup(effects, point["period"])
    )
    return (
        histories.select(*LOCATION, location_effect.alias("level"), "history")
        .select(*LOCATION, "level", inline("history"))
        .withColumn("expected", exp(col("level") + lookup(effects, col("period"))))
        .selectExpr(
            *LOCATION, *PERIOD, "observed", "expected", "observed / expected AS ratio"
        )
    )


def fit_period_effects(histories: DataFrame) -> dict[int, float]:
    """Fit each period's fixed effect, using the minimum-norm solution if it is not unique."""
    deviations = dict(
        histories.selectExpr("mean_log", "inline(history)")
        .groupBy("period")
        .agg(expr("sum(ln(observed) - mean_log)"))
        .collect()
    )
    periods = sorted(deviations)
    if not periods:
        return {}
    if len(periods) > MAX_PERIODS:
        raise ValueError(
            f"the facts lie in {len(periods)} periods, and at most {MAX_PERIODS} can be fitted;"
            " look for mistyped years"
        )

    # A neighbourhood's contribution to the coefficients depends only on its observed periods.
    coefficients = transform(
        lit(periods),
        lambda other_period: (other_period == col("period")).cast("double")
        - array_contains("seen", other_period).cast("double") / size("seen"),
    )
    equations = dict(
        histories.groupBy(col("history.period").alias("seen"))
        .count()
        .selectExpr("*", "explode(seen) AS period")
        .groupBy("period")
        .agg(Summarizer.sum(array_to_vector(coefficients), col("count")))
        .collect()
    )
    matrix = np.array([equations[period].toArray() for period in periods])
    solution, *_ = np.linalg.lstsq(
        matrix, [deviations[period] for period in periods], rcond=1e-12
    )
    return dict(zip(periods, solution.tolist()))


def _mean_over_history(value_fn: Callable[[Column], Column]) -> Column:
    total = aggregate("history", lit(0.0), lambda acc, point: acc + value_fn(point))
    return total / size("history")
