"""Distribution of water consumption per account: percentiles and inequality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from aforo.functions.statistics import has_multiple_values
from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.operators.frames import filter_not_null
from aforo.operators.joins import lookup_join
from aforo.operators.medians import build_cumulative_counts, twice_median

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 5_000

# Below this magnitude a measure has at most 15 digits, so it round-trips through a double.
_EXACT_DOUBLE_LIMIT = 10**5


def estimate_percentiles(facts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Estimate quantiles of ``consumo_prom``. Each estimate is an actual value from its group."""
    values_df = filter_not_null(facts, ["consumo_prom"]).select(
        *group_cols, "consumo_prom"
    )
    percentiles = percentile_approx(
        col("consumo_prom").cast("double"), list(QUANTILES.values()), ACCURACY
    )
    estimates_df, [max_magnitude] = checkpoint_with_metrics(
        values_df.groupBy(*group_cols).agg(
            count("*").alias("registros"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        ),
        F.max(greatest(*map(F.abs, QUANTILES))),
    )
    data_type = values_df.schema["consumo_prom"].dataType
    if (max_magnitude or 0) < _EXACT_DOUBLE_LIMIT:
        return estimates_df.withColumns(
            {name: col(name).cast(data_type) for name in QUANTILES}
        )

    # The cast to double may have lost precision, so recover the original values in a second pass.
    value = col("consumo_prom")
    original_value_exprs = [
        F.min(when(value.cast("double") == col(name), value)).alias(name)
        for name in QUANTILES
    ]
    return (
        lookup_join(values_df, estimates_df, group_cols)
        .groupBy(*group_cols, "registros")
        .agg(*original_value_exprs)
    )


def compute_inequality(facts: DataFrame) -> DataFrame:
    """Compute the exact median and Gini coefficient of per-account consumption by year and tier.

    A null tier represents the whole city. Negative values are excluded. The Gini sum of pairwise
    differences is computed from ranks: each value is weighted by the number of smaller values
    minus the number of larger values.
    """
    group_cols = ["anio", "indice_des"]
    counts_df = (
        facts.filter(col("consumo_prom") >= 0)
        .groupBy(*group_cols, col("consumo_prom").cast("double").alias("value"))
        .agg(count("*").alias("copies"))
        .withColumn("indice_des", explode(array("indice_des", lit(None))))
    )
    group_size = col("group_size")
    volume = col("value") * col("copies")
    rank_weight = (col("first_position") - 1) - (group_size - col("last_position"))
    pairwise_diff_sum = when(
        has_multiple_values("value"), F.sum(volume * rank_weight)
    ).otherwise(0)
    return (
        build_cumulative_counts(counts_df, group_cols, "value")
        .groupBy(*group_cols)
        .agg(
            F.max(group_size).alias("registros"),
            (twice_median("value") / 2).alias("mediana"),
            try_divide(pairwise_diff_sum, F.sum(volume * group_size)).alias("gini"),
        )
    )
