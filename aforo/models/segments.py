"""K-means segmentation of neighbourhoods by their share of each water usage type."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.schema import LOCATION, USAGE_TYPES

log = logging.getLogger(__name__)

SHARE_COLUMNS = [f"share_{usage}" for usage in USAGE_TYPES]

# K-means converges when no centroid moves further than this, measured in usage shares.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 500

# Retry with a new seed if a run leaves a cluster empty or explains too little variance.
_NUM_INITIALIZATIONS = 8
_UNEXPLAINED = 0.5


def compute_usage_shares(facts: DataFrame) -> DataFrame:
    """Compute each usage type's share of consumption for neighbourhoods with a positive total."""
    usage_totals = [
        expr(f"double(sum(greatest(consumo_total_{usage}, 0))) AS {usage}")
        for usage in USAGE_TYPES
    ]
    total_sql = " + ".join(USAGE_TYPES)
    return (
        facts.groupBy(*LOCATION)
        .agg(*usage_totals)
        .filter(f"{total_sql} > 0")
        .selectExpr(
            *LOCATION,
            *[f"{usage} / ({total_sql}) AS share_{usage}" for usage in USAGE_TYPES],
        )
    )


def with_segment(shares: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a zero-based ``segment`` label, capping k at the number of distinct share vectors."""
    variance_sql = " + ".join(f"var_pop({share})" for share in SHARE_COLUMNS)
    shares, [total_cost] = checkpoint_with_metrics(
        shares, expr(f"({variance_sql}) * count(*)")
    )
    num_clusters = len(shares.select(SHARE_COLUMNS).distinct().take(num_segments))
    if num_clusters < 2:
        return shares.withColumn("segment", lit(0))

    features_df = shares.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    k_means = KMeans(
        k=num_clusters,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    )
    attempts = []
    for seed in range(_NUM_INITIALIZATIONS):
        model = k_means.setSeed(seed).setInitSteps(2 + seed).fit(features_df)
        num_empty = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        attempts.append((num_empty, cost, seed, model))
        if not num_empty and cost <= _UNEXPLAINED * total_cost:
            break
    else:
        log.warning(
            "none of %d starts filled every segment and explained half the spread; using the best",
            _NUM_INITIALIZATIONS,
        )
    *_, best_model = min(attempts)
    return best_model.transform(features_df).drop("features")
