"""A naive Bayes classifier that predicts a record's development tier from its eight measures.

Each measure is discretized into logarithmic bins, with one bin for null. Training is a single
count by measure, bin and tier, so it takes one pass and is independent of row order and
partitioning. The range of the measures bounds the model size at about 5,400 counts.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from aforo.functions.lookup import lookup
from aforo.operators.frames import with_computed
from aforo.schema import MEASURES

# The official development tiers, from highest to lowest.
TIER_NAMES = ["ALTO", "MEDIO", "BAJO", "POPULAR"]

# Bins are 0.25 wide on the natural log scale and cover a measure's 18-digit range.
_BINS_PER_LOG_UNIT = 4
_NUM_BINS = 168

# Additive smoothing: each bin gets this many pseudocounts, split according to the class priors,
# so that sparse bins have little influence.
_PADDING = 4


class TierModel(NamedTuple):
    """Naive Bayes model holding the ``counts`` of training records by measure, bin and tier."""

    counts: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TierModel":
        indexed_df = train_df.withColumn(
            "tier_no", array_position(lit(TIER_NAMES), col("indice_des")) - 1
        )
        binned_df = indexed_df.select(posexplode(_bin_measures()), "tier_no")
        counts = np.zeros((len(MEASURES), _NUM_BINS, len(TIER_NAMES)))
        for measure_idx, bin_idx, tier_idx, count in (
            binned_df.groupBy(binned_df.columns).count().collect()
        ):
            counts[measure_idx, bin_idx, tier_idx] = count
        return cls(counts)

    def commonest(self) -> str | None:
        """Return the most frequent tier in the training set, or None if it was empty."""
        return (
            TIER_NAMES[self.counts.sum(axis=(0, 1)).argmax()]
            if self.counts.any()
            else None
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely tier as ``predicted``, or null if the training set was empty."""
        observed_tiers = np.flatnonzero(self.counts.sum(axis=(0, 1)))
        if len(observed_tiers) < 2:
            return df.withColumn("predicted", lit(self.commonest()).cast("string"))
        tier_scores = {
            TIER_NAMES[tier_idx]: self._log_odds(tier_idx)
            for tier_idx in observed_tiers
        }
        when_clauses = " ".join(f"WHEN {tier} THEN '{tier}'" for tier in tier_scores)
        argmax_sql = f"CASE greatest({', '.join(tier_scores)}) {when_clauses} END"
        # Binning and scoring in one generated method would be too large for the JVM to compile.
        scored_df = with_computed(df, "bins", _bin_measures()).withColumns(tier_scores)
        return scored_df.selectExpr(*df.columns, f"{argmax_sql} AS predicted")

    def _log_odds(self, tier_idx: int) -> Column:
        tier_counts = self.counts[:, :, tier_idx]
        total_counts = self.counts.sum(axis=2)
        prior = tier_counts.sum() / total_counts.sum()
        log_ratios = np.log(
            (tier_counts / prior + _PADDING) / (total_counts + _PADDING)
        )
        terms = [
            lookup(dict(enumerate(row)), get("bins", i))
            for i, row in enumerate(log_ratios)
        ]
        return sum(terms, lit(math.log(prior)))


def with_split(df: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` (latest labelled year), ``train`` (earlier) or ``missing`` (no tier).

    The split is null for records that have a tier but no date, or an unofficial tier.
    """
    is_labelled = col("indice_des").isin(TIER_NAMES)
    year = F.year("fecha_referencia")
    latest_year = lit(df.filter(is_labelled).agg(F.max(year)).first()[0])
    split = (
        when(isnull("indice_des"), "missing")
        .when(is_labelled & (year == latest_year), "test")
        .when(is_labelled & (year < latest_year), "train")
    )
    return df.withColumn("split", split)


def accuracy_metrics(model: TierModel) -> list[Column]:
    """Return test-set aggregates: row count, model accuracy and majority-class accuracy."""
    test_label = when(col("split") == "test", col("indice_des"))
    majority_tier = lit(model.commonest())
    return [
        F.count(test_label).alias("held_out"),
        avg((test_label == col("predicted")).cast("int")).alias("accuracy"),
        avg((test_label == majority_tier).cast("int")).alias("baseline_accuracy"),
    ]


def _bin_measures() -> Column:
    """Return each measure's log-scale bin from 1 upwards, or 0 if null or sufficiently negative."""
    bins = [
        f"int(greatest(ceil(log1p({name}) * {_BINS_PER_LOG_UNIT} + 1), 0))"
        for name in MEASURES
    ]
    return expr(f"array({', '.join(bins)})")
