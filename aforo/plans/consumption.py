"""Consumption facts and their aggregations.

Totals are built from partial aggregates (see `tallies`): exact sums and counts that can be merged
in any order and are rounded only at the end. Each fact is a single-record partial aggregate, so
the same code handles raw records, pre-aggregated warehouse facts and streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    desc_nulls_first,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from aforo.functions.calendar import period_from_date
from aforo.functions.decimals import mean, divide_rounded, ratio, round_for_report
from aforo.operators.frames import filter_not_null, union_by_name
from aforo.schema import FACT_KEY, LOCATION, PERIOD, REPORTED, USAGE_TYPES

TIME_LEVELS = ["all", "year", "period"]
PLACE_LEVELS = ["city", "borough", "neighbourhood"]


def build_facts(feed: DataFrame) -> DataFrame:
    """Keep records with a non-null date, borough, neighbourhood and tier, without deduplicating.

    The date column is renamed to ``fecha``. The period is derived from it, overwriting the
    source's period, which is often wrong.
    """
    valid_records = filter_not_null(feed, FACT_KEY).withColumnRenamed(
        "fecha_referencia", "fecha"
    )
    return valid_records.withColumns(period_from_date("fecha"))


def tallies(facts: DataFrame) -> DataFrame:
    """Convert each fact to a single-record partial aggregate."""
    return facts.selectExpr(
        "*",
        "consumo_total AS total_sum",
        "consumo_prom AS prom_sum",
        "int(consumo_prom IS NOT NULL) AS prom_count",
        "1 AS registros",
    )


def partial_merge_exprs() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    col_names = ["total_sum", "prom_sum", "prom_count", "registros"]
    return [expr(f"sum({name}) AS {name}") for name in col_names]


def merge_partial_aggregates(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial aggregates into one row per combination of ``keys``."""
    return partials.groupBy(*keys).agg(*partial_merge_exprs())


def compute_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Compute total consumption, mean consumption per account and record count by ``keys``."""
    return merge_partial_aggregates(partials, keys).select(*keys, *_metric_columns())


def compute_period_totals(partials: DataFrame, *keys: str) -> DataFrame:
    """Apply `compute_totals`, grouping by period and ``keys``."""
    return compute_totals(partials, [*PERIOD, *keys])


def roll_up(period_totals: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate already rounded period totals, weighting each period equally in the mean.

    This matches the dashboard and intentionally differs from `compute_totals` on the same facts.
    """
    return period_totals.groupBy(*keys).agg(
        F.sum("total_agua").alias("total_agua"),
        mean("consumo_promedio", REPORTED).alias("consumo_promedio"),
        F.sum("registros").alias("registros"),
    )


def order_by_total_desc(*tiebreakers: str) -> list[Column | str]:
    """Return sort keys for rankings. Null totals sort first so they are not overlooked."""
    return [desc_nulls_first("total_agua"), *tiebreakers]


def compute_hierarchy_totals(partials: DataFrame) -> DataFrame:
    """Compute totals for all nine combinations of time level and place level.

    Facts are scanned once and aggregated to the finest grain. That result is large, so it is
    pre-aggregated by time and by place before grouping sets expand it to the remaining levels.
    """
    keys = [*PERIOD, *LOCATION]
    finest_level = merge_partial_aggregates(partials, keys)
    grouping_sets_by_grain = {
        ("anio", *LOCATION): [["anio", *LOCATION], LOCATION],
        (*PERIOD, "alcaldia"): [
            time_cols + place_cols
            for time_cols in (PERIOD, ["anio"], [])
            for place_cols in (["alcaldia"], [])
        ],
    }
    coarser_levels = [
        merge_partial_aggregates(finest_level, list(grain))
        .groupingSets(grouping_sets, *grain)
        .agg(*partial_merge_exprs())
        for grain, grouping_sets in grouping_sets_by_grain.items()
    ]
    return union_by_name([finest_level, *coarser_levels]).select(
        _level_name(TIME_LEVELS, *PERIOD).alias("time_level"),
        _level_name(PLACE_LEVELS, *LOCATION).alias("place_level"),
        *keys,
        *_metric_columns(),
    )


def compute_usage_shares(facts: DataFrame) -> DataFrame:
    """Return one row per period, borough and usage type, with its share of the combined total."""

    def build_usage_metrics(usage_type: str) -> Column:
        return struct(
            lit(usage_type).alias("uso"),
            round_for_report(f"sum(consumo_total_{usage_type})").alias("total_agua"),
            mean(f"consumo_prom_{usage_type}", REPORTED).alias("consumo_promedio"),
            count(f"consumo_total_{usage_type}").alias("registros"),
        ).alias(usage_type)

    combined_total = sum(
        zeroifnull(f"{usage_type}.total_agua") for usage_type in USAGE_TYPES
    )
    return (
        facts.groupBy(*PERIOD, "alcaldia")
        .agg(*map(build_usage_metrics, USAGE_TYPES))
        .select(
            *PERIOD,
            "alcaldia",
            combined_total.alias("all_uses"),
            inline(array(*USAGE_TYPES)),
        )
        .withColumn("share", ratio("total_agua", "all_uses"))
        .drop("all_uses")
    )


def _metric_columns() -> list[Column | str]:
    return [
        round_for_report("total_sum").alias("total_agua"),
        divide_rounded("prom_sum", "prom_count", REPORTED).alias("consumo_promedio"),
        "registros",
    ]


def _level_name(levels: list[str], coarse_col: str, fine_col: str) -> Column:
    """Return a row's hierarchy level. Fact keys are never null, so null marks a rolled-up key."""
    top, middle, bottom = levels
    return (
        when(isnull(coarse_col), top).when(isnull(fine_col), middle).otherwise(bottom)
    )
