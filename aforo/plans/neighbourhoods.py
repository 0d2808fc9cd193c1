"""Neighbourhood-level analyses, using borough and neighbourhood name as a composite key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from aforo.functions.calendar import PERIODS_PER_YEAR, period_index
from aforo.functions.decimals import ratio, round_for_report
from aforo.operators.checkpoints import checkpointed
from aforo.operators.frames import filter_not_null
from aforo.operators.ordering import top_k
from aforo.schema import LOCATION, PERIOD


def compute_period_means(facts: DataFrame, output_col: str) -> DataFrame:
    """Compute mean per-account consumption as a double for each neighbourhood and period with data.

    The sum is exact and the division keeps 18 decimal places, so equal means give equal doubles.
    """
    mean = F.sum("consumo_prom").cast("decimal(38, 18)") / count("consumo_prom")
    non_null_facts = filter_not_null(facts, ["consumo_prom"])
    return non_null_facts.groupBy(*LOCATION, *PERIOD).agg(
        mean.cast("double").alias(output_col)
    )


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Compute each period's total, year-over-year change and year-to-date total.

    Both windows run over one row per neighbourhood and period, and share a single shuffle.
    """
    prior_year_window = (
        Window.partitionBy(*LOCATION)
        .orderBy(period_index())
        .rangeBetween(-PERIODS_PER_YEAR, -PERIODS_PER_YEAR)
    )
    ytd_window = Window.partitionBy(*LOCATION, "anio").orderBy("bimestre")
    change_ratio = ratio("total_agua - previous_total", "greatest(previous_total, 0)")
    return (
        _sum_consumption_by_period(facts)
        .withColumn("previous_total", F.max("total_agua").over(prior_year_window))
        .withColumn("change_ratio", change_ratio)
        .withColumn("year_to_date", F.sum("total_agua").over(ytd_window))
    )


def rank_within_borough(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top neighbourhoods by consumption per borough and period, with their share."""
    group_cols = [*PERIOD, "alcaldia"]
    neighbourhood_totals = checkpointed(
        filter_not_null(_sum_consumption_by_period(facts), ["total_agua"])
    )
    borough_totals = neighbourhood_totals.groupBy(*group_cols).agg(
        F.sum("total_agua").alias("borough_total")
    )
    return (
        top_k(
            neighbourhood_totals,
            group_cols,
            [desc("total_agua"), "colonia"],
            top_n,
            "ranking",
        )
        .join(borough_totals, group_cols)
        .select(
            *group_cols,
            col("ranking").cast("int"),
            "colonia",
            "total_agua",
            ratio("total_agua", "borough_total").alias("share"),
        )
    )


def heavy(facts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find heavy hitters: neighbourhoods with at least ``min_percent`` of their borough's facts.

    Counts are combined map-side, so exact counts cost no more than a sketch. Only the top
    ``100 / min_percent`` per borough can qualify, so only those are joined to the borough totals.
    """
    counts = checkpointed(
        facts.groupBy(*LOCATION).agg(count("*").alias("estimated_rows"))
    )
    borough_counts = counts.groupBy("alcaldia").agg(
        F.sum("estimated_rows").alias("borough_rows")
    )
    return (
        top_k(
            counts,
            ["alcaldia"],
            [desc("estimated_rows"), "colonia"],
            100 // min_percent,
            "rank",
        )
        .join(borough_counts, "alcaldia")
        .filter(col("estimated_rows") * 100 >= col("borough_rows") * min_percent)
        .drop("rank")
    )


def _sum_consumption_by_period(facts: DataFrame) -> DataFrame:
    total_consumption = round_for_report("sum(consumo_total)")
    return facts.groupBy(*LOCATION, *PERIOD).agg(total_consumption.alias("total_agua"))
