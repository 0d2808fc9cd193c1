"""Ranked listings for the analysis reports, each with row numbers in ``row_no``."""

from pyspark.sql import DataFrame

from aforo.operators.ordering import Order, with_row_number, top_k
from aforo.plans.consumption import (
    order_by_total_desc,
    compute_period_totals,
    compute_totals,
)
from aforo.schema import PERIOD


def top_boroughs(partials: DataFrame, length: int = 10) -> DataFrame:
    """Return the top boroughs by all-time consumption."""
    return _rank_and_limit(
        compute_totals(partials, ["alcaldia"]), order_by_total_desc("alcaldia"), length
    )


def list_tier_totals(partials: DataFrame) -> DataFrame:
    """Rank all tiers by all-time consumption."""
    return _rank_and_limit(
        compute_totals(partials, ["indice_des"]), order_by_total_desc("indice_des")
    )


def list_top_borough_periods(partials: DataFrame, length: int = 10) -> DataFrame:
    """Return the top borough-period pairs by consumption. A borough can appear more than once."""
    return _rank_and_limit(
        compute_period_totals(partials, "alcaldia"),
        order_by_total_desc(*PERIOD, "alcaldia"),
        length,
    )


def list_totals_by_period(
    partials: DataFrame, *keys: str, length: int | None = None
) -> DataFrame:
    """List totals ordered by period, then largest first. ``length`` is the overall row limit."""
    return _rank_and_limit(
        compute_period_totals(partials, *keys),
        [*PERIOD, *order_by_total_desc(*keys)],
        length,
    )


def _rank_and_limit(
    df: DataFrame, order_by: Order, length: int | None = None
) -> DataFrame:
    if length is None:
        return with_row_number(df, [], order_by, "row_no").orderBy("row_no")
    return top_k(df, [], order_by, length, "row_no").orderBy("row_no")
