"""Exact order statistics that never shuffle a large group into a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright, struct, when

from aforo.operators.checkpoints import checkpointed
from aforo.operators.joins import lookup_join
from aforo.operators.ordering import with_running_total
from aforo.operators.skew import split_by_skew

_GROUP = "_group"


def build_cumulative_counts(
    counts: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Compute each value's rank range within its group from value counts.

    Each row of ``counts`` holds a value and its frequency in ``copies``. Those occurrences span
    ranks ``first_position`` to ``last_position`` among ``group_size`` sorted values.
    """
    ranked_df = checkpointed(
        with_running_total(
            counts, group_cols, [value_col], col("copies"), "last_position"
        ).withColumns(
            {
                "first_position": col("last_position") - col("copies") + 1,
                _GROUP: struct(*group_cols),
            }
        )
    )
    group_sizes = ranked_df.groupBy(_GROUP).agg(
        F.max("last_position").alias("group_size")
    )
    return lookup_join(ranked_df, group_sizes, [_GROUP]).drop(_GROUP)


def twice_median(value_col: str) -> Column:
    """Sum a group's two middle values, as an aggregate over `build_cumulative_counts` output.

    Halving is left to the caller, since it can add a digit beyond the decimal type's scale.
    """
    lower, upper = _middle_values(
        value_col, col("first_position"), col("last_position")
    )
    return F.max(lower) + F.max(upper)


def with_group_median(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Add the ``group_size`` and ``twice_median`` of each row's group. Inputs must be non-null.

    Non-skewed groups take one shuffle and a sort. Skewed groups are aggregated to value counts
    and ranked in slices, and their medians are attached with a lookup join.
    """
    non_skewed_df, skewed_df = split_by_skew(df, group_cols)
    result = _with_median_by_sorting(non_skewed_df, group_cols, value_col)
    return (
        result
        if skewed_df is None
        else result.unionByName(
            _with_median_by_counting(skewed_df, group_cols, value_col)
        )
    )


def _middle_values(
    value_col: str, first_rank: Column, last_rank: Column
) -> list[Column]:
    """Return the lower and upper middle values, each null unless its rank is in the given range."""
    middle_ranks = [shiftright(col("group_size") + offset, 1) for offset in (1, 2)]
    return [
        when(rank.between(first_rank, last_rank), col(value_col))
        for rank in middle_ranks
    ]


def _with_median_by_sorting(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower, upper = _middle_values(value_col, col("_position"), col("_position"))
    return (
        df.withColumns(
            {
                "_position": row_number().over(ordered_window),
                "group_size": count("*").over(group_window),
            }
        )
        .withColumn(
            "twice_median",
            F.max(lower).over(group_window) + F.max(upper).over(group_window),
        )
        .drop("_position")
    )


def _with_median_by_counting(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    medians = (
        build_cumulative_counts(counts, group_cols, value_col)
        .groupBy(*group_cols, "group_size")
        .agg(twice_median(value_col).alias("twice_median"))
    )
    return lookup_join(df, medians, group_cols)
