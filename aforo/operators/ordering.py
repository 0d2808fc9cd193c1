"""Ranks and running totals within groups of any size.

A window function sorts each group in a single task, so these operators use a plain window only
when the input's row count is known to be small. Otherwise they range-partition the rows, process
each partition separately and add the group's total from preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from aforo.operators.checkpoints import checkpointed, measured
from aforo.runtime import get_rows_per_task, get_shuffle_partitions

Order = Sequence[Column | str]

_SLICE = "_slice"
_OFFSET = "_offset"


def with_row_number(
    df: DataFrame, group_cols: list[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add the 1-based row number per group as ``output_col``. ``order_by`` must break ties."""
    return with_running_total(df, group_cols, order_by, lit(1), output_col)


def with_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_by: Order,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``weight`` per group as ``output_col``, including the current row."""
    df, row_count, _ = measured(df)
    if row_count <= get_rows_per_task(df.sparkSession):
        return df.withColumn(
            output_col, F.sum(weight).over(_cumulative_window(group_cols, order_by))
        )

    # Range bounds are sampled, so checkpoint to keep the partitioning stable across both reads.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = checkpointed(
        df.repartitionByRange(num_partitions, *group_cols, *order_by)
        .withColumn(_SLICE, spark_partition_id())
        .repartitionById(num_partitions, _SLICE)
        .withColumn(
            output_col,
            F.sum(weight).over(_cumulative_window([_SLICE, *group_cols], order_by)),
        )
    )
    # Wrapping the group keys in a struct makes the join null-safe.
    join_key = struct(_SLICE, *group_cols)
    preceding_total = F.sum("_weight").over(
        _cumulative_window(group_cols, [_SLICE])
    ) - col("_weight")
    offsets = (
        partitioned.groupBy(_SLICE, *group_cols)
        .agg(F.sum(weight).alias("_weight"))
        .select(join_key.alias("_part"), preceding_total.alias(_OFFSET))
        .filter(col(_OFFSET) != 0)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast holds at
    # most one offset per partition.
    with_offsets = partitioned.withColumn("_part", join_key).join(
        broadcast(offsets), "_part", "left"
    )
    return with_offsets.select(
        *df.columns, (col(output_col) + zeroifnull(_OFFSET)).alias(output_col)
    )


def top_k(
    df: DataFrame, group_cols: list[str], order_by: Order, k: int, output_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``output_col``.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle, so each input partition
    shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn(output_col, row_number)
        .filter(col(output_col) <= k)
        .withColumn(output_col, col(output_col).cast("long"))
    )


def _cumulative_window(group_cols: list[str], order_by: Order):
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
