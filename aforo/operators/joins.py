"""Joins that choose between broadcast and shuffle based on the measured size of the right side."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from aforo.operators.checkpoints import Measured, measured
from aforo.operators.frames import unique_column_name
from aforo.operators.skew import SALT_BUCKETS, find_skewed_keys, with_salt_buckets
from aforo.runtime import get_broadcast_bytes, get_rows_per_task

_SALT = "_salt"
_TILE = "_tile"


def is_broadcastable(table: Measured) -> bool:
    """Return whether ``table`` is small enough to broadcast."""
    return table.bytes <= get_broadcast_bytes(table.frame.sparkSession)


def lookup_join(
    df: DataFrame, table: DataFrame | Measured, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup ``table`` with few rows per key.

    ``table`` is measured and broadcast if it is within the threshold. Otherwise, a shuffle join
    is used and the skewed keys of ``df`` are salted. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``; join key types must match on both sides.
    """
    table = measured(table)
    if is_broadcastable(table):
        return df.join(broadcast(table.frame), join_keys, how)
    return _salted_join(df, table.frame, join_keys, how)


def _salted_join(
    df: DataFrame, table: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    skewed_keys = find_skewed_keys(df, join_keys)
    buckets_col = unique_column_name(SALT_BUCKETS, df, table)
    salt_col = unique_column_name(_SALT, df, table)
    df = with_salt_buckets(df, join_keys, skewed_keys, buckets_col)
    table = with_salt_buckets(table, join_keys, skewed_keys, buckets_col)
    # Salting by input partition also spreads duplicate rows and is stable across task retries.
    salted_df = df.withColumn(salt_col, spark_partition_id() % col(buckets_col))
    replicated_df = table.withColumn(
        salt_col, explode(sequence(lit(0), col(buckets_col) - 1))
    )
    # Force a sort-merge join: the table measured too large to broadcast, whatever Spark estimates.
    hinted_df = replicated_df.drop(buckets_col).hint("merge")
    return (
        salted_df.drop(buckets_col)
        .join(hinted_df, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def cross_join(
    left: DataFrame | Measured, right: DataFrame | Measured, within: str | None = None
) -> DataFrame:
    """Return the Cartesian product of ``left`` and ``right``, for results that need that grain.

    With ``within``, only rows that match on that column are paired. The product can be far larger
    than its inputs, so tasks are sized by their output: each computes one tile, a block of ``left``
    crossed with a block of ``right``. Neither side has to fit on one executor.
    """
    left, right = measured(left), measured(right)
    rows_per_task = get_rows_per_task(left.frame.sparkSession)
    right_blocks = max(
        1,
        math.ceil(
            right.rows
            / max(math.isqrt(rows_per_task), rows_per_task // max(1, left.rows))
        ),
    )
    left_blocks = max(
        1, math.ceil(left.rows * math.ceil(right.rows / right_blocks) / rows_per_task)
    )

    def assign_block(num_blocks: int) -> Column:
        return (
            (monotonically_increasing_id() + spark_partition_id()) % num_blocks
        ).cast("int")

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, step: int, num_tiles: int
    ) -> DataFrame:
        tiles = sequence(col(_TILE), col(_TILE) + step * (num_tiles - 1), lit(step))
        return df.withColumn(_TILE, first_tile).withColumn(_TILE, explode(tiles))

    left_df = replicate_to_tiles(
        left.frame, assign_block(left_blocks) * right_blocks, 1, right_blocks
    )
    left_df = left_df.repartitionById(left_blocks * right_blocks, _TILE)
    if is_broadcastable(right):
        left_df = left_df.withColumn(_TILE, col(_TILE) % right_blocks)
        right_df = broadcast(right.frame.withColumn(_TILE, assign_block(right_blocks)))
    else:
        right_df = replicate_to_tiles(
            right.frame, assign_block(right_blocks), right_blocks, left_blocks
        )
        right_df = right_df.repartitionById(left_blocks * right_blocks, _TILE).hint(
            "merge"
        )
    if not within:
        return left_df.join(right_df, _TILE).drop(_TILE)
    # Use BETWEEN because Spark would turn an equality into a join key and reshuffle the tiles.
    joined_df = left_df.join(right_df.withColumnRenamed(within, "_other"), _TILE)
    is_match = col(within).between(col("_other"), col("_other"))
    return joined_df.filter(is_match).drop(_TILE, "_other")
