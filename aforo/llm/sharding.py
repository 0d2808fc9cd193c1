"""Partition documents into equal-sized shards in a reproducible pseudorandom order."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from aforo.llm.histogram_sort import find_splitters, sort_key
from aforo.operators.frames import unique_column_name


def document_size() -> Column:
    """Return the text length in UTF-8 bytes, plus one for the end-of-document marker."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def with_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    tolerance: float = 0.001,
    part_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the consecutive row index within that shard.

    A histogram sort orders rows by a hash of the text and ``seed``, then by ``doc_id`` with nulls
    first. Each shard boundary deviates from its target by at most ``tolerance`` times the shard
    size in bytes, or by half the longest document. Duplicate texts are adjacent and share a shard
    unless that would exceed this bound; rows with the same text and id are never split. Null text
    is sized as an empty string. Small inputs may leave some shards empty.

    Each shard is split into partitions of about ``part_bytes``, so no task processes an entire
    large shard. Each partition's slot offset reuses the row counts from the histograms.
    """
    key_col = unique_column_name("_key", documents)
    partition_col = unique_column_name("_part", documents)
    keyed = documents.withColumn(
        key_col, sort_key(xxhash64(lit(seed), "text"), col("doc_id"))
    )
    splitters = find_splitters(
        keyed, key_col, document_size(), num_shards, part_bytes, tolerance
    )
    row_offsets = splitters.rows_before.reshape(num_shards, -1)
    slot_offsets = pa.array((row_offsets - row_offsets[:, :1]).ravel())

    @arrow_udf("long")
    def get_slot_offset(partition_ids: pa.Array) -> pa.Array:
        return slot_offsets.take(partition_ids)

    position = row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    shard = floor(col(partition_col) / row_offsets.shape[1]).cast("int")
    partitioned = splitters.exchange(keyed, key_col, partition_col)
    return partitioned.withColumns(
        {"shard": shard, "slot": get_slot_offset(partition_col) + position}
    ).drop(key_col, partition_col)


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `with_shards` to a new directory, partitioned by shard, and read it back.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
