"""Detection of skewed keys, which have too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, xxhash64

from aforo.operators.checkpoints import Measured, measured
from aforo.operators.frames import unique_column_name
from aforo.runtime import get_rows_per_task, get_shuffle_partitions

SALT_BUCKETS = "_parts"

# Caps the broadcast size, at 12 bytes per key. A key beyond the cap has at most 1/MAX_SKEWED_KEYS
# of the rows, which is a normal load for one task, and is left unsalted.
MAX_SKEWED_KEYS = 100_000

# Rows sampled per task's worth of input; enough to estimate a key's size within about 15%.
SAMPLE_ROWS_PER_TASK = 200

# Salt buckets are hash-partitioned. More per partition would not distribute a key more evenly.
_SALT_BUCKETS_PER_PARTITION = 16

_KEY_HASH = "_key_hash"


def find_skewed_keys(df: DataFrame, keys: list[str]) -> Measured:
    """Return the hash and salt bucket count of each key that exceeds the per-task row limit.

    Row counts are estimated from a sample to avoid shuffling every key. The estimate only
    affects how rows are distributed across tasks, never the results.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    samples_per_bucket = min(SAMPLE_ROWS_PER_TASK, rows_per_task)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return measured(
        df.select(*keys)
        .sample(samples_per_bucket / rows_per_task, seed=0)
        .groupBy(xxhash64(*keys).alias(_KEY_HASH))
        .agg(
            expr(
                f"int(least(ceil(count(*) / {samples_per_bucket}), {max_buckets}))"
            ).alias(SALT_BUCKETS)
        )
        .filter(f"{SALT_BUCKETS} > 1")
        .orderBy(desc(SALT_BUCKETS), _KEY_HASH)
        .limit(MAX_SKEWED_KEYS)
    )


def with_salt_buckets(
    df: DataFrame,
    keys: list[str],
    skewed_keys: Measured,
    output_col: str = SALT_BUCKETS,
) -> DataFrame:
    """Add each key's salt bucket count as ``output_col``, or 1 if it is not in ``skewed_keys``."""
    hash_col = unique_column_name(_KEY_HASH, df)
    bucket_counts = broadcast(skewed_keys.frame.toDF(hash_col, output_col))
    joined = df.join(bucket_counts, xxhash64(*keys) == col(hash_col), "left")
    return joined.drop(hash_col).withColumn(output_col, coalesce(output_col, lit(1)))


def split_by_skew(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows. The latter is None if no key is skewed."""
    skewed_keys = find_skewed_keys(df, keys)
    if not skewed_keys.rows:
        return df, None
    with_buckets = with_salt_buckets(df, keys, skewed_keys)
    return with_buckets.filter(f"{SALT_BUCKETS} = 1").drop(
        SALT_BUCKETS
    ), with_buckets.filter(f"{SALT_BUCKETS} > 1").drop(SALT_BUCKETS)
