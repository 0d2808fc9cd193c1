"""Materialize the intermediate results of a long job and clean up shuffle files after each step."""

import uuid

from pyspark.sql import DataFrame

# Without this setting, shuffle files remain until garbage collection runs on the driver.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These tables mostly hold hashes, which gain little from dictionary encoding or higher compression.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def materialize_to_parquet(
    df: DataFrame, base_dir: str, by: str | None = None
) -> DataFrame:
    """Write ``df`` to new Parquet files under ``base_dir`` and read it back.

    Spark removes the shuffle files after the write. The output is partitioned by the column
    ``by``, if given.
    """
    spark = df.sparkSession
    path = f"{base_dir}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=by)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
