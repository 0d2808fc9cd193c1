"""Output writers. Each fails if the path exists and returns the output read back as a DataFrame."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aforo.runtime import run_concurrently


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet. Sort order is preserved when the files are read in name order."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to its own subdirectory."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, matching how JSON readers represent numbers."""
    decimal_cols = [name for name, dtype in rows.dtypes if dtype.startswith("decimal")]
    return rows.withColumns({name: col(name).cast("double") for name in decimal_cols})


def write_json(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write one JSON object per row, casting decimals to double and keeping null fields.

    If ``split_by`` is set, partition the output by that column and also keep it in each object.
    """
    output_df = cast_decimals_to_double(rows)
    partition_cols = {f"by_{split_by}": col(split_by)} if split_by else {}
    output_df.withColumns(partition_cols).write.partitionBy(*partition_cols).json(
        path, ignoreNullFields=False
    )
    return (
        rows.sparkSession.read.schema(output_df.schema).json(path).select(rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header. Nulls are written as empty fields; empty strings are quoted."""
    options = {"header": True, "escape": '"'}
    rows.write.csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options
    )
    # With the default nullValue, the reader would also parse quoted empty strings as null.
    return rows.sparkSession.read.csv(
        path, rows.schema, multiLine=True, nullValue="\0", **options
    )


WRITERS = {"parquet": write_table, "json": write_json, "csv": write_csv}
