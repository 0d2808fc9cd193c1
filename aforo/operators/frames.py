"""Helpers for filtering, combining and creating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def filter_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, in its own generated method.

    Spark inlines a plain projection into every downstream filter; a generator prevents that.
    """
    return rows.withColumn(name, explode(array(value)))


def unique_column_name(name: str, *frames: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column in ``frames``."""
    existing_names = {column.lower() for frame in frames for column in frame.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of literals, such as groups a report must show even when empty.

    The rows are inlined in the plan; ``createDataFrame`` would start Python workers to read them.
    """
    values = ", ".join(f"({', '.join(map(_to_sql_literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values}").toDF(*columns)


def _to_sql_literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(int(value))
