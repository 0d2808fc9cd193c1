"""Checkpoint DataFrames to shared storage so they are computed once and survive executor loss.

Data-dependent decisions, such as whether to broadcast, use metrics observed while the
checkpoint is written, so they need no extra pass over the data.
"""

from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from aforo.runtime import run_concurrently, get_checkpoint_dir

_FIELD_BYTES = 16


class Measured(NamedTuple):
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def renamed(self, column_mapping: dict[str, str]) -> "Measured":
        return self._replace(frame=self.frame.withColumnsRenamed(column_mapping))

    def select(self, *columns: str) -> "Measured":
        """Select ``columns``, keeping the original size as an upper bound."""
        return self._replace(frame=self.frame.select(*columns))


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_concurrently(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *[partial(checkpointed, frame) for frame in frames]
    )


def checkpoint_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``frame`` and return it with the value of each aggregate over all rows."""
    observation = Observation()
    names = [f"value_{i}" for i in range(len(aggregates))]
    metric_exprs = [aggregate.alias(name) for aggregate, name in zip(aggregates, names)]
    checkpointed_df = checkpointed(frame.observe(observation, *metric_exprs))
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in names]


def measured(table: DataFrame | Measured) -> Measured:
    """Checkpoint ``table`` and estimate its size as 16 bytes per field plus string/binary data."""
    if isinstance(table, Measured):
        return table
    checkpointed_df, size_metrics = checkpoint_with_metrics(
        table, *size_aggregates(table)
    )
    return Measured(checkpointed_df, *size_metrics)


def sized(stored: DataFrame) -> Measured:
    """Measure a DataFrame that is read directly from files and so needs no checkpoint."""
    return Measured(stored, *stored.agg(*size_aggregates(stored)).first())


def size_aggregates(table: DataFrame) -> list[Column]:
    """Return aggregates for the row count (``rows``) and estimated size (``bytes``)."""
    row_bytes = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS bytes"),
    ]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        merge_sql = f"(total, element) -> total + {_byte_size_sql('element', data_type.elementType)}"
        return f"{_FIELD_BYTES} + coalesce(aggregate({expr}, 0L, {merge_sql}), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_FIELD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, AtomicType):
        return str(_FIELD_BYTES)
    raise TypeError(f"cannot measure {expr} of type {data_type.simpleString()}")
