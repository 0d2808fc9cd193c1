"""Run vectorised code over texts inside Spark tasks, in batches of a few megabytes."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aforo.llm.arrays import lengths_to_offsets, is_run_start
from aforo.llm.storage import written
from aforo.operators.frames import unique_column_name, with_computed
from aforo.runtime import get_checkpoint_dir
from aforo.sources.files import Files

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 * 2**20

# Represents a null id where only numbers can be stored.
NULL_ID_SENTINEL = -(2**63)

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), text())


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return row slices whose total size exceeds ``target_size`` by at most their last row."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // target_size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Batches:
    """Split ``batches`` into batches with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(_value_lengths(batch["text"]), target_bytes)
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the workers and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _iter_and_release_memory(func(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package and apply ``func`` with ``applyInArrow``. Each group must fit in memory."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def with_fields(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], pa.StructArray],
    fields: str,
) -> DataFrame:
    """Add the columns in ``fields``, computed from ``source``, the only column sent to Python."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            values[row_slice]
            for values in batches
            for row_slice in slice_by_size(_value_lengths(values), BATCH_BYTES)
        )
        return _iter_and_release_memory(
            func(chunk).cast(arrow_type) for chunk in chunks
        )

    result_col = unique_column_name("_result", df)
    result_df = with_computed(df, result_col, compute_fields(source))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even if only the driver has it installed."""
    spark_context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package was imported from an archive, that archive was already submitted to Spark.
    if spark_context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    checkpoint_dir = get_checkpoint_dir(spark)
    path = Files(spark, checkpoint_dir).qualified(
        f"{checkpoint_dir}/aforo-{uuid.uuid4().hex}.zip"
    )
    with written(path) as stream:
        stream.write(buffer.getvalue())
    spark_context.addPyFile(path)
    _contexts_with_package.add(spark_context)


def _iter_and_release_memory[T](results: Iterable[T]) -> Iterator[T]:
    """Yield ``results``, then release unused Arrow memory that a reused worker would hold on to."""
    yield from results
    pa.default_memory_pool().release_unused()


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()
