"""Helpers for building small test datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aforo.definitions import build_definition_query
from aforo.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from aforo.sources.tables import INPUT_SCHEMAS

# Thresholds low enough that even small inputs exceed the broadcast and per-task limits.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES: "-1",
    ROWS_PER_TASK: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def record(day="2019-02-28", total=10, prom=1, **fields) -> dict:
    """Build a complete consumption record, with ``fields`` overriding the defaults."""
    dimensions = {"alcaldia": "Norte", "colonia": "Centro", "indice_des": "ALTO"}
    measures = {
        "consumo_total": total,
        "consumo_prom": prom,
        "latitud": 19,
        "longitud": -99,
    }
    return {"fecha_referencia": day, **dimensions, **measures, **fields}


def make_weather_reading(
    timestamp="2019-01-01T12:00", temperature=20, rain=0, humidity=50
) -> dict:
    return {
        "fecha_hora": timestamp,
        "temperatura": temperature,
        "humedad_relativa": humidity,
        "lluvia": rain,
    }


def make_square_ring(west, south, size=1) -> list[list[float]]:
    east, north = west + size, south + size
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_geojson_row(file_name: str, *polygons: tuple) -> dict:
    """Build a ``mapa_geojson`` row with one Polygon feature per ``(name, *rings)`` tuple."""
    features = [
        {
            "properties": {"NOMGEO": name},
            "geometry": {"type": "Polygon", "coordinates": rings},
        }
        for name, *rings in polygons
    ]
    return {"file_name": file_name, "body": json.dumps({"features": features})}


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow input table, casting strings to temporal or decimal types and numbers to decimals."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_rows = [
        {key: _cast_value(row[key], schema.field(key).type) for key in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_data_dir(path: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the input tables to ``path`` as Parquet. Omitted tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS.keys() | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def frame(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_rows(df.select(*columns or ["*"]).collect())


def query_duckdb(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    columns, expected = query_duckdb(data_dir, build_definition_query(query_name))
    assert [column for column in df.columns if column in columns] == columns
    assert_same_rows(values(df, *columns), expected)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing a small tolerance for floats."""
    assert len(actual) == len(expected)
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _cast_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        rounded = [
            round(value, 6) if isinstance(value, float) else value for value in row
        ]
        return [(value is not None, value) for value in rounded]

    return sorted(map(tuple, rows), key=sort_key)
