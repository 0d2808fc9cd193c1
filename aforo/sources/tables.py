"""Readers for a data directory's inputs, each stored as ``<name>.parquet`` with a fixed schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aforo import schema
from aforo.schema import INT, LONG, TEXT, struct
from aforo.sources.store import Store

# Maps each star schema table to its export from the legacy warehouse, which had no constraints.
LEGACY_TABLE_NAMES = {
    "dim_tiempo": "old_dim_tiempo",
    "dim_ubicacion": "old_dim_ubicacion",
    "dim_indice_des": "old_dim_indice_des",
    "fact_consumo_agua": "old_fact_consumo",
    "fact_clima": "old_fact_clima",
}

INPUT_SCHEMAS = {
    "staging_consumo": schema.CONSUMPTION_FEED,
    "staging_clima": schema.WEATHER_FEED,
    "consumo_csv": struct(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "clima_csv": struct(file_name=TEXT, line_no=LONG, line_text=TEXT, null_token=TEXT),
    "mapa_geojson": struct(file_name=TEXT, body=TEXT),
    "alcaldias_mapa": struct(alcaldia=TEXT),
    "dashboard_requests": struct(
        request_id=LONG, bimestre=INT, top_n=INT, alcaldia=TEXT
    ),
    **{
        legacy_name: schema.STAR[table]
        for table, legacy_name in LEGACY_TABLE_NAMES.items()
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_consumo")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_clima")


def read_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Mapping[str, DataFrame]:
    """Read at least ``tables`` (all five by default) from the warehouse in ``data_dir``.

    Uses the latest release, falling back to the legacy files if nothing has been published.
    """
    return Store(spark, data_dir).latest() or {
        table: read_table(spark, data_dir, LEGACY_TABLE_NAMES[table])
        for table in tables or schema.STAR
    }


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether `read_warehouse` can find ``table`` in ``data_dir``."""
    store = Store(spark, data_dir)
    if release := store.latest():
        return table in release
    return store.files.exists(f"{data_dir}/{LEGACY_TABLE_NAMES[table]}.parquet")


def resolve_table_names(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map each `read_warehouse` table to its physical name in ``data_dir``, for use in findings."""
    if Store(spark, data_dir).latest():
        return {table: table for table in schema.STAR}
    return LEGACY_TABLE_NAMES
