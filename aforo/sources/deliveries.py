"""Ingestion of the CSV and GeoJSON source files in a data directory.

Files are read from the ``consumo_csv``, ``clima_csv`` and ``mapa_geojson`` subdirectories. If a
subdirectory is missing, the reader falls back to the Parquet archive of the same name, which has
one row per line or document.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aforo.runtime import run_concurrently, get_checkpoint_dir
from aforo.schema import CONSUMPTION_FEED, WEATHER_FEED
from aforo.sources import csv, geojson
from aforo.sources.files import Files, OwnFolder
from aforo.sources.tables import read_table


class Feed(NamedTuple):
    name: str
    schema: StructType


CONSUMPTION = Feed("consumo", CONSUMPTION_FEED)
WEATHER = Feed("clima", WEATHER_FEED)
FEEDS = [CONSUMPTION, WEATHER]


def read_feed_lines(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    work_dir: str,
    null_token: str = csv.NULL_TOKEN,
) -> DataFrame:
    """Read a feed's CSV lines. An archive's ``null_token`` column overrides the argument."""
    name = f"{feed.name}_csv"
    fs = Files(spark, data_dir)
    if fs.exists(f"{data_dir}/{name}"):
        input_dir = f"{data_dir}/{name}"
        work_dir = f"{work_dir}/{name}"
        return csv.read_lines(spark, input_dir, feed.schema, work_dir, null_token)
    if not fs.exists(f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} holds neither {name}/ nor {name}.parquet")
    lines_df = read_table(spark, data_dir, name)
    if "null_token" in lines_df.columns:
        return lines_df
    return lines_df.withColumn("null_token", lit(null_token))


def stage_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    staging_path: str,
    rejected_path: str,
    null_token: str = csv.NULL_TOKEN,
) -> csv.StagingResult:
    """Write the typed rows of a feed's valid files and a summary of its rejected files."""
    with OwnFolder(spark, get_checkpoint_dir(spark), "lines") as work_dir:
        lines_df = read_feed_lines(spark, data_dir, feed, work_dir, null_token)
        return csv.stage(lines_df, feed.schema, staging_path, rejected_path)


@contextmanager
def staged_deliveries(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    weather_null_token: str = csv.NULL_TOKEN,
) -> Iterator[list[DataFrame]]:
    """Stage all `FEEDS` under ``folder`` and yield one typed DataFrame per feed.

    Staged data is deleted on exit. Rejected file names are retained in a ``rejected`` directory.
    """
    rejected_dir = OwnFolder(spark, folder, "rejected").path
    with OwnFolder(spark, folder, "staging") as staging_dir:

        def stage_rows(feed: Feed, null_token: str) -> DataFrame:
            paths = f"{staging_dir}/{feed.name}", f"{rejected_dir}/{feed.name}"
            return stage_feed(spark, data_dir, feed, *paths, null_token).rows

        yield run_concurrently(
            spark,
            lambda: stage_rows(CONSUMPTION, csv.NULL_TOKEN),
            lambda: stage_rows(WEATHER, weather_null_token),
        )


def read_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of all GeoJSON map files."""
    input_dir = f"{data_dir}/mapa_geojson"
    if Files(spark, data_dir).exists(input_dir):
        return geojson.parse_features(geojson.read_documents(spark, input_dir))
    return geojson.parse_features(read_table(spark, data_dir, "mapa_geojson"))
