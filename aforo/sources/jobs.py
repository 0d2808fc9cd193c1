"""Jobs that ingest source files from a data directory. Output goes to ``out`` or a new path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aforo.operators.frames import union_by_name
from aforo.runtime import resolve_output_dir
from aforo.sources import csv
from aforo.sources.deliveries import (
    CONSUMPTION,
    FEEDS,
    WEATHER,
    Feed,
    read_map_features,
    read_feed_lines,
    stage_feed,
)
from aforo.sources.files import OwnFolder
from aforo.sources.sinks import write_table


def csv_load_consumption(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the consumption files, rejecting any file with a malformed line.

    Downstream jobs can use ``out`` as their data directory. Rejected files are listed in
    ``rejected_consumo.parquet``.
    """
    return _stage(
        spark, data_dir, CONSUMPTION, resolve_output_dir(spark, out), csv.NULL_TOKEN
    )


def csv_load_weather(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    null_token: str = csv.NULL_TOKEN,
) -> DataFrame:
    """Stage the weather files, rejecting any file with a malformed line.

    Stations encode null as either ``NA`` or an empty field; set ``null_token`` to match.
    """
    return _stage(spark, data_dir, WEATHER, resolve_output_dir(spark, out), null_token)


def csv_reject_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine every malformed line with its reason, so providers can fix all errors at once."""
    out = resolve_output_dir(spark, out)
    with OwnFolder(spark, out, "work") as work_dir:
        malformed_df = union_by_name(
            csv.find_malformed_lines(
                read_feed_lines(spark, data_dir, feed, work_dir), feed.schema
            ).select(lit(feed.name).alias("feed"), "*")
            for feed in FEEDS
        )
        return write_table(malformed_df, f"{out}/quarantine")


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the GeoJSON map files into one typed row per borough geometry."""
    return read_map_features(spark, data_dir)


def _stage(
    spark: SparkSession, data_dir: str, feed: Feed, out: str, null_token: str
) -> DataFrame:
    paths = f"{out}/staging_{feed.name}.parquet", f"{out}/rejected_{feed.name}.parquet"
    return stage_feed(spark, data_dir, feed, *paths, null_token).rows
