"""Sessionization of time intervals, for heat waves, rain events and consecutive days with data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when


def sessionize(
    intervals: DataFrame, start_col: str, end_col: str, pause: Column
) -> DataFrame:
    """Add a session ID, ``run``, shared by consecutive intervals less than ``pause`` apart.

    ``intervals`` must not overlap and must be pre-aggregated to calendar buckets, such as days or
    quarter days. This limits the unpartitioned window to a few thousand rows per decade,
    regardless of the number of underlying readings.
    """
    window = Window.orderBy(start_col)
    is_same_session = col(start_col) < lag(end_col).over(window) + pause
    return (
        intervals.withColumn("_opens_run", when(is_same_session, 0).otherwise(1))
        .withColumn("run", F.sum("_opens_run").over(window))
        .drop("_opens_run")
    )
