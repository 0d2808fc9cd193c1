"""Assign connected component labels and ids to rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from aforo.operators.checkpoints import Measured
from aforo.operators.joins import lookup_join


def with_component_label(df: DataFrame, labels: Measured) -> DataFrame:
    """Add ``group``: the component label of ``node``, or the node itself if it has no edges."""
    labelled = lookup_join(df, labels, ["node"], "left")
    return labelled.withColumn("group", coalesce("label", "node")).drop("label")


def with_component_id(df: DataFrame, labels: Measured, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum ``id_column`` value in the row's connected component."""
    labelled = with_component_label(df, labels)
    component_ids = labelled.groupBy("group").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup_join(labelled, component_ids, ["group"]).drop("group")
