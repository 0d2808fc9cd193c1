"""Normalisation and clustering of borough and neighbourhood name spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length

from aforo.functions.names import fold_accents, match_key
from aforo.operators.checkpoints import checkpointed
from aforo.operators.components import with_node_id, with_component_summary
from aforo.operators.frames import filter_not_null
from aforo.operators.joins import lookup_join
from aforo.operators.typos import build_one_edit_edges
from aforo.schema import LOCATION

# In shorter keys, a one-character difference is more likely a different place than a typo.
MIN_TYPO_LENGTH = 6


def build_crosswalk(feed: DataFrame) -> DataFrame:
    """Map each spelling in either name column to its two match keys and its record count."""
    return (
        feed.groupBy(*LOCATION)
        .count()
        .unpivot("count", LOCATION, "column_name", "name")
        .groupBy("column_name", "name")
        .agg(
            fold_accents("name").alias("folded"),
            match_key("name").alias("normalized"),
            F.sum("count").alias("registros"),
        )
    )


def cluster_spellings(feed: DataFrame) -> DataFrame:
    """Map each neighbourhood spelling to the most frequent spelling in its cluster.

    Within a borough, spellings are linked transitively when their match keys are equal or at edit
    distance 1.
    """
    key_cols = ["alcaldia", "key"]
    spellings = checkpointed(
        filter_not_null(feed, LOCATION)
        .groupBy(*LOCATION)
        .agg(count("*").alias("registros"), match_key("colonia").alias("key"))
    )
    nodes = with_node_id(
        spellings.groupBy(*key_cols).agg(
            expr("min(struct(-registros, colonia)) AS most_used"),
            expr("count(*) AS forms"),
        )
    )
    edges = build_one_edit_edges(
        nodes.filter(length("key") >= MIN_TYPO_LENGTH), *key_cols
    )
    clustered = with_component_summary(
        nodes,
        edges,
        expr("min(most_used).colonia AS canonical"),
        expr("sum(forms) AS spellings"),
    )
    return lookup_join(spellings, clustered.drop("most_used", "forms"), key_cols).drop(
        "key"
    )
