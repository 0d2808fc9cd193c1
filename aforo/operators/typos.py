"""Fuzzy matching at edit distance 1, using symmetric deletion to avoid pairwise comparison.

Each string is expanded to itself and all its single-character deletion variants. Two strings
differ by an insertion when one is a deletion variant of the other, and by a substitution when
deleting the same position from both gives the same variant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr


def build_one_edit_edges(nodes: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Build edges ``a``, ``b`` with the same connected components as the edit-distance-1 graph.

    ``block_col`` is the blocking key: ``text_col`` must be unique within a block, and only strings
    in the same block are linked. Strings sharing a deletion variant are linked in a star, so the
    edge count is linear rather than quadratic. The number of strings per variant, and hence the
    window size, is bounded by the alphabet size times the string length.
    """
    deletion_variant = f"IF(position = 0, {text_col}, overlay({text_col} PLACING '' FROM position FOR 1))"
    # Hash each variant to 128 bits to avoid shuffling a full copy of the string per character.
    variants = (
        nodes.selectExpr("*", f"explode(sequence(0, length({text_col}))) AS position")
        .selectExpr("node", "position", block_col, f"{deletion_variant} AS remainder")
        .selectExpr(
            "node",
            "position",
            f"xxhash64(0, {block_col}, remainder) AS high",
            f"xxhash64(1, {block_col}, remainder) AS low",
        )
    )
    variant_window = Window.partitionBy("high", "low").orderBy("position")
    full_text_node = expr("min(IF(position = 0, node, NULL))").over(variant_window)
    same_position_node = F.min("node").over(variant_window.rangeBetween(0, 0))
    return variants.select(
        col("node").alias("a"), coalesce(full_text_node, same_position_node).alias("b")
    )
