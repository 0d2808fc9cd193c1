"""Convert suffix tree nodes between in-memory arrays and the rows that Spark shuffles.

Most nodes have only one or two next tokens, so each task batches its nodes by ``section``: a hash
partition of the contexts that is small enough for a single task to process.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, expr

from aforo.llm.arrays import (
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
)
from aforo.operators.skew import MAX_SKEWED_KEYS
from aforo.runtime import get_rows_per_task, get_shuffle_partitions

# More sections balance the load better, but each costs a row per task and its own function call.
_SECTIONS_PER_TASK = 4


class Nodes(NamedTuple):
    """Next ``tokens`` and their ``counts``. ``owners`` maps each to its node's row in ``heads``."""

    heads: dict[str, np.ndarray]
    owners: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @staticmethod
    def schema(**head_types: str) -> str:
        """Return the output schema of `by_section`, given the column types of ``heads``."""
        column_types = head_types | {"sizes": "int", "tokens": "long", "counts": "long"}
        return ", ".join(
            [
                "section long",
                *(f"{name} array<{column_types[name]}>" for name in column_types),
            ]
        )

    @classmethod
    def of(cls, table: pa.Table) -> "Nodes":
        """Rebuild nodes from rows produced by `by_section`."""
        names = table.column_names[1:]
        heads = {
            name: table[name].combine_chunks().flatten().to_numpy() for name in names
        }
        sizes, tokens, counts = (
            heads.pop(name) for name in ("sizes", "tokens", "counts")
        )
        return cls(
            heads, offsets_to_row_indices(lengths_to_offsets(sizes)), tokens, counts
        )

    def by_section(self, section_ids: np.ndarray) -> pa.RecordBatch:
        """Group the nodes into one row per section, given the section id of each next token."""
        downcast_ids = section_ids.astype(
            np.min_scalar_type(section_ids.max(initial=0))
        )
        order = np.argsort(downcast_ids, kind="stable")
        node_indices, is_section_start = self.owners[order], is_run_start(
            downcast_ids[order]
        )
        node_starts = np.flatnonzero(is_section_start | is_run_start(node_indices))
        section_offsets = np.append(
            np.flatnonzero(is_section_start[node_starts]), len(node_starts)
        )
        node_offsets, node_indices = (
            np.append(node_starts, len(order)),
            node_indices[node_starts],
        )
        return pa.record_batch(
            {
                "section": section_ids[order[node_offsets[section_offsets[:-1]]]],
                **{
                    name: to_list_array(values[node_indices], section_offsets)
                    for name, values in self.heads.items()
                },
                "sizes": to_list_array(
                    np.diff(node_offsets).astype(np.int32), section_offsets
                ),
                "tokens": to_list_array(
                    self.tokens[order], node_offsets[section_offsets]
                ),
                "counts": to_list_array(
                    self.counts[order], node_offsets[section_offsets]
                ),
            }
        )


class Sections(NamedTuple):
    """Partitions next-token counts into ``number`` sections by context hash.

    ``heavy`` lists, sorted, the skewed contexts that are too frequent for one task. ``widths`` has
    the number of salts (lanes) for each. Salts start at 1, and each maps to a different section.
    """

    number: int
    heavy: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, contexts: DataFrame) -> "Sections":
        """Plan the sections from a table of each ``context`` and its ``total`` occurrence count."""
        spark = contexts.sparkSession
        num_salts = ceil(col("total") / get_rows_per_task(spark))
        skewed_df = (
            contexts.filter(num_salts > 1).orderBy(desc("total")).limit(MAX_SKEWED_KEYS)
        )
        salt_table = skewed_df.select("context", num_salts).toArrow().sort_by("context")
        (total_count,) = contexts.agg(expr("coalesce(sum(total), 0)")).first()
        min_sections = _SECTIONS_PER_TASK * get_shuffle_partitions(spark)
        # The number of sections must exceed the largest salt.
        num_sections = max(min_sections, total_count // get_rows_per_task(spark) + 2)
        return cls(num_sections, *(column.to_numpy() for column in salt_table.columns))

    def deal(self, nodes: Nodes, contexts: np.ndarray) -> pa.RecordBatch:
        """Partition ``nodes`` by their corresponding ``contexts``, salting the skewed ones."""
        section_ids = (contexts % self.number)[nodes.owners]
        num_salts = lookup_sorted(self.heavy, self.widths, contexts, 0)[nodes.owners]
        skewed = np.flatnonzero(num_salts > 0)
        section_ids[skewed] = (
            section_ids[skewed] + nodes.tokens[skewed] % num_salts[skewed] + 1
        ) % self.number
        return nodes.by_section(section_ids)

    def lanes(self, section_id: int, contexts: np.ndarray) -> np.ndarray:
        """Return the salt that maps each of the ``contexts`` to ``section_id``."""
        return (section_id - contexts % self.number) % self.number
