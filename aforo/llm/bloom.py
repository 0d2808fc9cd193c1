"""A Bloom filter over 64-bit hashes, built with Spark and queried with NumPy inside tasks."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from aforo.runtime import get_broadcast_bytes

# The low bits of a hash select a 64-bit cell. The six bits at each shift select a bit within it.
_SHIFTS = (40, 46, 52)

_HASHES_PER_CELL = 2

# Each cell is collected to the driver along with its index, at 8 bytes apiece.
_CELL_BYTES = 16


class BloomFilter(NamedTuple):
    """A membership test with no false negatives. The false positive rate grows as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a hash column, capping its size at the session's broadcast limit."""
        max_cells = get_broadcast_bytes(df.sparkSession) // _CELL_BYTES
        target_cells = max(1, min(df.count() // _HASHES_PER_CELL, max_cells))
        cells = np.zeros(2 ** (target_cells.bit_length() - 1), np.int64)
        mask_sql = " | ".join(
            f"(1L << int(({column} >> {shift}) & 63))" for shift in _SHIFTS
        )
        by_cell = df.groupBy(col(column).bitwiseAND(len(cells) - 1))
        indices, values = by_cell.agg(bit_or(expr(mask_sql))).toArrow().columns
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(cells)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells.take(hashes & (len(self.cells) - 1))
        found = 1
        for shift in _SHIFTS:
            found &= cells >> ((hashes >> shift) & 63)
        return found.astype(bool)
