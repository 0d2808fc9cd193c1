"""Small lookup tables of fitted values, embedded in the query plan as literals."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def lookup(mapping: Mapping[int, float], key: Column) -> Column:
    """Look up an integer ``key`` in a literal array in constant time; null if it is missing.

    The array covers the full range from the minimum to the maximum key, so keys must be dense.
    """
    min_key = min(mapping, default=0)
    max_key = max(mapping, default=0)
    values_json = json.dumps([mapping.get(k) for k in range(min_key, max_key + 1)])
    return get(
        from_json(lit(values_json), "array<double>"), key - min_key if min_key else key
    )
