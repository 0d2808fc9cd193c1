"""Compare two warehouses by natural key, regardless of their surrogate keys.

Rows are aggregated per key into a row count, a control total and a checksum (the sum of row
hashes), all order-independent. Facts are pre-aggregated during the scan, before any join, so skewed
keys add no extra cost. A hash collision hides a change with a probability of about 1 in 2**64.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, when, xxhash64, zeroifnull

from aforo.operators.frames import union_by_name
from aforo.operators.joins import lookup_join
from aforo.plans.star import Star, get_sized_dimensions
from aforo.schema import (
    DAILY_WEATHER,
    DIMENSIONS,
    FOREIGN_KEYS,
    LOCATION,
    MEASURES,
    POSITION,
    STAR,
)
from aforo.warehouse.views import CONTROL_COLUMNS

_KEYS = ["tabla", "fecha", *LOCATION, "indice_des"]
_COMPARED_COLUMNS = {*POSITION, *MEASURES, *DAILY_WEATHER}


def diff_warehouses(before: Star, after: Star) -> DataFrame:
    """Return each table's ``added``, ``removed`` and ``changed`` keys; empty if the data matches.

    A key has changed if its rows' coordinates or measures differ as multisets. Each side reports a
    row count and, for facts, total consumption or rainfall. Orphaned IDs get a null natural key.
    """
    sides = {"before": before, "after": after}
    summaries_df = union_by_name(
        _summarise_tables(tables, side) for side, tables in sides.items()
    )
    metric_columns = [name for name in summaries_df.columns if name not in _KEYS]
    change_type = (
        when(isnull("rows_before"), "added")
        .when(isnull("rows_after"), "removed")
        .when(
            expr("rows_before != rows_after OR digest_before != digest_after"),
            "changed",
        )
    )
    return (
        summaries_df.groupBy(_KEYS)
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
        .select(
            *_KEYS,
            change_type.alias("change"),
            *[zeroifnull(f"rows_{side}").alias(f"rows_{side}") for side in sides],
            *[f"amount_{side}" for side in sides],
        )
        .filter("change IS NOT NULL")
    )


def _summarise_tables(tables: Star, side: str) -> DataFrame:
    def aggregate_by_key(
        table: str, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        base_aggs = [
            count("*").alias(f"rows_{side}"),
            _digest(table).alias(f"digest_{side}"),
        ]
        return (
            tables[table]
            .groupBy(*keys)
            .agg(lit(table).alias("tabla"), *base_aggs, *extra_aggs)
        )

    summary_dfs = [
        aggregate_by_key(dimension.table, dimension.key) for dimension in DIMENSIONS
    ]
    lookups = get_sized_dimensions(
        tables, {dimension: dimension.key for dimension in DIMENSIONS}
    )
    for fact_table, dimensions in FOREIGN_KEYS.items():
        control_total = F.sum(CONTROL_COLUMNS[fact_table]).alias(f"amount_{side}")
        summary_df = aggregate_by_key(
            fact_table, [dimension.id for dimension in dimensions], control_total
        )
        for dimension in dimensions:
            summary_df = lookup_join(
                summary_df, lookups[dimension], [dimension.id], "left"
            ).drop(dimension.id)
        summary_dfs.append(summary_df)
    return union_by_name(summary_dfs)


def _digest(table: str) -> Column:
    value_columns = [name for name in STAR[table].names if name in _COMPARED_COLUMNS]
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = xxhash64(lit(table), *value_columns, *map(isnull, value_columns))
    return F.sum(row_hash.cast("decimal(28, 0)"))
