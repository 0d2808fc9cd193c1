"""Column profiles with exact distinct counts."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from aforo.operators.frames import labels, union_by_name
from aforo.schema import DATE, INT, MEASURE, TEXT, TIMESTAMP_NTZ

# Min/max metrics, keyed by the common type that columns are losslessly widened to.
_METRICS_BY_TYPE = {
    MEASURE: ["min(value) AS min_number", "max(value) AS max_number"],
    TIMESTAMP_NTZ: ["date(min(value)) AS min_date", "date(max(value)) AS max_date"],
    TEXT: ["max(length(value)) AS max_length"],
}
_WIDENED_TYPES = {INT: MEASURE, DATE: TIMESTAMP_NTZ}

_COUNT_METRICS = {
    "registros": "sum(count)",
    "null_count": "sum(IF(value IS NULL, count, 0))",
    "distinct_count": "count(value)",
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, min/max values and max string length per column.

    Each column is scanned separately and aggregated to value counts before the shuffle. All
    metrics are computed from those counts.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    scans_by_type = defaultdict(list)
    for idx, (table, field) in enumerate(columns):
        data_type = _WIDENED_TYPES.get(field.dataType, field.dataType)
        value_expr = f"cast(`{field.name}` AS {data_type.simpleString()}) AS value"
        scans_by_type[data_type].append(
            tables[table].selectExpr(f"{idx} AS column_no", value_expr)
        )

    count_exprs = [f"{expr} AS {name}" for name, expr in _COUNT_METRICS.items()]
    metrics_df = union_by_name(
        union_by_name(scans_by_type[data_type])
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(*map(F.expr, count_exprs + min_max_exprs))
        for data_type, min_max_exprs in _METRICS_BY_TYPE.items()
        if data_type in scans_by_type
    )
    columns_df = labels(
        metrics_df.sparkSession,
        [(idx, table, field.name) for idx, (table, field) in enumerate(columns)],
        ["column_no", "table_name", "column_name"],
    )
    # The metrics have one row per column, so they are small enough to broadcast.
    profile_df = columns_df.join(broadcast(metrics_df), "column_no", "left")
    return profile_df.drop("column_no").fillna(0, list(_COUNT_METRICS))
