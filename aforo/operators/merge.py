"""DataFrame equivalents of ``INSERT ... ON CONFLICT`` and ``MERGE`` for plain Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    try_add,
    when,
)


def find_new_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``source`` rows whose key is not in ``target``. Source keys must be unique.

    Spark would push an anti join below the aggregate that produced ``source`` and shuffle the raw
    records by their skewed key. An outer join is not pushed down.
    """
    existing_keys = target.selectExpr(*keys, "true AS _stored").distinct()
    return (
        source.join(existing_keys, keys, "left")
        .filter("_stored IS NULL")
        .select(source.columns)
    )


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``source`` into ``target``, adding each row's ``action``: kept, inserted or updated.

    Keys must be unique on both sides. Source values overwrite target values, even when null.
    Columns that exist only in ``target``, such as its IDs, are preserved.
    """
    update_cols = [name for name in source.columns if name not in keys]
    preserved_cols = [name for name in target.columns if name not in update_cols]
    action = (
        when(isnull("_offered"), "kept")
        .when(isnull("_stored"), "inserted")
        .otherwise("updated")
    )
    return (
        target.select(*preserved_cols, struct(*update_cols).alias("_stored"))
        .join(
            source.select(*keys, struct(*update_cols).alias("_offered")), keys, "full"
        )
        .withColumns({"action": action, "_values": coalesce("_offered", "_stored")})
        .select(*preserved_cols, "action", "_values.*")
    )


def with_surrogate_ids(df: DataFrame, id_col: str, above: int) -> DataFrame:
    """Prepend a column of unique surrogate IDs greater than ``above``, without a shuffle.

    The IDs have gaps and can differ between evaluations, so materialize them before use.
    """
    new_id = try_add(monotonically_increasing_id() + 1, lit(above))
    overflow_error = raise_error(
        f"{id_col} has run out of 64-bit values; rebuild the warehouse"
    )
    return df.select(coalesce(new_id, overflow_error).alias(id_col), "*")
