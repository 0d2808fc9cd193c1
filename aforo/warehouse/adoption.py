"""Import missing tables from another warehouse while preserving surrogate key mappings."""

from functools import partial

from pyspark.sql import DataFrame

from aforo.operators.frames import union_by_name
from aforo.runtime import run_concurrently
from aforo.schema import FOREIGN_KEYS, Dimension
from aforo.sources.store import Store
from aforo.sources.tables import has_table, read_warehouse
from aforo.warehouse.gates import LoadRefused
from aforo.warehouse.inserts import reserve_ids


def import_missing_tables(store: Store, source_dir: str, *tables: str) -> None:
    """Copy and publish any ``tables`` the store lacks from the warehouse in ``source_dir``.

    Existing tables are unchanged. The import is rejected if a fact's foreign key would resolve to
    a different dimension member than in its original warehouse. IDs referenced by fact tables that
    are not imported are reserved, so those tables can be imported later.
    """
    release = store.latest()
    missing_tables = [table for table in tables if table not in release]
    if not missing_tables:
        return

    def read_source(table: str) -> DataFrame:
        return read_warehouse(store.spark, source_dir, table)[table]

    for fact_table, dimensions in FOREIGN_KEYS.items():
        for dimension in dimensions:
            dim_table = dimension.table
            if fact_table in missing_tables and dim_table in release:
                changed_ids_df = _find_changed_ids(
                    read_source(dim_table), release[dim_table], dimension
                )
                conflicts_df = (
                    read_source(fact_table)
                    .select(dimension.id)
                    .distinct()
                    .join(changed_ids_df, dimension.id)
                )
            elif dim_table in missing_tables and fact_table in release:
                fact_dfs = release[fact_table], read_source(fact_table)
                stored_ids_df, source_ids_df = (
                    df.select(dimension.id).distinct() for df in fact_dfs
                )
                conflicts_df = stored_ids_df.exceptAll(source_ids_df)
            else:
                continue
            if not conflicts_df.isEmpty():
                raise LoadRefused(
                    f"{store.root} cannot be completed from {source_dir}:"
                    f" the ids of {fact_table} would not fit {dim_table}"
                )

    foreign_key_dfs = [
        read_source(fact_table).select(id_columns)
        for fact_table, dimensions in FOREIGN_KEYS.items()
        if (
            id_columns := [
                dimension.id
                for dimension in dimensions
                if dimension.table in missing_tables
            ]
        )
        and fact_table not in missing_tables
        and has_table(store.spark, source_dir, fact_table)
    ]
    with release.amend() as draft:
        reserve_ids(draft, [*map(read_source, missing_tables), *foreign_key_dfs])
        run_concurrently(
            store.spark,
            *[
                partial(draft.write, table, read_source(table))
                for table in missing_tables
            ],
        )


def _find_changed_ids(
    left_df: DataFrame, right_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return IDs that exist in only one version of a dimension or map to different natural keys."""
    combined_df = union_by_name(
        df.select(dimension.id, *dimension.key).distinct() for df in (left_df, right_df)
    )
    return (
        combined_df.groupBy(combined_df.columns)
        .count()
        .filter("count = 1")
        .select(dimension.id)
    )
