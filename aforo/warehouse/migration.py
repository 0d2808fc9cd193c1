"""Migrate an unconstrained warehouse to one that enforces constraints, auditing every row.

Each row is assigned the first matching ``outcome``:

- ``not_null``, ``range``, ``length``: the row violates a row-level constraint of that kind
- ``foreign_key``: a fact whose foreign key matches no loaded or merged dimension member
- ``merged``: a member with a duplicate natural key; its facts are remapped to the smallest id
- ``unique``: a duplicate consumption fact (same id) or weather fact (same date)
- ``loaded``
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from aforo.operators.checkpoints import Measured, measured
from aforo.operators.frames import union_by_name
from aforo.operators.joins import lookup_join
from aforo.plans.star import Star
from aforo.quality.constraints import get_row_rules
from aforo.runtime import run_concurrently
from aforo.schema import (
    CONSUMPTION_FACT,
    DATES,
    DIMENSIONS,
    FOREIGN_KEYS,
    LOCATIONS,
    STAR,
    TIERS,
    WEATHER_FACT,
    Dimension,
    own_id,
)
from aforo.sources.store import Draft, Release, Store
from aforo.warehouse.gates import enable_constraints, require_non_empty_facts
from aforo.warehouse.inserts import build_id_lookup
from aforo.warehouse.maintenance import partition_by_period

_HAS_NO_OUTCOME = "outcome IS NULL"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for the rows of ``table`` that were not loaded."""
    return f"quarantine_{table}"


def migrate(source: Star, store: Store) -> Release:
    """Publish the valid rows of the stored tables in ``source``, and quarantine the rest.

    Nothing is published if a fact table would be empty or the written tables violate a constraint.
    """
    classify_tasks = [
        partial(_classify_dimension_rows, source[dim.table], dim) for dim in DIMENSIONS
    ]
    members = dict(zip(DIMENSIONS, run_concurrently(store.spark, *classify_tasks)))
    with store.latest().supersede() as draft:

        def migrate_dimension(dimension: Dimension) -> int:
            return _write_with_quarantine(
                draft, dimension.table, members[dimension].frame
            )

        def migrate_facts(table: str) -> int:
            return _write_with_quarantine(
                draft, table, _classify_fact_rows(source[table], table, members)
            )

        run_concurrently(
            store.spark, *[partial(migrate_dimension, dim) for dim in DIMENSIONS]
        )
        row_counts = run_concurrently(
            store.spark, *[partial(migrate_facts, table) for table in FOREIGN_KEYS]
        )
        require_non_empty_facts(dict(zip(FOREIGN_KEYS, row_counts)))
        enable_constraints(draft)
    return store.latest()


def build_audit_report(release: Release, source_names: Mapping[str, str]) -> DataFrame:
    """Count the migrated rows by table, id and outcome, with their surviving dimension ids.

    ``source_names`` maps each table to its name in the source warehouse.
    """
    audit_dfs = []
    dimension_id_columns = [DATES.id, LOCATIONS.id, TIERS.id]
    for table, schema in STAR.items():
        key_columns = [
            lit(source_names[table]).alias("table_name"),
            col(own_id(table)).alias("row_id"),
        ]
        id_columns = [name for name in dimension_id_columns if name in schema.names]
        # Loaded ids are unique, so only the quarantined rows need to be aggregated.
        loaded_literals = [
            lit("loaded").alias("outcome"),
            lit(1).cast("long").alias("registros"),
        ]
        is_merged = col("outcome") == "merged"
        survivor_exprs = [
            F.min(when(is_merged, col(_survivor_column_name(name)))).alias(name)
            for name in id_columns
        ]
        quarantined_df = release[quarantine_table_name(table)].select(*key_columns, "*")
        audit_dfs += [
            release[table].select(*key_columns, *loaded_literals, *id_columns),
            quarantined_df.groupBy("table_name", "row_id", "outcome").agg(
                count("*").alias("registros"), *survivor_exprs
            ),
        ]
    return union_by_name(audit_dfs).select(
        "table_name", "row_id", "outcome", "registros", *dimension_id_columns
    )


def _survivor_column_name(id_column: str) -> str:
    return f"surviving_{id_column}"


def _with_row_violations(rows: DataFrame, table: str) -> DataFrame:
    violations = [
        when(expr(rule.broken_if), rule.kind) for rule in get_row_rules(table)
    ]
    null_id_violation = when(isnull(own_id(table)), "not_null")
    return rows.withColumn("outcome", coalesce(null_id_violation, *violations))


def _assign_outcome(rows: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return rows.withColumn("outcome", coalesce("outcome", when(condition, outcome)))


def _classify_dimension_rows(rows: DataFrame, dimension: Dimension) -> Measured:
    """Add each row's ``outcome`` (null if it should be loaded) and its surviving id."""
    rows = _with_row_violations(rows, dimension.table)
    survivor_column = _survivor_column_name(dimension.id)
    survivor_ids = build_id_lookup(rows.filter(_HAS_NO_OUTCOME), dimension).renamed(
        {dimension.id: survivor_column}
    )
    rows = lookup_join(rows, survivor_ids, dimension.key, "left")
    rows = rows.withColumn(
        survivor_column, when(expr(_HAS_NO_OUTCOME), col(survivor_column))
    )
    return measured(
        _assign_outcome(rows, col(survivor_column) != col(dimension.id), "merged")
    )


def _classify_fact_rows(
    rows: DataFrame, table: str, members: Mapping[Dimension, Measured]
) -> DataFrame:
    """Add each fact's ``outcome`` and surviving dimension ids, like `_classify_dimension_rows`.

    Duplicate detection shuffles only ids, never full fact rows.
    """
    # Exact duplicates differ only by file path and row index, so use those as the tiebreaker.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    unique_key, precedence = {
        CONSUMPTION_FACT: (own_id(table), position_hash),
        WEATHER_FACT: (_survivor_column_name(DATES.id), col(own_id(table))),
    }[table]
    rows = _with_row_violations(rows.withColumn("precedence", precedence), table)
    for dimension in FOREIGN_KEYS[table]:
        id_mapping = members[dimension].select(
            dimension.id, _survivor_column_name(dimension.id)
        )
        rows = lookup_join(rows, id_mapping, [dimension.id], "left")
        rows = _assign_outcome(
            rows, isnull(_survivor_column_name(dimension.id)), "foreign_key"
        )
    duplicate_keys_df = (
        rows.filter(_HAS_NO_OUTCOME)
        .groupBy(unique_key)
        .agg(F.min("precedence").alias("first"), count("*").alias("claims"))
        .filter("claims > 1")
        .drop("claims")
    )
    rows = lookup_join(rows, duplicate_keys_df, [unique_key], "left")
    return _assign_outcome(rows, col("precedence") != col("first"), "unique")


def _write_with_quarantine(draft: Draft, table: str, classified_df: DataFrame) -> int:
    """Write a table and its quarantine table, and return the number of rows loaded."""
    columns = STAR[table].names
    survivor_columns = {
        dim.id: col(_survivor_column_name(dim.id))
        for dim in DIMENSIONS
        if dim.id in columns
    }
    quarantined_df = classified_df.filter(f"NOT {_HAS_NO_OUTCOME}").select(
        *columns, "outcome", *survivor_columns.values()
    )
    draft.write(quarantine_table_name(table), quarantined_df)
    valid_df = (
        classified_df.filter(_HAS_NO_OUTCOME)
        .withColumns(survivor_columns)
        .select(columns)
    )
    if table == CONSUMPTION_FACT:
        valid_df = partition_by_period(draft, valid_df)
    return draft.write(table, valid_df).rows
