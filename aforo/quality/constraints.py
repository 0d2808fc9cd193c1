"""Warehouse schema constraints, validated with queries because Parquet does not enforce them.

All rules of the same type are checked in one aggregation over column-pruned scans. The tables are
never joined, and map-side aggregation collapses skewed keys before the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, expr, shiftright

from aforo.operators.frames import filter_not_null, labels, union_by_name
from aforo.plans.star import Star
from aforo.runtime import run_concurrently
from aforo.schema import (
    CONSUMPTION_FACT,
    DATES,
    DIMENSIONS,
    FOREIGN_KEYS,
    LOCATIONS,
    MAX_LENGTH,
    STAR,
    TIERS,
    WEATHER_FACT,
    own_id,
)

REQUIRED_COLUMNS = {
    DATES.table: ["fecha", "anio", "mes", "dia", "bimestre"],
    LOCATIONS.table: LOCATIONS.key,
    TIERS.table: TIERS.key,
    **{
        fact: [dimension.id for dimension in dimensions]
        for fact, dimensions in FOREIGN_KEYS.items()
    },
}

# Inclusive (min, max) bounds for each date part.
VALID_RANGES = {"mes": (1, 12), "dia": (1, 31), "bimestre": (1, 6)}


class Rule(NamedTuple):
    """A row-level constraint violated when ``broken_if`` is true, or a unique key if it is None."""

    table: str
    kind: str
    columns: list[str]
    broken_if: str | None = None

    def __str__(self) -> str:
        return f"{self.kind} on {self.table}({','.join(self.columns)})"


RULES = [
    *[
        Rule(table, "not_null", [name], f"{name} IS NULL")
        for table, names in REQUIRED_COLUMNS.items()
        for name in names
    ],
    *[
        Rule(DATES.table, "range", [name], f"{name} NOT BETWEEN {low} AND {high}")
        for name, (low, high) in VALID_RANGES.items()
    ],
    *[
        Rule(dimension.table, "length", [name], f"length({name}) > {MAX_LENGTH[name]}")
        for dimension in (LOCATIONS, TIERS)
        for name in dimension.key
    ],
    *[Rule(table, "unique", [own_id(table)]) for table in STAR],
    *[Rule(dimension.table, "unique", dimension.key) for dimension in DIMENSIONS],
    Rule(WEATHER_FACT, "unique", [DATES.id]),
]

_UNIQUE_FACT_ID = Rule(CONSUMPTION_FACT, "unique", [own_id(CONSUMPTION_FACT)])


def get_row_rules(table: str) -> list[Rule]:
    """Return the row-level rules for ``table`` in order: not null, range, length."""
    return [rule for rule in RULES if rule.table == table and rule.broken_if]


def count_rule_violations(tables: Star, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the violating rows per row-level rule and the duplicated values per unique key."""
    spark = tables[rules[0].table].sparkSession
    rules_df = labels(
        spark,
        [
            (idx, rule.table, rule.kind, ",".join(rule.columns))
            for idx, rule in enumerate(rules)
        ],
        ["rule_no", "table_name", "rule", "column_name"],
    )
    violations_df = union_by_name(
        [
            *_find_row_violations(tables, rules),
            *_find_uniqueness_violations(tables, rules),
        ]
    )
    counts_df = (
        union_by_name(
            [
                violations_df.selectExpr("rule_no", "true AS fault"),
                rules_df.select("rule_no"),
            ]
        )
        .groupBy("rule_no")
        .agg(count("fault").alias("violations"))
    )
    return rules_df.join(counts_df, "rule_no").drop("rule_no")


def find_missing_references(tables: Star) -> DataFrame:
    """Return foreign key values missing from their dimension, with a fact count for each."""
    spark = tables[CONSUMPTION_FACT].sparkSession
    foreign_keys = [
        (fact, dimension)
        for fact, dimensions in FOREIGN_KEYS.items()
        for dimension in dimensions
    ]
    foreign_keys_df = labels(
        spark,
        [
            (idx, fact, dimension.id)
            for idx, (fact, dimension) in enumerate(foreign_keys)
        ],
        ["key_no", "table_name", "column_name"],
    )
    key_values_df = union_by_name(
        filter_not_null(tables[table], [dimension.id]).selectExpr(
            f"{idx} AS key_no",
            f"{dimension.id} AS missing_id",
            f"{table != fact} AS is_member",
        )
        for idx, (fact, dimension) in enumerate(foreign_keys)
        for table in (fact, dimension.table)
    )
    missing_df = (
        key_values_df.groupBy("key_no", "missing_id")
        .agg(count("*").alias("violations"), bool_or("is_member").alias("is_member"))
        .filter("NOT is_member")
    )
    return foreign_keys_df.join(missing_df, "key_no").drop("key_no", "is_member")


def has_duplicate_ids(df: DataFrame, id_col: str) -> bool:
    """Return whether the integer column ``id_col`` contains duplicates.

    IDs are packed into 64-bit bitmaps before the shuffle, which makes consecutive IDs
    (as assigned by loads) 64 times cheaper to compare.
    """
    buckets_df = df.groupBy(shiftright(id_col, 6)).agg(
        expr(
            f"count({id_col}) > bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))) AS repeated"
        )
    )
    return bool(buckets_df.agg(bool_or("repeated")).first()[0])


def list_violated_constraints(tables: Star) -> list[str]:
    """Describe each violated rule or foreign key. The list is empty for a valid warehouse."""
    tables = {name: tables[name] for name in STAR}
    facts = tables[CONSUMPTION_FACT]

    def check_rules() -> list[tuple]:
        counts_df = count_rule_violations(
            tables, [rule for rule in RULES if rule != _UNIQUE_FACT_ID]
        )
        return counts_df.filter("violations > 0").drop("violations").collect()

    def check_foreign_keys() -> list[tuple]:
        violations_df = find_missing_references(tables).selectExpr(
            "table_name", "'foreign_key'", "column_name"
        )
        return violations_df.distinct().collect()

    def check_unique_fact_ids() -> list[tuple]:
        table, kind, [name], _ = _UNIQUE_FACT_ID
        return [(table, kind, name)] if has_duplicate_ids(facts, name) else []

    results = run_concurrently(
        facts.sparkSession, check_rules, check_foreign_keys, check_unique_fact_ids
    )
    return sorted(
        str(Rule(table, kind, [name]))
        for violations in results
        for table, kind, name in violations
    )


def _find_row_violations(tables: Star, rules: Sequence[Rule]) -> list[DataFrame]:
    """Return one DataFrame per checked table, with a ``rule_no`` for each row-level violation."""
    violation_dfs = []
    for table in STAR:
        conditions = {
            idx: rule.broken_if for idx, rule in enumerate(rules) if rule.table == table
        }
        if conditions := {
            idx: condition for idx, condition in conditions.items() if condition
        }:
            rule_no_exprs = ", ".join(
                f"IF({condition}, {idx}, NULL)" for idx, condition in conditions.items()
            )
            invalid_df = tables[table].filter(" OR ".join(conditions.values()))
            violation_dfs.append(
                invalid_df.selectExpr(f"explode(array({rule_no_exprs})) AS rule_no")
            )
    return violation_dfs


def _find_uniqueness_violations(tables: Star, rules: Sequence[Rule]) -> list[DataFrame]:
    """Return a ``rule_no`` row for each duplicated value of a unique key."""
    key_dfs = []
    for idx, rule in enumerate(rules):
        if not rule.broken_if:
            # Alias key columns by type and position so that one aggregation can count all keys.
            key_values = [
                f"{name} AS {STAR[rule.table][name].dataType.typeName()}_{position}"
                for position, name in enumerate(rule.columns)
            ]
            non_null_df = filter_not_null(tables[rule.table], rule.columns)
            key_dfs.append(non_null_df.selectExpr(f"{idx} AS rule_no", *key_values))
    if not key_dfs:
        return []
    key_values = union_by_name(key_dfs)
    return [
        key_values.groupBy(key_values.columns)
        .count()
        .filter("count > 1")
        .select("rule_no")
    ]
