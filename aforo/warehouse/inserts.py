"""Insert dimension members and facts into a draft, with ids stable until the next full load.

Each table's highest surrogate id is stored in the release metadata as a high-water mark, so an
append does not have to scan the existing facts. Consumption facts are partitioned by period.

Inserts cannot violate unique or foreign key constraints: ids are newly generated, only new members
are inserted, and facts reference stored members. In a constrained warehouse, the remaining
constraints are validated as the rows are written.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from aforo.functions.calendar import period_folder_name
from aforo.operators.checkpoints import Measured, measured
from aforo.operators.frames import filter_not_null, union_by_name
from aforo.operators.joins import lookup_join
from aforo.operators.merge import with_surrogate_ids
from aforo.plans import consumption
from aforo.quality.constraints import get_row_rules
from aforo.runtime import run_concurrently
from aforo.schema import (
    CONSUMPTION_FACT,
    DATES,
    FOREIGN_KEYS,
    STAR,
    WEATHER_FACT,
    Dimension,
    own_id,
)
from aforo.sources.store import PARTITION_COLUMN, Draft, repartition_for_write
from aforo.warehouse import members
from aforo.warehouse.gates import ConstraintViolationError, LoadRefused, is_constrained

DimensionLookups = Mapping[Dimension, Measured]

_MAX_IDS = "highest_ids"


def ensure_max_ids(draft: Draft) -> dict[str, int]:
    """Return the maximum of each id column, scanning the tables once if it is not yet recorded.

    Foreign key values are included so that a new member never gets an id that an orphaned fact
    references.
    """
    if _MAX_IDS not in draft.marks:
        draft.marks[_MAX_IDS] = dict.fromkeys(map(own_id, STAR), 0)
        reserve_ids(draft, [draft[table] for table in STAR if table in draft])
    return dict(draft.marks[_MAX_IDS])


def reserve_ids(draft: Draft, tables: list[DataFrame]) -> None:
    """Advance the id high-water marks to cover every primary and foreign key in ``tables``."""
    max_ids = ensure_max_ids(draft)
    if tables:
        combined_df = union_by_name(tables)
        id_columns = [name for name in combined_df.columns if name in max_ids]
        max_exprs = [
            greatest(F.max(name), lit(max_ids[name])).alias(name) for name in id_columns
        ]
        draft.marks[_MAX_IDS].update(combined_df.agg(*max_exprs).first().asDict())


def insert(
    draft: Draft, table: str, rows: DataFrame, replacing: bool = False
) -> Measured:
    """Append ``rows`` to a warehouse table with new surrogate ids, and return the written rows.

    Consumption facts must include ``fecha``. With ``replacing``, their period partitions are
    overwritten.
    """
    id_column, *columns = STAR[table].names
    if table == CONSUMPTION_FACT:
        rows = repartition_for_write(rows, period_folder_name("fecha"))
        columns = [*columns, PARTITION_COLUMN]
    with_ids_df = with_surrogate_ids(
        rows.select(columns), id_column, above=ensure_max_ids(draft)[id_column]
    )

    observation = Observation()
    rules = get_row_rules(table) if is_constrained(draft) else []
    violation_counts = [
        expr(f"count_if({rule.broken_if})").alias(str(rule)) for rule in rules
    ]
    observed_df = with_ids_df.observe(
        observation, F.max(id_column).alias(id_column), *violation_counts
    )
    written = draft.append(table, observed_df, replacing)
    if written.rows:
        metrics = observation.get
        if violations := [str(rule) for rule in rules if metrics[str(rule)]]:
            raise ConstraintViolationError(violations)
        draft.marks[_MAX_IDS][id_column] = metrics[id_column]
    return written


def extend(draft: Draft, dimension: Dimension, offered: DataFrame) -> Measured:
    """Insert the members missing from the dimension, and return an id lookup for all of ``offered``.

    Existing rows are never modified. They are read once, and only those matching ``offered`` are
    shuffled.
    """
    columns = [*dimension.key, dimension.id]
    if dimension.table not in draft:
        _require_no_references(draft, dimension)
        return insert(draft, dimension.table, offered).select(*columns)
    incoming = measured(offered)
    matched_df = lookup_join(
        draft[dimension.table], incoming, dimension.key, "left_semi"
    )
    existing = build_id_lookup(matched_df, dimension)
    if existing.rows == incoming.rows:
        return existing
    missing_df = lookup_join(incoming.frame, existing, dimension.key, "left_anti")
    inserted = insert(draft, dimension.table, missing_df).select(*columns)
    return Measured(
        existing.frame.union(inserted.frame),
        incoming.rows,
        existing.bytes + inserted.bytes,
    )


def build_id_lookup(dimension_df: DataFrame, dimension: Dimension) -> Measured:
    """Map each natural key to its smallest id, so that duplicate keys do not fan out joins."""
    keyed_df = filter_not_null(dimension_df, dimension.key)
    return measured(
        keyed_df.groupBy(dimension.key).agg(F.min(dimension.id).alias(dimension.id))
    )


def extend_dimensions(
    draft: Draft, offered: Mapping[Dimension, DataFrame]
) -> DimensionLookups:
    """Run `extend` on several dimensions concurrently, and return the id lookup for each."""
    ensure_max_ids(draft)
    ids = run_concurrently(
        draft.spark, *[partial(extend, draft, *item) for item in offered.items()]
    )
    return dict(zip(offered, ids))


def insert_facts(
    draft: Draft,
    table: str,
    rows: DataFrame,
    ids: DimensionLookups,
    replacing: bool = False,
) -> int:
    """Resolve natural keys to dimension ids, `insert` the facts and return the row count."""
    for dimension in FOREIGN_KEYS[table]:
        rows = lookup_join(rows, ids[dimension], dimension.key)
    return insert(draft, table, rows, replacing).rows


def append_consumption(draft: Draft, feed: DataFrame, replacing: bool = False) -> int:
    """Extend the three dimensions from ``feed``, `insert` its facts and return the fact count."""
    ids = extend_dimensions(draft, members.build_dimension_members(feed))
    return insert_facts(
        draft, CONSUMPTION_FACT, consumption.build_facts(feed), ids, replacing
    )


def append_weather(draft: Draft, days: DataFrame) -> int:
    """Extend the time dimension from ``days``, append one fact per day and return the fact count.

    The dates must not have facts yet; `aforo.warehouse.maintenance.overwrite_weather_days`
    ensures this.
    """
    ids = extend_dimensions(draft, {DATES: members.build_dates(weather=days)})
    return insert_facts(draft, WEATHER_FACT, days, ids)


def _require_no_references(draft: Draft, dimension: Dimension) -> None:
    for fact, dimensions in FOREIGN_KEYS.items():
        if dimension in dimensions and fact in draft and not draft[fact].isEmpty():
            raise LoadRefused(
                f"a new {dimension.table} would not have the ids that {fact} holds"
            )
