"""Validation checks that a change must pass before it is published."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from aforo.quality.constraints import list_violated_constraints
from aforo.sources.store import Draft, Release, Store

# Release metadata flag: all schema constraints passed and are enforced on subsequent writes.
_CONSTRAINED_FLAG = "constrained"


class LoadRefused(RuntimeError):
    """The new data failed validation; the published warehouse is unchanged."""


class EmptyFactError(LoadRefused):
    """The load produced no rows for the fact table named in ``table``."""

    def __init__(self, table: str):
        super().__init__(f"{table} would be empty")
        self.table = table


class ConstraintViolationError(LoadRefused):
    """The change violates the schema constraints listed in ``rules``."""

    def __init__(self, rules: list[str]):
        super().__init__("the load breaks " + "; ".join(rules))
        self.rules = rules


def require_non_empty_facts(row_counts: Mapping[str, int]) -> None:
    """Raise `EmptyFactError` for the first fact table that has no rows."""
    for table, count in row_counts.items():
        if not count:
            raise EmptyFactError(table)


def enable_constraints(draft: Draft) -> None:
    """Validate the constraints on all five tables and enforce them on subsequent inserts."""
    if violations := list_violated_constraints(draft):
        raise ConstraintViolationError(violations)
    draft.marks[_CONSTRAINED_FLAG] = True


def is_constrained(release: Release) -> bool:
    return _CONSTRAINED_FLAG in release.marks


@contextmanager
def checked_change(store: Store) -> Iterator[Draft]:
    """Yield a draft for manual edits, including to IDs; publish it only if all constraints pass."""
    with store.latest().amend() as draft:
        yield draft
        enable_constraints(draft)
