"""Atomic full loads. Readers see either all five tables replaced or no change."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from aforo.plans import consumption, star, weather
from aforo.runtime import run_concurrently
from aforo.schema import CONSUMPTION_FACT, STAR, WEATHER_FACT
from aforo.sources.store import Draft, Store
from aforo.warehouse import members, views
from aforo.warehouse.gates import (
    EmptyFactError,
    enable_constraints,
    is_constrained,
    require_non_empty_facts,
)
from aforo.warehouse.inserts import extend_dimensions, insert_facts
from aforo.warehouse.maintenance import partition_by_period

log = logging.getLogger(__name__)


def load_star_schema(
    draft: Draft, consumption_feed: DataFrame, weather_feed: DataFrame
) -> dict[str, int]:
    """Write the dimensions and facts from both feeds, and return each fact table's row count."""
    ids = extend_dimensions(
        draft,
        members.build_dimension_members(
            consumption_feed, weather.prepare_readings(weather_feed)
        ),
    )
    facts = {
        CONSUMPTION_FACT: consumption.build_facts(consumption_feed),
        WEATHER_FACT: weather.aggregate_daily(weather_feed),
    }
    write_tasks = [
        partial(insert_facts, draft, table, df, ids) for table, df in facts.items()
    ]
    return dict(zip(facts, run_concurrently(draft.spark, *write_tasks)))


def rebuild(
    store: Store,
    consumption_feed: DataFrame,
    weather_feed: DataFrame,
    stop_requested: Callable[[], bool] | None = None,
    strict: bool = False,
) -> bool:
    """Build and publish a warehouse from only the two feeds, failing if a fact table is empty.

    A ``strict`` load is also rejected if the written tables violate any schema constraint. The
    same check applies to every load into a warehouse that already has constraints enabled.

    ``stop_requested`` is called after the tables are written. If it returns true, the load stops
    without publishing, as if its process had been killed, and this function returns false.
    """
    previous_release = store.latest()
    draft = previous_release.supersede()
    try:
        counts = load_star_schema(draft, consumption_feed, weather_feed)
        if stop_requested and stop_requested():
            return False
        require_non_empty_facts(counts)
        if strict or is_constrained(previous_release):
            enable_constraints(draft)
    except Exception:
        draft.abandon()
        raise
    draft.publish()
    log.info("published release %d of %s with %s", draft.number, store.root, counts)
    return True


def import_tables(store: Store, source: star.Star) -> None:
    """Publish a copy of the five tables, preserving their ids.

    The tables are validated only if the target warehouse has constraints enabled.
    """
    tables = {name: source[name] for name in STAR}
    previous_release = store.latest()
    tables[CONSUMPTION_FACT] = partition_by_period(source, source[CONSUMPTION_FACT])
    with previous_release.supersede() as draft:
        run_concurrently(
            store.spark, *[partial(draft.write, *table) for table in tables.items()]
        )
        if is_constrained(previous_release):
            enable_constraints(draft)


def is_loaded(store: Store) -> bool:
    """Return whether the latest published release has a non-empty consumption fact table."""
    release = store.latest()
    return CONSUMPTION_FACT in release and not release[CONSUMPTION_FACT].isEmpty()


def bootstrap(
    store: Store,
    consumption_feed: DataFrame,
    weather_feed: DataFrame,
    stop_requested: Callable[[], bool] | None = None,
    strict: bool = False,
) -> str:
    """Load the warehouse unless it already has data. Safe to call on every service startup.

    Returns ``skipped`` or ``loaded`` after registering the tables and views in the session.
    Otherwise returns ``stopped``, or ``failed`` if a fact table would be empty. See `rebuild` for
    the options.
    """
    outcome = "skipped"
    if not is_loaded(store):
        for discarded_path in store.discard_unpublished():
            log.info("discarded the unfinished load in %s", discarded_path)
        try:
            if not rebuild(
                store, consumption_feed, weather_feed, stop_requested, strict
            ):
                return "stopped"
        except EmptyFactError as error:
            log.error("nothing was published in %s: %s", store.root, error)
            return "failed"
        outcome = "loaded"
    views.register(store.latest())
    return outcome
