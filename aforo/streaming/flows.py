"""Streaming versions of the loads and reports, sharing their transformations with the batch jobs.

Records can arrive years late and none may be dropped, so there are no watermarks. State remains
small because it is keyed by time bucket and borough, never by individual record.
"""

from pyspark.sql import DataFrame

from aforo.functions.calendar import period_from_date
from aforo.operators.checkpoints import checkpointed
from aforo.operators.frames import union_by_name
from aforo.operators.merge import find_new_rows, upsert
from aforo.operators.ordering import with_row_number
from aforo.plans import consumption, summary, weather
from aforo.schema import CONSUMPTION_FACT, PERIOD
from aforo.sources.store import Draft
from aforo.streaming.sink import Flow
from aforo.warehouse import inserts, maintenance, members


def consumption_ingest(consumption_feed: DataFrame) -> Flow:
    """Insert each batch's new members into the three dimensions, then append its facts."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        candidate_members = members.build_dimension_members(
            checkpointed(members.reduce_to_distinct_members(batch_df))
        )
        dimension_ids = inserts.extend_dimensions(draft, candidate_members)
        inserts.insert_facts(
            draft, CONSUMPTION_FACT, consumption.build_facts(batch_df), dimension_ids
        )

    return Flow("consumption_ingest", consumption_feed, apply_batch)


def weather_daily(weather_feed: DataFrame) -> Flow:
    """Maintain the weather fact table, overwriting the days that receive new readings.

    The ``weather_daily`` table holds the same days keyed by date, with their reading counts.
    """
    table = "weather_daily"

    def apply_batch(draft: Draft, daily_df: DataFrame) -> None:
        daily_df = checkpointed(daily_df)
        maintenance.overwrite_weather_days(draft, daily_df)
        if table in draft:
            daily_df = upsert(draft[table], daily_df, ["fecha"]).drop("action")
        draft.write(table, daily_df)

    return Flow(table, weather.aggregate_daily(weather_feed), apply_batch, "update")


def period_summary(consumption_feed: DataFrame, weather_feed: DataFrame) -> Flow:
    """Maintain the ``period_summary`` table. A period appears once both feeds have data for it.

    The two streams are unioned and aggregated by date, which avoids a stream-stream join.
    """
    table = "period_summary"
    combined_df = union_by_name(
        [
            consumption.tallies(consumption.build_facts(consumption_feed)),
            weather.prepare_readings(weather_feed),
        ]
    )

    def apply_batch(draft: Draft, daily_df: DataFrame) -> None:
        daily_df = checkpointed(daily_df.withColumns(period_from_date("fecha")))
        period_weather_df = weather.periods(daily_df.filter("lecturas > 0"))
        summary_inputs = summary.Figures(
            daily_df.filter("registros > 0"), period_weather_df
        )
        draft.write(table, summary.period_summary(summary_inputs))

    totals_df = combined_df.groupBy("fecha").agg(
        *consumption.partial_merge_exprs(), *weather.daily_agg_exprs()
    )
    return Flow(table, totals_df, apply_batch, "complete")


def borough_ranking(consumption_feed: DataFrame) -> Flow:
    """Maintain the ``borough_ranking`` table: each period's boroughs by descending consumption."""
    table = "borough_ranking"

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        totals_df = consumption.compute_period_totals(batch_df, "alcaldia")
        order_by = consumption.order_by_total_desc("alcaldia")
        draft.write(table, with_row_number(totals_df, PERIOD, order_by, "ranking"))

    partials_df = consumption.tallies(consumption.build_facts(consumption_feed))
    return Flow(
        table,
        consumption.merge_partial_aggregates(partials_df, [*PERIOD, "alcaldia"]),
        apply_batch,
        "complete",
    )


def threshold_alerts(weather_feed: DataFrame) -> Flow:
    """Append to the ``threshold_alerts`` table when a day first has a hot or a cold reading.

    ``dropDuplicates`` would shuffle all readings of a high-volume day to one task. Aggregating
    first and deduplicating against the stored table avoids that skew.
    """
    table = "threshold_alerts"

    def apply_batch(draft: Draft, readings_df: DataFrame) -> None:
        alerts_df = weather.get_first_extreme_readings(readings_df)
        if table in draft:
            alerts_df = find_new_rows(draft[table], alerts_df, ["fecha", "kind"])
        draft.append(table, alerts_df)

    return Flow(table, weather_feed, apply_batch)


def rain_events(weather_feed: DataFrame) -> Flow:
    """Maintain the ``rain_events`` table. Late readings can extend or merge existing events."""
    table = "rain_events"

    def apply_batch(draft: Draft, slots_df: DataFrame) -> None:
        draft.write(table, weather.sessionize_rain_events(slots_df))

    return Flow(
        table, weather.aggregate_rain_slots(weather_feed), apply_batch, "complete"
    )
