from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aforo.catalog import JOBS
from aforo.runtime import RETAINED_RELEASES, SHUFFLE_PARTITIONS
from aforo.schema import CONSUMPTION_FACT, LOCATIONS
from aforo.sources.store import Draft
from aforo.streaming import flows, jobs
from aforo.streaming.arrivals import (
    TARGET_BATCH_COUNT,
    ChangedSourceError,
    read_parquet_stream,
)
from aforo.streaming.sink import ProgressMismatchError
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    frame,
    make_weather_reading,
    record,
    settings,
    values,
)


def write_feed_batch(data_dir: Path, feed: str, *rows: dict) -> None:
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(feed, rows), feed_dir / ".arriving")
    (feed_dir / ".arriving").rename(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_processes_exactly_once_despite_crashes_before_and_after_publish(
    spark, awkward_data, store, monkeypatch, name
):
    original_publish = Draft.publish
    crash_points = ["after", "before"]

    def crash_in_second_batch(draft: Draft) -> None:
        crash_point = crash_points.pop() if draft.number == 2 and crash_points else None
        if crash_point != "before":
            original_publish(draft)
        if crash_point:
            raise OSError("a crash made up for the test")

    monkeypatch.setattr(Draft, "publish", crash_in_second_batch)
    while crash_points:
        with pytest.raises(StreamingQueryException, match="made up"):
            JOBS[name](spark, awkward_data, store.root)
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_data, store.root), name, awkward_data
    )
    assert store.latest().number == TARGET_BATCH_COUNT
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_data, store.root), name, awkward_data
    )


@pytest.mark.parametrize(
    "file", ["staging_clima.parquet", "staging_clima.parquet/only.parquet"]
)
def test_source_file_is_ingested_once_and_rejected_if_modified(
    spark, tmp_path, store, file
):
    def write_readings(subdir: str, *days: int) -> None:
        (tmp_path / subdir / file).parent.mkdir(parents=True, exist_ok=True)
        readings = [make_weather_reading(f"2019-01-0{day}T12:00") for day in days]
        pq.write_table(
            make_arrow_table("staging_clima", readings), tmp_path / subdir / file
        )

    def ingest_and_count_by_day(subdir: str) -> list[int]:
        daily_df = jobs.stream_weather_daily(spark, str(tmp_path / subdir), store.root)
        return [count for _, count in values(daily_df, "fecha", "lecturas")]

    write_readings("first", 1, 1, 1)
    assert ingest_and_count_by_day("first") == ingest_and_count_by_day("first") == [3]
    assert store.latest().number == TARGET_BATCH_COUNT
    write_readings("second", 2)
    assert ingest_and_count_by_day("second") == [3, 1]
    write_readings("second", 2, 3)
    with pytest.raises(ChangedSourceError, match="has changed"):
        ingest_and_count_by_day("second")


def test_reports_run_on_warehouse_loaded_by_streaming(spark, tmp_path, store):
    write_feed_batch(tmp_path, "staging_consumo", record("2019-02-28"))
    write_feed_batch(tmp_path, "staging_clima", make_weather_reading(temperature=30))
    jobs.stream_consumption_ingest(spark, str(tmp_path), store.root)
    jobs.stream_weather_daily(spark, str(tmp_path), store.root)
    assert values(JOBS["period_summary"](spark, store.root)) == [
        (2019, 1, 10, 1, 30, 1, 0, 0)
    ]


def test_stream_does_not_set_shuffle_partitions_on_caller_session(
    spark, tmp_path, store, monkeypatch
):
    changed_keys = []
    monkeypatch.setattr(spark.conf, "set", lambda key, value: changed_keys.append(key))
    write_feed_batch(tmp_path, "staging_clima", make_weather_reading(rain=1))
    assert jobs.stream_rain_events(spark, str(tmp_path), store.root).count() == 1
    assert SHUFFLE_PARTITIONS not in changed_keys


def test_ingested_ids_are_unique_and_stable(spark, tmp_path, store):
    for names in (["M"], ["A", "M", "Z"]):
        write_feed_batch(
            tmp_path, "staging_consumo", *[record(colonia=name) for name in names * 2]
        )
        jobs.stream_consumption_ingest(spark, str(tmp_path), store.root)
    first_release = store.release(1)
    latest_release = store.latest()
    for table, expected_count in [(LOCATIONS.table, 3), (CONSUMPTION_FACT, 8)]:
        assert set(values(first_release[table])) < set(values(latest_release[table]))
        assert (
            len({row[0] for row in values(latest_release[table])})
            == latest_release[table].count()
            == expected_count
        )


def test_late_reading_merges_two_rain_events(spark, tmp_path, store):
    def ingest_and_get_events(*timestamps: str) -> list[tuple]:
        write_feed_batch(
            tmp_path,
            "staging_clima",
            *[make_weather_reading(ts, rain=1) for ts in timestamps],
        )
        return values(jobs.stream_rain_events(spark, str(tmp_path), store.root))

    (tmp_path / "staging_clima.parquet").mkdir()
    assert values(jobs.stream_rain_events(spark, str(tmp_path), store.root)) == []
    assert len(ingest_and_get_events("2019-04-06T22:00", "2019-04-07T04:00")) == 2
    assert ingest_and_get_events("2019-04-07T02:30") == [
        (datetime(2019, 4, 6, 22), datetime(2019, 4, 7, 4), 3, 3)
    ]


def test_period_is_emitted_once_both_feeds_have_data(spark, tmp_path, store):
    write_feed_batch(tmp_path, "staging_consumo", record("2019-02-28"))
    write_feed_batch(
        tmp_path, "staging_clima", make_weather_reading("2019-03-01T00:00")
    )
    assert values(jobs.stream_period_summary(spark, str(tmp_path), store.root)) == []
    write_feed_batch(
        tmp_path, "staging_clima", make_weather_reading("2019-01-01T00:00", 30)
    )
    summary_df = jobs.stream_period_summary(spark, str(tmp_path), store.root)
    assert values(summary_df) == [(2019, 1, 10, 1, 30, 1, 0, 0)]


def test_running_stream_emits_alerts_immediately_and_never_updates_them(
    spark, tmp_path, store
):
    write_feed_batch(
        tmp_path, "staging_clima", make_weather_reading("2019-01-01T15:00", 28)
    )
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/staging_clima.parquet", "staging_clima"
    )
    query = flows.threshold_alerts(stream_df).start(store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        [heat_alert] = values(store.latest()["threshold_alerts"])
        write_feed_batch(
            tmp_path,
            "staging_clima",
            make_weather_reading(temperature=35),
            make_weather_reading(temperature=10),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    cold_alert = (heat_alert[0], "frio", datetime(2019, 1, 1, 12), 10)
    assert values(store.latest()["threshold_alerts"]) == [heat_alert, cold_alert]


@pytest.mark.parametrize(
    "flow, left", [(flows.rain_events, 2), (flows.threshold_alerts, 4)]
)
def test_running_stream_vacuums_only_its_own_superseded_tables(
    spark, tmp_path, store, flow, left
):
    store.publish_copy({"earlier": spark.range(1)})
    store.publish_copy({"earlier": spark.range(2)})
    (tmp_path / "staging_clima.parquet").mkdir()
    stream_flow = flow(
        read_parquet_stream(
            spark, str(tmp_path / "staging_clima.parquet"), "staging_clima"
        )
    )
    with settings(spark, {RETAINED_RELEASES: "1"}):
        query = stream_flow.start(store, every="0 seconds")
    try:
        for day in range(1, 5):
            hot_rainy_reading = make_weather_reading(
                f"2019-01-0{day}T12:00", temperature=35, rain=1
            )
            write_feed_batch(tmp_path, "staging_clima", hot_rainy_reading)
            query.processAllAvailable()
    finally:
        query.stop()
    assert len(store.files.names(store.data_path())) == 2 + left
    assert store.release(1)["earlier"].count() == 1
    assert [store.release(number)[stream_flow.name].count() for number in (5, 6)] == [
        3,
        4,
    ]


def test_stream_rejects_mismatch_between_tables_and_checkpoint(spark, store):
    batch_df = frame(spark, "staging_clima", [make_weather_reading()])
    flow = flows.threshold_alerts(batch_df)
    flow.commit(store, batch_df, batch_id=0)
    with pytest.raises(ProgressMismatchError, match="batch 5 is next"):
        flow.commit(store, batch_df, batch_id=5)
    with pytest.raises(ProgressMismatchError, match="is gone"):
        flow.start(store)
