from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor

from aforo.sources.store import StaleDraftError, repartition_for_write
from tests.support import values


def ids(df) -> list[int]:
    return [value for (value,) in values(df)]


def test_publish_is_atomic_and_preserves_snapshot_isolation(spark, store):
    first_release = store.publish_copy({"a": spark.range(1), "b": spark.range(1)})
    with first_release.amend() as draft:
        draft.write("a", spark.range(5, 6))
        draft.append("b", spark.range(5, 6))
        assert ids(store.latest()["a"]) == [0]
    assert [ids(df) for df in store.latest().values()] == [[5], [0, 5]]
    assert [ids(df) for df in first_release.values()] == [[0], [0]]


def test_failed_or_empty_draft_leaves_no_files(spark, store):
    store.publish_copy({"a": spark.range(1)})
    files_before = set(Path(store.root).rglob("*"))
    with pytest.raises(ZeroDivisionError), store.latest().amend() as draft:
        draft.write("a", spark.range(9))
        raise ZeroDivisionError
    with store.latest().amend() as draft:
        assert draft.append("a", spark.range(0)).rows == 0
    assert set(Path(store.root).rglob("*")) == files_before


def test_latest_returns_most_recent_release(store):
    for release_number in range(1, 20):
        with store.latest().amend() as draft:
            draft.marks["step"] = release_number
        assert (store.latest().number, store.latest().marks) == (
            release_number,
            {"step": release_number},
        )


def test_concurrent_publish_rejects_stale_draft(store):
    first_draft = store.latest().amend()
    second_draft = store.latest().amend()
    first_draft.marks["by"], second_draft.marks["by"] = "faster", "slower"
    first_draft.publish()
    with pytest.raises(StaleDraftError):
        second_draft.publish()
    assert store.latest().marks == {"by": "faster"}


def test_discarded_draft_cannot_be_published_and_is_listed_as_unused(spark, store):
    store.publish_copy({"a": spark.range(1)})
    Path(store.root, "data", "1-not the store's own").mkdir()
    abandoned_draft = store.latest().amend()
    abandoned_draft.write("a", spark.range(9))
    assert store.unused_folders() == []
    [discarded_dir] = store.discard_unpublished()
    with pytest.raises(StaleDraftError):
        abandoned_draft.publish()
    assert store.unused_folders() == [discarded_dir]
    assert store.discard_unpublished() == []


def test_draft_from_another_process_is_discarded_but_not_deleted(spark, store):
    other_draft_dir = store.data_path(f"00000001-{'0' * 32}")
    spark.range(3).write.parquet(f"{other_draft_dir}/a")
    assert store.discard_unpublished() == store.unused_folders() == [other_draft_dir]
    assert ids(spark.read.parquet(f"{other_draft_dir}/a")) == [0, 1, 2]


def test_release_reports_table_size_without_copying_data(spark, store):
    for _ in range(2):
        with store.latest().amend() as draft:
            draft.append("a", spark.range(5))
    sized_table = store.latest().measured("a")
    assert (sized_table.rows, sized_table.bytes) == (
        10,
        160,
    ) and sized_table.frame.inputFiles()


def test_partition_overwrite_preserves_files_of_other_partitions(spark, store):
    files_by_release = []
    for df in (spark.range(0, 30, 5), spark.range(21, 40, 10)):
        with store.latest().amend() as draft:
            draft.append(
                "a", repartition_for_write(df, floor(col("id") / 10)), replacing=True
            )
        files_by_release.append(
            {file for file in store.latest()["a"].inputFiles() if "part=1" in file}
        )
    assert ids(store.latest()["a"]) == [0, 5, 10, 15, 21, 31]
    assert files_by_release[0] == files_by_release[1]


def test_compaction_merges_only_small_appends(spark, store, monkeypatch):
    monkeypatch.setattr("aforo.sources.store.COMPACT_EVERY", 4)
    monkeypatch.setattr("aforo.sources.store.SMALL_FOLDER_BYTES", 10_000)
    for start, end in pairwise([0, 5000, 5001, 5002, 5003]):
        with store.latest().amend() as draft:
            draft.append("a", spark.range(start, end, numPartitions=1))
    assert len(store.latest().folders("a")) == 2
    assert set(store.release(1).folders("a")) < set(store.latest().folders("a"))
    assert ids(store.latest()["a"]) == list(range(5003))
