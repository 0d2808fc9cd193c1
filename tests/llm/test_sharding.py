import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from aforo.llm import jobs
from aforo.llm.sharding import with_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_dir,
    make_documents,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import get_query_plan, values


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def make_texts_with_duplicates() -> list[str | None]:
    """Generate texts, about a third of which are duplicates of a single text."""
    rng = random.Random(0)
    random_texts = [prose(rng, rng.randint(1, 20)) for _ in range(2000)]
    return [*EDGE_CASE_TEXTS, *random_texts, *["x" * 70] * 1000]


def assert_contiguous_positions(positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in positions)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted(positions) == expected


def test_shard_boundaries_are_within_half_a_document_of_even_split(spark):
    texts = make_texts_with_duplicates()
    rows = values(
        with_shards(
            make_documents_from_texts(spark, texts), 7, tolerance=0, part_bytes=10_000
        )
    )
    assert [row[:2] for row in rows] == list(enumerate(texts))
    assert_contiguous_positions([row[2:] for row in rows])

    boundaries = list(
        accumulate(
            sum(size(row[1]) for row in rows if row[2] == shard) for shard in range(7)
        )
    )
    for i, boundary in enumerate(boundaries, 1):
        assert abs(boundary - boundaries[-1] * i / 7) <= max(map(size, texts)) / 2


def test_assignments_depend_on_seed_but_not_partitioning_or_part_size(spark):
    corpus_df = make_documents_from_texts(spark, make_texts_with_duplicates())
    assignments = values(with_shards(corpus_df, 4, tolerance=0))
    assert (
        values(with_shards(corpus_df.repartition(5), 4, tolerance=0, part_bytes=20_000))
        == assignments
    )
    assert values(with_shards(corpus_df, 4, tolerance=0, seed=1)) != assignments


@pytest.mark.parametrize("tolerance, longest", [(0.05, ""), (0, "x" * 50)])
def test_duplicates_share_a_shard_when_balance_allows(spark, tolerance, longest):
    texts = [longest, *[f"text {i % 300}" for i in range(1500)]]
    sharded_df = with_shards(
        make_documents_from_texts(spark, texts), 7, tolerance=tolerance
    )
    shards_by_text = defaultdict(set)
    for text, shard in values(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_shuffles_once_and_splits_large_shards_across_tasks(spark, tmp_path):
    data_dir = write_corpus_dir(
        tmp_path, documents=enumerate(make_texts_with_duplicates())
    )
    sharded_df = with_shards(
        jobs.read_table(spark, data_dir, "documents"), 2, part_bytes=25_000
    )
    assert get_query_plan(sharded_df).count(") Exchange") == 1
    partition_sizes_df = sharded_df.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("text"))
    )
    assert max(num_bytes for _, num_bytes in values(partition_sizes_df)) < 1.4 * 25_000

    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=1/part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_small_input_with_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [(None, None), (None, "a" * 100_000), (1, "b"), (1, "b")]
    sharded_df = with_shards(
        with_conflicting_columns(make_documents(spark, rows), "shard", "_key", "_part"),
        5,
    )
    expected = [(*row, "mine", "mine") for row in rows]
    assert values(sharded_df, "doc_id", "text", "_key", "_part") == expected
    assert_contiguous_positions(values(sharded_df, "shard", "slot"))


def test_job_round_trips_all_texts_through_shards(spark, tmp_path):
    texts = make_texts_with_duplicates()
    result_df = jobs.balanced_shards(
        spark, write_corpus_dir(tmp_path, documents=enumerate(texts))
    )
    assert values(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, size(text), zlib.crc32((text or "").encode()), "bytes", None)
        for doc_id, text in enumerate(texts)
    ]
    assert_contiguous_positions(values(result_df, "shard", "slot"))
    assert values(result_df.select("shard").distinct()) == list(zip(range(16)))
