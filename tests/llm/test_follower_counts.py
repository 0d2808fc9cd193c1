import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import xxhash64

from aforo.llm.bloom import BloomFilter
from aforo.llm.context_tree import Tokens
from aforo.llm.follower_counts import build_context_nodes, followers, count_tokens
from aforo.llm.hash_index import HashIndex
from aforo.llm.words import WHITE_SPACE, hash_words
from aforo.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_from_texts, spaced_words
from tests.support import settings


def test_hashes_are_equal_only_for_equal_words():
    words = [
        "a" * length + suffix
        for length in range(40)
        for suffix in ("a", "A", "b", "\0", "é")
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(words), *words]
    hashes, offsets = hash_words(pa.array(["sliced off", *texts])[1:], WHITE_SPACE)
    assert np.diff(offsets).tolist() == [len(spaced_words(text)) for text in texts]
    tokens = [word for text in texts for word in spaced_words(text)]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_bloom_filter_has_no_false_negatives_even_when_size_limited(spark):
    df = spark.range(4000).select("id", xxhash64("id").alias("key"))
    hashes = df.toArrow().sort_by("id")["key"].to_numpy()
    default_filter = BloomFilter.of(df.filter("id < 2000"), "key")
    with settings(spark, {BROADCAST_BYTES: "64"}):
        small_filter = BloomFilter.of(df.filter("id < 2000"), "key")
    assert (
        default_filter.admits(hashes[:2000]).all()
        and default_filter.admits(hashes[2000:]).mean() < 0.05
    )
    assert small_filter.admits(hashes[:2000]).all() and small_filter.cells.nbytes <= 64


def test_hash_index_lookup_is_exact_despite_bucket_collisions():
    query_hashes = np.array([-(2**63), *range(-40, 40), 2**62, 2**63 - 1])
    for indexed_hashes in (query_hashes[:0], query_hashes[1::3], query_hashes):
        positions = {value: i for i, value in enumerate(indexed_hashes)}
        actual = HashIndex.of(indexed_hashes).places(query_hashes)
        assert actual.tolist() == [positions.get(value, -1) for value in query_hashes]


def test_counts_are_fully_aggregated_across_tasks_batches_and_lanes(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"{60 ** rng.random():.0f}" for _ in range(30)) for _ in range(60)
    ]
    docs_df = make_documents_from_texts(spark, texts).repartition(5)
    candidates_df = count_tokens(docs_df).toDF("context", "total")
    small_batch_conf = {
        ROWS_PER_TASK: "50",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with settings(spark, small_batch_conf):
        nodes_df = build_context_nodes(docs_df, 1, candidates_df, 1)
        assert nodes_df.filter("lane > 1").count()
        actual = followers(nodes_df).select("context", "token", "uses").collect()
    hashes = Tokens.of(pa.array(texts)).hashes.tolist()
    expected = Counter(pairwise([hashes[-1], *hashes]))
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
