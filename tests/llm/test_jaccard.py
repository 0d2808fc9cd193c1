import random
from fractions import Fraction
from itertools import combinations

import pytest

from aforo.llm import fragment_join, jobs
from aforo.llm.jaccard import cluster_by_jaccard, jaccard_join, without_near_duplicates
from aforo.runtime import ROWS_PER_TASK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    make_documents,
    apply_random_edits,
    make_documents_from_texts,
    prose,
    reference_connected_components,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import settings, values


def shingles(text: str | None, width: int) -> frozenset:
    words = spaced_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(threshold) * len(set_a | set_b)
    }


def make_near_duplicate_texts() -> list[str | None]:
    """Generate variants of omitted originals, an edit chain, boilerplate-heavy texts and a long pair."""
    rng = random.Random(1)
    texts, footer, chain_text = (
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X"],
        prose(rng, 60),
        prose(rng, 80),
    )
    for length in (20, 45, 90):
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(40)
        ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [f"{prose(rng, rng.randint(1, 25))}\n{footer}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(40)]
    texts += [
        long_text := prose(rng, 30_000),
        apply_random_edits(rng, long_text, 300),
        long_text[:100_000],
    ]
    texts += [prose(rng, 50) for _ in range(20)]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, either_route):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 4) for text in texts]
    component_ids = reference_connected_components(
        len(shingle_sets), reference_similar_pairs(shingle_sets, "0.85")
    )
    clusters_df = cluster_by_jaccard(
        with_conflicting_columns(
            make_documents_from_texts(spark, texts), "size", "node", "key"
        ),
        4,
        0.85,
    )
    assert values(clusters_df) == list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids)
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    similar_pairs = reference_similar_pairs(shingle_sets, "0.6").items()
    members_df, pairs_df = jaccard_join(make_documents_from_texts(spark, texts), 3, 0.6)
    assert values(members_df) == list(enumerate(canonical_ids))
    assert values(pairs_df) == [
        (a, b, similarity)
        for (a, b), similarity in similar_pairs
        if {a, b} <= set(canonical_ids)
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[100:], words[100:184])
    ]
    assert values(
        cluster_by_jaccard(make_documents_from_texts(spark, texts), 1, 0.85),
        "doc_id",
        "component_id",
    ) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    base_text = prose(rng, 150)
    original_similar = fragment_join.FragmentJoin._similar
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) + f" end{i}"
        for i in range(1500)
    ]

    def spy_similar(join, pairs):
        pair_counts.append(pairs.count())
        return original_similar(join, pairs)

    monkeypatch.setattr(fragment_join.FragmentJoin, "_similar", spy_similar)
    with settings(spark, {ROWS_PER_TASK: "20000"}):
        clusters_df = cluster_by_jaccard(make_documents_from_texts(spark, texts))
    assert clusters_df.filter("component_id = 0").count() > 1490
    assert sum(pair_counts) < 20 * len(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, either_route):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "c"),
        (None, "d"),
        (7, None),
        (8, None),
    ]
    rows += [(9, "e"), (9, "f"), (10, "f")]
    deduplicated_df = without_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "_key", "component_id")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "_key", "component_id", "a.b"]
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (None, "d"),
        (3, "A  b"),
        (7, None),
        (8, None),
        (9, "e"),
        (9, "f"),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(make_documents_from_texts(spark, []), threshold=0)


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_reference_sql(
        jobs.ngram_jaccard_join(spark, data_dir), "jaccard_components", data_dir
    )
