import pytest
from pyspark.sql.functions import spark_partition_id

from aforo.operators.checkpoints import measured
from aforo.operators.frames import labels
from aforo.operators.joins import lookup_join, cross_join
from aforo.operators.merge import find_new_rows, upsert, with_surrogate_ids
from aforo.runtime import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import LOW_THRESHOLD_CONF, get_query_plan, settings, table, values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_route, how):
    df = spark.range(0, 300, 1, 6).selectExpr(
        "IF(id < 150, 7, nullif(id, 151)) AS key", "1 AS x"
    )
    lookup_df = table(
        spark, [(7, "a"), (7, "b"), (200, "c"), (None, "d")], "key long, name string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


def test_lookup_join_preserves_conflicting_and_dotted_column_names(spark, either_route):
    names = ["_salt", "_PARTS", "_key_hash", "a.b"]
    df = spark.range(50).selectExpr(
        "7L AS id", *[f"'mine' AS `{name}`" for name in names]
    )
    joined_df = lookup_join(
        df, spark.range(10).selectExpr("id", "-id AS __salt"), ["id"]
    )
    assert joined_df.columns == ["id", *names, "__salt"]
    assert values(joined_df) == [(7, *["mine"] * 4, -7)] * 50


def test_array_size_estimate_includes_elements(spark):
    arrays_df = table(
        spark, [([["é", None], []],), (None,)], "words array<array<string>>"
    )
    assert measured(arrays_df).bytes == (16 + (16 + 18 + 16) + 16) + 16


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup = measured(
        spark.range(10).selectExpr("id", "struct(repeat('é', 500)) AS wide")
    )
    assert (lookup.rows, lookup.bytes) == (10, 10 * (16 + 16 + 1000))
    for threshold, should_broadcast in [
        (lookup.bytes, True),
        (lookup.bytes - 1, False),
    ]:
        with settings(spark, {BROADCAST_BYTES: str(threshold)}):
            plan = get_query_plan(lookup_join(spark.range(100), lookup, ["id"]))
        assert ("SortMergeJoin" not in plan) == should_broadcast


def test_shuffle_lookup_join_spreads_skewed_key_across_partitions(spark):
    with settings(spark, LOW_THRESHOLD_CONF | {"spark.sql.shuffle.partitions": "16"}):
        df = spark.range(0, 1600, 1, 16).selectExpr("7L AS id")
        partition_sizes_df = (
            lookup_join(df, spark.range(10), ["id"])
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in values(partition_sizes_df)]
    assert sum(sizes) == 1600 and max(sizes) <= 400


def max_partition_size(df) -> int:
    return max(size for _, size in values(df.groupBy(spark_partition_id()).count()))


@pytest.mark.parametrize("left, right", [(50, 11), (3, 400), (400, 3)])
def test_cross_join_returns_each_pair_once_with_bounded_partition_size(
    spark, either_route, left, right
):
    with settings(spark, {ROWS_PER_TASK: "100"}):
        joined_df = cross_join(
            spark.range(0, left, 1, 1).toDF("a"), spark.range(right).toDF("b")
        )
        assert values(joined_df, "a", "b") == [
            (a, b) for a in range(left) for b in range(right)
        ]
        assert max_partition_size(joined_df) <= 200


def test_grouped_cross_join_spreads_skewed_key_across_partitions(spark, either_route):
    left_df, right_df = (
        spark.range(0, size, 1, 1).selectExpr(f"id AS {name}", "int(id = 0) AS key")
        for name, size in [("a", 60), ("b", 20)]
    )
    with settings(spark, {ROWS_PER_TASK: "100"}):
        joined_df = cross_join(left_df, right_df, within="key")
        assert values(joined_df, "a", "b") == values(
            left_df.join(right_df, "key"), "a", "b"
        )
        assert max_partition_size(joined_df) <= 200


def test_find_new_rows_ignores_duplicate_and_null_target_keys(spark):
    target_df = table(spark, [("a",), ("a",), (None,)], "key string")
    source_df = table(spark, [(1, "a"), (2, "A"), (3, "")], "x int, key string")
    assert values(find_new_rows(target_df, source_df, ["key"])) == [(2, "A"), (3, "")]


def test_upsert_replaces_values_even_with_null_and_keeps_ids(spark):
    target_df = table(spark, [("a", 10, 1), ("b", 20, 2)], "key string, id int, x int")
    source_df = table(spark, [("b", None), ("c", 3)], "key string, x int")
    assert values(upsert(target_df, source_df, ["key"])) == [
        ("a", 10, "kept", 1),
        ("b", 20, "updated", None),
        ("c", None, "inserted", 3),
    ]


def test_surrogate_ids_are_unique_and_raise_on_overflow(spark):
    df = spark.range(0, 40, 1, 4)
    ids = [
        surrogate_id
        for surrogate_id, _ in values(with_surrogate_ids(df, "fresh", above=2**40))
    ]
    assert len(set(ids)) == 40 and min(ids) > 2**40
    with pytest.raises(Exception, match="run out"):
        with_surrogate_ids(df, "fresh", above=2**63 - 5).collect()


def test_create_literal_df_preserves_special_characters_and_nulls(spark):
    rows = [(1, "it's"), (2, "back\\slash"), (3, None)]
    assert values(labels(spark, rows, ["no", "text"])) == rows
