import random
import statistics
from itertools import accumulate

from pyspark.sql.functions import col, desc

from aforo.operators.medians import with_group_median
from aforo.operators.ordering import with_row_number, with_running_total, top_k
from tests.support import table, values


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    groups = ["heavy"] * 150 + [None] * 60 + [f"g{i // 4}" for i in range(41)]
    return [
        (group, rng.randrange(-5, 20), row_id) for row_id, group in enumerate(groups)
    ]


def test_running_totals_and_ranks(spark, either_route):
    rows = make_skewed_rows()
    df = table(spark, rows, "key string, x int, serial int")
    order_by = [desc("x"), "serial"]
    totals = dict(
        values(
            with_running_total(df, ["key"], order_by, col("x"), "sum"), "serial", "sum"
        )
    )
    ranks = dict(values(with_row_number(df, [], order_by, "rank"), "serial", "rank"))

    rows.sort(key=lambda row: (-row[1], row[2]))
    assert [ranks[row_id] for _, _, row_id in rows] == list(range(1, len(rows) + 1))
    for group in {row[0] for row in rows}:
        _, weights, row_ids = zip(*[row for row in rows if row[0] == group])
        assert [totals[row_id] for row_id in row_ids] == list(accumulate(weights))


def test_top_k_keeps_all_rows_of_groups_smaller_than_k(spark):
    df = table(spark, [("a", 3), ("a", 1), ("a", 2), (None, 9)], "key string, x int")
    result_df = top_k(df, ["key"], ["x"], 2, "position")
    assert values(result_df) == [(None, 9, 1), ("a", 1, 1), ("a", 2, 2)]


def test_group_medians(spark, either_route):
    rows = [row for row in make_skewed_rows() if row[0]]
    result_df = with_group_median(
        table(spark, rows, "key string, x int, serial int"), ["key"], "x"
    )
    assert values(result_df, "key", "x", "serial") == sorted(rows)
    for group, size, twice_median in set(
        values(result_df, "key", "group_size", "twice_median")
    ):
        group_values = [x for key, x, _ in rows if key == group]
        assert (size, twice_median) == (
            len(group_values),
            2 * statistics.median(group_values),
        )
