import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from aforo.functions.decimals import mean, divide_rounded
from aforo.functions.lookup import lookup
from aforo.functions.statistics import pearson
from aforo.functions.text import format_measure
from aforo.schema import MEASURE, REPORTED
from tests.support import table, values


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(int(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value >= 0 else -magnitude


@pytest.mark.parametrize("kind", [REPORTED, MEASURE])
def test_division_rounds_once_half_away_from_zero(spark, kind):
    rng = random.Random(0)
    half_unit = Decimal(5).scaleb(-kind.scale - 1)
    epsilon = Decimal("1e-10")
    cases = [
        (sign * ((integer_part + half_unit) * count + offset * epsilon), count)
        for count in [2, 6, 100_002, 3 * 10**12]
        for integer_part in [0, rng.randrange(1000)]
        for offset in (-1, 0, 1)
        for sign in (-1, 1)
    ]
    df = table(spark, cases, "total decimal(38, 10), n long")
    for total, count, result in values(df, "*", divide_rounded("total", "n", kind)):
        assert Fraction(result) == round_half_away_from_zero(
            Fraction(total) / count, kind.scale
        )


def test_mean_ignores_nulls_and_returns_null_for_all_null_group(spark):
    df = table(
        spark, [("a", 1), ("a", 2), ("a", None), ("b", None)], "key string, x int"
    )
    assert values(df.groupBy("key").agg(mean("x"))) == [
        ("a", Decimal("1.5")),
        ("b", None),
    ]


def test_pearson_is_null_unless_both_columns_vary_over_non_null_pairs(spark):
    series = {
        "constant": [(0.1, float(y)) for y in range(30)],
        "constant where paired": [(1.0, 1.0), (1.0, 2.0), (5.0, None)],
        "falling": [(1.0, 3.0), (2.0, 1.0), (None, 9.0)],
        "single": [(1.0, 1.0)],
    }
    rows = [(name, *pair) for name, points in series.items() for pair in points]
    df = table(spark, rows, "name string, x double, y double").repartition(4)
    actual = dict(values(df.groupBy("name").agg(pearson("x", "y"))))
    assert actual == dict.fromkeys(series) | {"falling": pytest.approx(-1)}


def test_format_measure_groups_thousands_strips_trailing_zeros_and_keeps_sign(spark):
    expected = {
        "1234567.50": ("1,234,568", "1,234,567.5 mm"),
        "2.50": ("3", "2.5 mm"),
        "100.00": ("100", "100 mm"),
        "-0.30": ("-0", "-0.3 mm"),
        "-999.50": ("-1,000", "-999.5 mm"),
        "123456789012345678.91": (
            "123,456,789,012,345,679",
            "123,456,789,012,345,678.91 mm",
        ),
        None: ("0", "0 mm"),
    }
    decimal_expr = "cast(text AS decimal(38, 2))"
    df = table(spark, zip(expected), "text string")
    actual = values(
        df, "text", format_measure(decimal_expr), format_measure(decimal_expr, 2, "mm")
    )
    assert {text: tuple(formatted) for text, *formatted in actual} == expected


def test_lookup_returns_null_for_missing_keys(spark):
    result_df = spark.range(3, 9).select(
        "id", lookup({5: 0.5, 7: 1e-30}, col("id").cast("int"))
    )
    assert [value for _, value in values(result_df)] == [
        None,
        None,
        0.5,
        None,
        1e-30,
        None,
    ]
