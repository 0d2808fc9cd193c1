"""The checks that follow a load. They only read, and each runs whatever the others find."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from aforo.functions.names import fold_accents
from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.operators.frames import labels, union_by_name
from aforo.plans import star
from aforo.schema import CONSUMPTION_FACT, DATES, DIMENSIONS, LOCATIONS, STAR

_IS_ORPHAN = " OR ".join(f"{part.table} IS NULL" for part in DIMENSIONS)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The ``count`` of each ``tabla``, also of empty ones."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        table.select(lit(name).alias("tabla"), expr("true AS stored"))
        for name, table in tables.items()
    ]
    named = labels(spark, zip(tables), ["tabla"])
    return (
        union_by_name([*rows, named])
        .groupBy("tabla")
        .agg(count("stored").alias("count"))
    )


def find_orphan_facts(tables: star.Star) -> DataFrame:
    """The consumption facts with an id that is null or absent from its dimension.

    ``unresolved`` names those ids, separated by commas.
    """
    lacking = [when(isnull(part.table), part.id) for part in DIMENSIONS]
    return (
        star.join_dimensions_with_match_flags(tables)
        .filter(_IS_ORPHAN)
        .select(
            *STAR[CONSUMPTION_FACT].names, concat_ws(",", *lacking).alias("unresolved")
        )
    )


def count_facts_by_borough(tables: star.Star) -> DataFrame:
    """The ``facts`` and ``orphans`` of each borough, from one scan of the consumption fact.

    Facts that no report shows under a borough, for want of a date or a location, count under null.
    """
    return (
        star.join_dimensions_with_match_flags(tables, ["alcaldia"])
        .groupBy(when(col(DATES.table), col("alcaldia")).alias("alcaldia"))
        .agg(count("*").alias("facts"), count_if(expr(_IS_ORPHAN)).alias("orphans"))
    )


def find_duplicate_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """The values of ``key`` that several rows hold, with their ``count``. Nulls group together."""
    return rows.groupBy(key).count().filter("count > 1")


def find_missing_boroughs(expected: DataFrame, reporting: DataFrame) -> DataFrame:
    """The ``expected`` boroughs that no row of ``reporting`` names, but for case and accents."""
    seen = reporting.selectExpr("alcaldia AS seen").distinct()
    # With a plain equality, Spark would fold the name of every raw row just to test it for null.
    same = fold_accents("alcaldia").eqNullSafe(fold_accents("seen"))
    return expected.join(seen, same, "left_anti")


def build_report(
    tables: star.Star, names: Mapping[str, str], expected: DataFrame
) -> DataFrame:
    """All findings, one per row. ``names`` says what to call each table."""
    census, (facts, orphaned) = checkpoint_with_metrics(
        count_facts_by_borough(tables), F.sum("facts"), F.sum("orphans")
    )
    of_facts = [
        ("row_count", names[CONSUMPTION_FACT], facts or 0),
        ("orphans", None, orphaned or 0),
    ]
    dates = tables[DATES.table]
    counts = count_table_rows(
        {names[one]: tables[one] for one in STAR if one != CONSUMPTION_FACT}
    )
    repeated_dates = find_duplicate_keys(dates, DATES.key)
    repeated_locations = find_duplicate_keys(tables[LOCATIONS.table], LOCATIONS.key)
    findings = {
        "row_count": counts.toDF("item", "n"),
        "distinct_dates": dates.agg(count_distinct("fecha").alias("n")),
        "duplicate_date": repeated_dates.selectExpr(
            "string(fecha) AS item", "count AS n"
        ),
        "duplicate_location": repeated_locations.toDF("item", "subitem", "n"),
        "uncovered_borough": find_missing_boroughs(expected, census).toDF("item"),
    }
    named = [
        rows.withColumn("check_name", lit(check)) for check, rows in findings.items()
    ]
    named.append(labels(expected.sparkSession, of_facts, ["check_name", "item", "n"]))
    return union_by_name(named).select("check_name", "item", "subitem", "n")
