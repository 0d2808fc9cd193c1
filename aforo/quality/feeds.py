"""Checks for issues a load does not report: rejected rows, inconsistencies, duplicates and gaps."""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from aforo.functions.calendar import (
    period_label_from_index,
    period_index,
    period_from_date,
)
from aforo.operators.frames import filter_not_null, labels, union_by_name
from aforo.operators.joins import lookup_join
from aforo.plans import sites, weather
from aforo.schema import MEASURES, PERIOD, POSITION, SITE, USAGE_TYPES

LOADED = "loaded"

# Allowed difference, in cubic metres, between a total and the sum of its usage types.
TOTAL_TOLERANCE = Decimal("0.01")

# Inclusive (min, max) bounds for a working station's readings, in degrees Celsius, percent and mm.
PLAUSIBLE_RANGES = {
    "temperatura": (-40, 60),
    "humedad_relativa": (0, 100),
    "lluvia": (0, 500),
}


class LoadCriteria(NamedTuple):
    """A feed's required columns, keyed by rejection reason, and the amount column to reconcile."""

    needs: dict[str, str]
    amount: str


LOAD_CRITERIA = {
    "consumo": LoadCriteria(
        {
            "no_date": "fecha_referencia",
            "no_borough": "alcaldia",
            "no_neighbourhood": "colonia",
            "no_tier": "indice_des",
        },
        "consumo_total",
    ),
    "clima": LoadCriteria({"no_date": "fecha_hora"}, "lluvia"),
}


def find_rejected_rows(feed_name: str, df: DataFrame) -> DataFrame:
    """Return the rows a load rejects, with the first applicable reason as ``outcome``."""
    required_cols = LOAD_CRITERIA[feed_name].needs
    outcome = coalesce(
        *[when(isnull(name), reason) for reason, name in required_cols.items()]
    )
    is_rejected = " OR ".join(f"{name} IS NULL" for name in required_cols.values())
    return df.filter(is_rejected).withColumn("outcome", outcome)


def reconcile_feeds(
    staged: Mapping[str, DataFrame], quarantined: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count and total amount per feed and outcome, including outcomes with no rows.

    Loaded rows are counted from ``staged`` and rejected rows from ``quarantined``, so the counts
    reconcile only if every row from `find_rejected_rows` was actually quarantined.
    """
    outcome_dfs, outcomes = [], []
    for feed_name, df in staged.items():
        required_cols, amount_col = LOAD_CRITERIA[feed_name]
        loaded_df = filter_not_null(df, list(required_cols.values())).withColumn(
            "outcome", lit(LOADED)
        )
        columns = [
            f"'{feed_name}' AS feed",
            "outcome",
            "true AS staged",
            f"{amount_col} AS amount",
        ]
        outcome_dfs += [
            loaded_df.selectExpr(columns),
            quarantined[feed_name].selectExpr(columns),
        ]
        outcomes += [(feed_name, outcome) for outcome in [*required_cols, LOADED]]
    return (
        union_by_name(
            [
                *outcome_dfs,
                labels(outcome_dfs[0].sparkSession, outcomes, ["feed", "outcome"]),
            ]
        )
        .groupBy("feed", "outcome")
        .agg(count("staged").alias("registros"), F.sum("amount").alias("amount"))
    )


def count_inconsistencies(feed: DataFrame) -> DataFrame:
    """Count records per borough with a wrong period, a mismatched total or a negative measure."""
    expected = period_from_date("fecha_referencia")
    wrong_period = (col("anio") != expected["anio"]) | (
        col("bimestre") != expected["bimestre"]
    )
    usage_cols = [f"consumo_total_{usage_type}" for usage_type in USAGE_TYPES]
    residual_expr = " - ".join(
        ["consumo_total", *[f"coalesce({name}, 0)" for name in usage_cols]]
    )
    mismatch = isnotnull(coalesce(*usage_cols)) & (
        F.abs(expr(residual_expr)) > TOTAL_TOLERANCE
    )
    return feed.groupBy("alcaldia").agg(
        count("*").alias("registros"),
        count_if(wrong_period).alias("wrong_period"),
        count_if(mismatch).alias("total_mismatch"),
        count_if(least(*MEASURES) < 0).alias("negative"),
    )


def find_duplicate_reports(facts: DataFrame) -> DataFrame:
    """Find sites with multiple facts in a period and the excess consumption they add to totals.

    ``versions`` counts distinct sets of measures, so 1 means exact duplicates. Duplicates are rare,
    so only key hashes are shuffled at first, to find candidates before comparing measures.
    """
    report_key = [*SITE, *PERIOD]
    hashed_df = filter_not_null(facts, POSITION).withColumn(
        "report_hash", xxhash64(*report_key)
    )
    candidates_df = (
        hashed_df.groupBy("report_hash").count().filter("count > 1").drop("count")
    )
    versions_df = (
        lookup_join(hashed_df, candidates_df, ["report_hash"], "left_semi")
        .groupBy(*report_key, *MEASURES)
        .agg(count("*").alias("copies"), F.sum("consumo_total").alias("water"))
    )
    # Cast to precision 37 first, as subtracting at precision 38 would lose the tenth decimal place.
    excess = F.sum("water").cast("decimal(37, 10)") - F.max("consumo_total")
    return (
        versions_df.groupBy(*report_key)
        .agg(
            F.sum("copies").alias("registros"),
            count("*").alias("versions"),
            excess.alias("excess"),
        )
        .filter("registros > 1")
    )


def find_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find runs of missing periods between a site's reports, where totals are understated.

    Each site is aggregated map-side to a set of periods, whose size is bounded by the date range.
    """
    period_pairs_expr = "transform(seen, (back, no) -> named_struct('last', get(seen, no - 1), 'back', back))"
    return sites.decode_site_keys(
        sites.encode_site_keys(facts)
        .groupBy(*sites.ENCODED_SITE_KEY)
        .agg(sort_array(collect_set(period_index())).alias("seen"))
        .selectExpr(*SITE, f"inline({period_pairs_expr})")
        .filter("back - last > 1")
        .select(
            *SITE,
            period_label_from_index("last").alias("last_seen"),
            period_label_from_index("back").alias("back_in"),
            expr("back - last - 1 AS missed"),
        )
    )


def audit_weather_readings(feed: DataFrame) -> DataFrame:
    """Find days with invalid or duplicate readings, which a load does not filter out.

    ``implausible`` counts readings with an out-of-range value, ``repeated`` counts extra readings
    for the same timestamp, and ``conflicting`` counts timestamps reported with different values.
    """
    out_of_range = " OR ".join(
        f"{name} NOT BETWEEN {low} AND {high}"
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    )
    has_conflict = " OR ".join(
        f"min({name}) < max({name})" for name in PLAUSIBLE_RANGES
    )
    return (
        weather.prepare_readings(feed)
        .groupBy("fecha", "fecha_hora")
        .agg(
            expr("count(*) AS copies"),
            expr(f"count_if({out_of_range}) AS implausible"),
            expr(f"{has_conflict} AS disputed"),
        )
        .groupBy("fecha")
        .agg(
            expr("sum(copies) AS lecturas"),
            expr("sum(implausible) AS implausible"),
            expr("sum(copies - 1) AS repeated"),
            expr("count_if(disputed) AS conflicting"),
        )
        .filter("implausible > 0 OR repeated > 0")
    )


def weather_gaps(daily_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Find gaps between days with temperature data and count the consumption facts in each gap.

    Both inputs are aggregated to one row per date, so the window size is bounded by the date
    range. A running count of facts avoids a range join.
    """
    date_window = Window.orderBy("fecha")
    covered_df = filter_not_null(daily_df, ["temp_maxima"]).selectExpr(
        "fecha", "true AS covered"
    )
    calendar_df = (
        union_by_name([covered_df, facts.selectExpr("fecha", "true AS fact")])
        .groupBy("fecha")
        .agg(bool_or("covered").alias("covered"), count("fact").alias("facts"))
    )
    return (
        calendar_df.withColumn(
            "so_far", F.sum(expr("IF(covered, 0, facts)")).over(date_window)
        )
        .filter("covered")
        .select(
            date_add(lag("fecha").over(date_window), 1).alias("first_day"),
            date_sub("fecha", 1).alias("last_day"),
            (datediff("fecha", lag("fecha").over(date_window)) - 1).alias("dias"),
            (col("so_far") - lag("so_far").over(date_window)).alias("consumption_rows"),
        )
        .filter("dias > 0")
    )
