"""Site-level consumption analyses. A site is identified only by its location and coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lead,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from aforo.functions.calendar import period_from_index, period_index
from aforo.functions.decimals import ratio
from aforo.operators.checkpoints import checkpoint_with_metrics
from aforo.operators.frames import filter_not_null, union_by_name
from aforo.operators.medians import with_group_median
from aforo.schema import LOCATION, MEASURE, PERIOD, POSITION, SITE, TEXT

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors away.
HLL_LG_CONFIG_K = 14

ENCODED_SITE_KEY = ["site_hash", *SITE]


def detect_spikes(facts: DataFrame, factor: int = 3, min_facts: int = 6) -> DataFrame:
    """Return facts above ``factor`` times their site's exact median (likely leaks or misreadings).

    Sites with fewer than ``min_facts`` non-null totals or without a positive median are skipped.
    """
    output_cols = [*SITE, "fecha", "consumo_total"]
    metered_df = encode_site_keys(
        filter_not_null(facts, ["consumo_total"]).select(output_cols)
    )
    return decode_site_keys(
        with_group_median(metered_df, ENCODED_SITE_KEY, "consumo_total")
        .filter(f"group_size >= {min_facts} AND twice_median > 0")
        .filter(f"consumo_total * 2 > twice_median * {factor}")
        .selectExpr(*output_cols, "double(twice_median) / 2 AS site_median")
        .withColumn("ratio", ratio("consumo_total", "site_median"))
    )


def estimate_distinct_sites(facts: DataFrame) -> DataFrame:
    """Estimate distinct site and location counts per period, per year and overall.

    Facts are scanned once to build per-period HyperLogLog sketches, which are then rolled up.
    """
    has_coordinates = isnotnull("latitud") & isnotnull("longitud")
    sketches_df = facts.groupBy(*PERIOD).agg(
        count("*").alias("registros"),
        hll_sketch_agg(when(has_coordinates, xxhash64(*SITE)), HLL_LG_CONFIG_K).alias(
            "sites"
        ),
        hll_sketch_agg(xxhash64(*LOCATION), HLL_LG_CONFIG_K).alias("locations"),
    )
    rollup_df = sketches_df.selectExpr(
        "stack(3, anio, bimestre, anio, NULL, NULL, NULL) AS (anio, bimestre)",
        "registros",
        "sites",
        "locations",
    )
    grand_total_placeholder_df = facts.sparkSession.range(
        0, 1, numPartitions=1
    ).select()
    return (
        union_by_name([rollup_df, grand_total_placeholder_df])
        .groupBy(*PERIOD)
        .agg(
            zeroifnull(F.sum("registros")).alias("registros"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("sites"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("locations"),
        )
    )


def build_tier_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of site tiers, with each version valid until the next starts.

    A site's tier on a date is the most frequent tier among its facts. Facts are counted first, so
    the windows process one row per site, date and tier, and all windows share one shuffle.
    """
    site_window = Window.partitionBy(*ENCODED_SITE_KEY)
    frequency_window = site_window.orderBy("fecha", desc("count"), "indice_des")
    date_window = site_window.orderBy("fecha")
    return decode_site_keys(
        encode_site_keys(facts)
        .groupBy(*ENCODED_SITE_KEY, "fecha", "indice_des")
        .count()
        .withColumn("previous", lag("fecha").over(frequency_window))
        .filter("fecha IS DISTINCT FROM previous")
        .withColumn("previous", lag("indice_des").over(date_window))
        .filter("indice_des IS DISTINCT FROM previous")
        .select(
            *SITE,
            row_number().over(date_window).alias("version_no"),
            "indice_des",
            col("fecha").alias("valid_from"),
            lead("fecha").over(date_window).alias("valid_to"),
        )
    )


def compute_change_breakdown(facts: DataFrame) -> DataFrame:
    """Split each borough's period-over-period change by continuing, entering and exiting sites.

    Each fact is emitted as ``now`` in its own period and as ``before`` in the next, so one
    aggregation replaces a self-join. A borough's facts without coordinates share a null site key.
    """
    site_key = F.expr("concat(latitud, ' ', longitud, ' ', colonia) AS site")
    stack_expr = "stack(2, own, consumo_total, NULL, own + 1, NULL, consumo_total)"
    site_changes_df = (
        facts.select("alcaldia", site_key, period_index().alias("own"), "consumo_total")
        .selectExpr("alcaldia", "site", f"{stack_expr} AS (period, now, before)")
        .groupBy("alcaldia", "site", "period")
        .agg(
            F.expr("sum(now) AS now"),
            F.expr("sum(before) AS before"),
            F.expr("sum(coalesce(now, -before)) AS change"),
        )
    )
    continuing_filter, entered_filter, exited_filter = (
        f"FILTER (WHERE site IS NOT NULL AND {condition})"
        for condition in (
            "now IS NOT NULL AND before IS NOT NULL",
            "before IS NULL",
            "now IS NULL",
        )
    )
    metrics = {
        "sites_continuing": f"count(*) {continuing_filter}",
        "sites_entered": f"count(now) {entered_filter}",
        "sites_left": f"count(before) {exited_filter}",
        "previous_total": "sum(before)",
        "current_total": "sum(now)",
        "continuing_change": f"sum(change) {continuing_filter}",
        "entered_total": f"sum(now) {entered_filter}",
        "left_total": f"sum(before) {exited_filter}",
        "unlocated_change": "sum(change) FILTER (WHERE site IS NULL)",
    }
    totals_df = site_changes_df.groupBy("alcaldia", "period").agg(
        *[F.expr(f"coalesce({expr}, 0) AS {name}") for name, expr in metrics.items()]
    )
    # Exclude the first period (no baseline) and the extra one generated past the end of the data.
    totals_df, (min_period, max_period) = checkpoint_with_metrics(
        totals_df, F.min("period"), F.max("period")
    )
    return (
        totals_df.filter(~col("period").isin(min_period, max_period))
        .withColumns(period_from_index("period"))
        .select("alcaldia", *PERIOD, *metrics)
    )


def encode_site_keys(facts: DataFrame) -> DataFrame:
    """Drop facts without coordinates and encode the site key for faster shuffles and sorts.

    Wide decimals are slow to copy and compare, so coordinates are cast to strings and the key
    starts with a hash column that resolves most comparisons.
    """
    string_casts = {name: col(name).cast(TEXT) for name in POSITION}
    return (
        filter_not_null(facts, POSITION)
        .withColumns(string_casts)
        .withColumn("site_hash", xxhash64(*SITE))
    )


def decode_site_keys(df: DataFrame) -> DataFrame:
    """Cast coordinates encoded by `encode_site_keys` back to decimals."""
    return df.withColumns({name: col(name).cast(MEASURE) for name in POSITION})
