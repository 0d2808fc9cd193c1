"""Warehouse query layer: the four analysis views, temp view registration and control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from aforo.operators.frames import labels, union_by_name
from aforo.plans import consumption, star, summary
from aforo.schema import (
    CONSUMPTION_FACT,
    DATES,
    LOCATION,
    LOCATIONS,
    PERIOD,
    STAR,
    TIERS,
    WEATHER_FACT,
)
from aforo.sources.tables import read_warehouse

# View names that analysts use in SQL queries.
PERIOD_VIEW = "vw_consumo_clima_bimestral"
BOROUGH_VIEW = "vw_consumo_por_alcaldia"
TIER_VIEW = "vw_consumo_por_indice_desarrollo"
CORRELATION_VIEW = "vw_correlacion_clima_consumo"

# The measure column used to reconcile each fact table.
CONTROL_COLUMNS = {CONSUMPTION_FACT: "consumo_total", WEATHER_FACT: "lluvia_total"}


def build_analysis_views(tables: star.Star) -> dict[str, DataFrame]:
    """Build the four views, keyed by name. Each joins only the dimensions that it exposes."""

    def compute_period_totals_by(attribute: str) -> DataFrame:
        return consumption.compute_period_totals(
            star.tallies(tables, [*PERIOD, attribute]), attribute
        )

    period_summary_df = summary.period_summary(summary.Figures.of_star(tables, PERIOD))
    return {
        PERIOD_VIEW: period_summary_df,
        BOROUGH_VIEW: compute_period_totals_by("alcaldia"),
        TIER_VIEW: compute_period_totals_by("indice_des"),
        CORRELATION_VIEW: period_summary_df.agg(*summary.correlation_exprs()),
    }


def register(tables: star.Star) -> None:
    """Register the five tables and four views as temp views in the session.

    The temp views reflect this snapshot of the warehouse until they are registered again.
    """
    base_tables = {name: tables[name] for name in STAR}
    for name, df in (base_tables | build_analysis_views(tables)).items():
        df.createOrReplaceTempView(name)


def attach(spark: SparkSession, warehouse_dir: str) -> star.Star:
    """Read the current warehouse snapshot, `register` it in ``spark`` and return its tables."""
    tables = read_warehouse(spark, warehouse_dir)
    register(tables)
    return tables


def compute_control_totals(tables: star.Star) -> DataFrame:
    """Return each table's row count and, for fact tables, the exact consumption or rainfall sum."""
    spark = tables[CONSUMPTION_FACT].sparkSession
    table_dfs = [
        tables[name].selectExpr(
            f"'{name}' AS tabla",
            "true AS stored",
            f"{CONTROL_COLUMNS.get(name, 'NULL')} AS amount",
        )
        for name in STAR
    ]
    return (
        union_by_name([*table_dfs, labels(spark, zip(STAR), ["tabla"])])
        .groupBy("tabla")
        .agg(count("stored").alias("registros"), F.sum("amount").alias("control_sum"))
    )


def compute_location_totals(tables: star.Star) -> DataFrame:
    """Return each location's fact count, distinct date and tier counts, and total consumption."""
    id_columns = [LOCATIONS.id, DATES.id, TIERS.id]
    totals_df = (
        consumption.merge_partial_aggregates(
            consumption.tallies(tables[CONSUMPTION_FACT]), id_columns
        )
        .groupBy(LOCATIONS.id)
        .agg(
            F.sum("registros").alias("registros"),
            count_distinct(DATES.id).alias("dates"),
            count_distinct(TIERS.id).alias("tiers"),
            F.sum("total_sum").alias("consumo_total"),
        )
    )
    locations_df = tables[LOCATIONS.table].select(LOCATIONS.id, *LOCATION)
    return locations_df.join(totals_df, LOCATIONS.id, "left").fillna(
        0, ["registros", "dates", "tiers"]
    )
