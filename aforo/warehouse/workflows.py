"""End-to-end jobs that load warehouses and report on them. All output is written under ``out``."""

from pyspark.sql import DataFrame, SparkSession

from aforo.dashboard import jobs as dashboard
from aforo.dashboard import maps
from aforo.dashboard.filters import ALL_PERIODS
from aforo.dashboard.panels import TOP_DEFAULT
from aforo.plans import star
from aforo.quality.jobs import warehouse_validation_report
from aforo.runtime import run_concurrently, resolve_output_dir
from aforo.sources.csv import NULL_TOKEN
from aforo.sources.deliveries import staged_deliveries
from aforo.sources.sinks import write_tables
from aforo.sources.store import Store
from aforo.sources.tables import read_consumption, read_table, read_weather
from aforo.warehouse import jobs, loading


def load_warehouse_and_validate_map(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    side_dir: str | None = None,
    filtro: int = ALL_PERIODS,
    limit: int = TOP_DEFAULT,
    weather_null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Load the CSV files, write warehouse reports and return the status of each expected borough.

    The warehouse is written to ``out``. Its ``reports/<release>`` folder holds the validation
    report, the map layer, the top ``limit`` boroughs and the period report, the last two filtered
    by ``filtro``. The expected boroughs and map files are read from ``side_dir``, which defaults to
    ``data_dir``.
    """
    root = resolve_output_dir(spark, out)
    side_dir = side_dir or data_dir
    jobs.warehouse_load(spark, data_dir, root, weather_null_token)
    release = Store(spark, root).latest()
    reports = {
        "validation": warehouse_validation_report(spark, root, side_dir),
        "map_layer": dashboard.consumption_map_layer(spark, root, side_dir=side_dir),
        "top_boroughs": dashboard.largest_boroughs(spark, root, limit, filtro),
        "period_report": dashboard.period_report(spark, root, filtro),
    }
    map_layer_df = write_tables(reports, f"{root}/reports/{release.number:08d}")[
        "map_layer"
    ]
    expected_df = read_table(spark, side_dir, "alcaldias_mapa")
    return maps.get_borough_status(
        expected_df, star.tallies(release, ["alcaldia"]), map_layer_df
    )


def warehouse_release_diff(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    weather_null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Diff a warehouse built from the staged feeds against one built from the CSV files.

    Both warehouses are built, even if empty, in the ``before`` and ``after`` folders of ``out``.
    """
    output_dir = resolve_output_dir(spark, out)
    before_store = Store(spark, f"{output_dir}/before")
    after_store = Store(spark, f"{output_dir}/after")

    def load_from_staged_feeds() -> None:
        with before_store.latest().supersede() as draft:
            loading.load_star_schema(
                draft, read_consumption(spark, data_dir), read_weather(spark, data_dir)
            )

    def load_from_csv() -> None:
        with (
            staged_deliveries(
                spark, data_dir, after_store.root, weather_null_token
            ) as feeds,
            after_store.latest().supersede() as draft,
        ):
            loading.load_star_schema(draft, *feeds)

    run_concurrently(spark, load_from_staged_feeds, load_from_csv)
    return jobs.warehouse_diff(spark, before_store.root, after_store.root)
