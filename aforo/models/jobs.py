"""Jobs that fit models to a data directory's feeds. Evaluations go to ``out`` or a new directory."""

import json
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aforo.models import effects, forecast, regression, segments, tiers
from aforo.plans import inputs
from aforo.runtime import resolve_output_dir
from aforo.schema import LOCATION
from aforo.sources.files import Files
from aforo.sources.sinks import write_table
from aforo.sources.tables import read_consumption

log = logging.getLogger(__name__)


def consumption_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress consumption per account on temperature, humidity and rain for each tier."""
    facts = inputs.read_facts(spark, data_dir)
    return regression.fit_weather_regression(
        facts, inputs.read_weather_predictors(spark, data_dir), "indice_des"
    )


def neighbourhood_heat_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each neighbourhood's change in per-account consumption per degree."""
    facts = inputs.read_facts(spark, data_dir)
    return regression.fit_heat_sensitivity(
        facts, inputs.read_weather_predictors(spark, data_dir)
    )


def location_period_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed consumption with that expected from neighbourhood and period effects."""
    return effects.compute_expected_consumption(inputs.read_facts(spark, data_dir))


def neighbourhood_segments(
    spark: SparkSession, data_dir: str, count: int = 4
) -> DataFrame:
    """Cluster neighbourhoods by their shares of domestic, non-domestic and mixed consumption."""
    return segments.with_segment(
        segments.compute_usage_shares(inputs.read_facts(spark, data_dir)), count
    )


def tier_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict tiers for unlabelled records and evaluate the model on the held-out latest year."""
    records = tiers.with_split(read_consumption(spark, data_dir))
    model = tiers.TierModel.fit(records.filter("split = 'train'"))
    output_cols = [
        "fecha_referencia",
        *LOCATION,
        "consumo_total",
        "consumo_prom",
        "indice_des",
    ]
    predictions = model.predict(records.filter("split != 'train'"))
    predictions = predictions.select("split", *output_cols, "predicted")
    return _write_predictions_and_metrics(
        predictions, tiers.accuracy_metrics(model), resolve_output_dir(spark, out)
    )


def neighbourhood_demand_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Forecast each neighbourhood's consumption per account for the held-out latest year."""
    forecasts = forecast.backtest(
        inputs.read_facts(spark, data_dir),
        inputs.read_weather_predictors(spark, data_dir),
    )
    return _write_predictions_and_metrics(
        forecasts, forecast.error_metrics(), resolve_output_dir(spark, out)
    )


def _write_predictions_and_metrics(
    predictions: DataFrame, metrics: list[Column], out: str
) -> DataFrame:
    """Write the predictions and a JSON report of the ``metrics`` observed during the write."""
    observation = Observation()
    written_df = write_table(
        predictions.observe(observation, *metrics), f"{out}/predictions"
    )
    report = json.dumps(observation.get)
    Files(predictions.sparkSession, out).write_text(f"{out}/evaluation.json", report)
    log.info("held-out evaluation in %s: %s", out, report)
    return written_df
