"""Jobs that explore daily machine life histories and train a remaining useful life (RUL) model.

The input may contain duplicate rows for a machine and day; each is counted only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.numeric import finite
from upkeep.models.remaining_life import RemainingLifeModel, split_labelled_days
from upkeep.operators.charts import bubble_points
from upkeep.operators.correlation import pairwise_correlations, rank_correlations
from upkeep.operators.distributions import density_curves, histograms
from upkeep.operators.metrics import regression_errors
from upkeep.operators.ordering import first_distinct_rows
from upkeep.operators.scaling import measure
from upkeep.operators.splitting import split_sizes
from upkeep.operators.summaries import describe
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import DAILY_SENSORS, MACHINE_DAY
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import materialize, tidy

__all__ = [
    "explore_rul_readings",
    "first_rul_rows",
    "equipment_names",
    "fleet_snapshot_points",
    "rul_density_curve",
    "rul_correlation_matrix",
    "rank_correlation_matrix",
    "rul_holdout_split",
    "train_rul_model",
]

PREVIEW_ROWS = 5
SNAPSHOT_DAY = 30
SENSORS_AND_RUL = (*DAILY_SENSORS, "rul")


def read_machine_days(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read deduplicated daily readings, selecting only the key and `columns` before the shuffle."""
    return (
        read_table(spark, data_dir, "rul_readings")
        .select(*MACHINE_DAY, *columns)
        .distinct()
    )


def _build_preview(readings: DataFrame) -> DataFrame:
    selected = readings.select(
        "equipment_id", "equipment_name", "dia", *SENSORS_AND_RUL, "anomaly"
    )
    return first_distinct_rows(selected, MACHINE_DAY, PREVIEW_ROWS).withColumns(
        {name: finite(name) for name in DAILY_SENSORS}
    )


def _rul_density(readings: DataFrame) -> DataFrame:
    return density_curves(readings, ["rul"]).drop("column_name")


@tidy
def explore_rul_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the life histories as CSV and compute exploratory statistics.

    Writes `life_histories_csv`, `first_rows`, `rul_histogram`, `rul_density`, `correlations` and `summary`.
    Returns `summary`, which describes every numeric column.
    """
    folder = OutputFolder(spark, output_dir)
    readings = materialize(read_table(spark, data_dir, "rul_readings").distinct())
    folder.write_csv("life_histories_csv", readings)
    tables = {
        "first_rows": lambda: _build_preview(readings),
        "rul_histogram": lambda: histograms(readings, measure(readings, ["rul"])),
        "rul_density": lambda: _rul_density(readings),
        "correlations": lambda: pairwise_correlations(readings, SENSORS_AND_RUL),
        "summary": lambda: describe(
            readings, [*MACHINE_DAY, *SENSORS_AND_RUL, "anomaly"]
        ),
    }
    return folder.write_tables(tables)["summary"]


@tidy
def first_rul_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five daily readings, ordered by machine and day."""
    return _build_preview(read_table(spark, data_dir, "rul_readings"))


@tidy
def equipment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each machine's display name on its first recorded day."""
    by_equipment = read_table(spark, data_dir, "rul_readings").groupBy("equipment_id")
    return by_equipment.agg(
        F.min("dia").alias("first_dia"),
        F.min_by("equipment_name", "dia").alias("equipment_name"),
    )


@tidy
def fleet_snapshot_points(
    spark: SparkSession, data_dir: str, *, day: int = SNAPSHOT_DAY
) -> DataFrame:
    """Return bubble chart points for all machines at age `day`: temperature against log RPM, sized by flow."""
    readings = read_machine_days(
        spark, data_dir, ["rpm", "temperatura", "flujo", "anomaly", "equipment_name"]
    )
    encodings = {
        "x": "rpm",
        "y": "temperatura",
        "size": "flujo",
        "colour": "anomaly",
        "label": "equipment_name",
    }
    return bubble_points(
        readings.filter(F.col("dia") == day), "equipment_id", **encodings
    )


@tidy
def rul_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of RUL across all daily readings."""
    return _rul_density(
        materialize(read_machine_days(spark, data_dir, ["rul"]).select("rul"))
    )


@tidy
def rul_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the daily sensors and RUL, using pairwise complete observations."""
    return pairwise_correlations(
        read_machine_days(spark, data_dir, SENSORS_AND_RUL), SENSORS_AND_RUL
    )


@tidy
def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of the daily sensors and RUL, which are robust to outliers and nonlinear wear."""
    return rank_correlations(
        read_machine_days(spark, data_dir, SENSORS_AND_RUL), SENSORS_AND_RUL
    )


@tidy
def rul_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split daily readings with a known RUL 80/20 into train and test, adding the split size to each row."""
    readings = split_labelled_days(
        read_table(spark, data_dir, "rul_readings"), columns=()
    )
    sizes = split_sizes(readings).withColumnRenamed("n", "split_rows")
    return readings.join(F.broadcast(sizes), "split").select(
        *readings.columns, "split_rows"
    )


@tidy
def train_rul_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a regression tree that predicts RUL in days from the six daily sensors.

    Saves the scaler and tree as `model` for the monitoring jobs. Writes `split_sizes`, `test_errors` (MAE, MSE and
    R squared) and `predictions`. Returns `predictions`, which covers both splits.
    """
    folder = OutputFolder(spark, output_dir)
    readings = split_labelled_days(read_table(spark, data_dir, "rul_readings"))
    model = RemainingLifeModel.fit(readings, folder.child("model"))
    predictions = folder.write_table(
        "predictions", model.predict(readings, [*MACHINE_DAY, "rul", "split"])
    )
    folder.write_tables(
        {
            "split_sizes": lambda: split_sizes(predictions),
            "test_errors": lambda: regression_errors(
                predictions.filter("split = 'test'"), "rul", "predicted_rul"
            ),
        }
    )
    return predictions
