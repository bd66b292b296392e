"""Streaming jobs for incoming readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.models.classifier import with_prediction
from upkeep.models.features import ReadingFeaturizer
from upkeep.models.logistic import Logistic
from upkeep.operators.columns import melt_finite
from upkeep.operators.points import Points
from upkeep.operators.scaling import clamped_mean
from upkeep.sources.csv_lines import (
    parse_records,
    read_upload_folder,
    filter_record_lines,
    rejected_lines,
    select_valid_records,
)
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import SENSORS
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import tidy
from upkeep.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    file_reader,
    fit_once,
    kept,
    read_stream,
    run_stream,
)
from upkeep.streaming.tables import AppendTable, UpsertTable

__all__ = ["score_failures_stream", "running_sensor_profile_stream"]

PREDICTION_SCHEMA = "equipment_id bigint, time_step int, failure int, probability double, prediction int"
REJECTED_LINE_SCHEMA = "file_name string, line string, reason string, copies bigint"
SENSOR_PROFILE_SCHEMA = "equipment_id bigint, sensor string, n bigint, mean double, std double, minimum double, maximum double"


def score_uploads(
    lines_df: DataFrame,
    readings: DataFrame,
    folder: OutputFolder,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score a stream of CSV records (file_name, line) with a logistic regression model fitted once on `readings`."""

    def fit(model_folder: OutputFolder) -> None:
        fitted_featurizer = ReadingFeaturizer.fit(readings)
        fitted_featurizer.save(model_folder)
        Logistic.fit(
            Points(fitted_featurizer.labelled(readings), fitted_featurizer.fitted_rows)
        ).save(model_folder)

    model_folder = fit_once(folder, fit)
    featurizer = ReadingFeaturizer.load(model_folder)
    model = Logistic.load(model_folder)
    predictions_table = AppendTable(folder.child("predictions"), PREDICTION_SCHEMA)
    quarantine_table = AppendTable(folder.child("rejected_lines"), REJECTED_LINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(batch_df) as parsed_df:
            features_df = featurizer.apply(
                select_valid_records(parsed_df), "equipment_id", "time_step", "failure"
            )
            predictions_table.append(
                with_prediction(model.with_probability(features_df)), batch_id
            )
            quarantine_table.append(rejected_lines(parsed_df), batch_id)

    run_stream(parse_records(lines_df), folder, process_batch, pace)
    return predictions_table.read()


@tidy
def score_failures_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    uploads: str | None = None,
) -> DataFrame:
    """Score uploaded CSV readings for failure risk as they arrive, using a model trained on the stored readings.

    Reads the CSV files in the `uploads` folder if given, otherwise the `reading_csv_lines` table. Saves the `model`
    before the first run. Appends to `predictions` and returns it. Invalid lines go to `rejected_lines`.
    """
    if uploads:
        lines_df = read_upload_folder(file_reader(spark, pace), uploads)
    else:
        lines_df = filter_record_lines(
            read_stream(spark, data_dir, "reading_csv_lines", pace)
        )
    return score_uploads(
        lines_df,
        read_table(spark, data_dir, "readings"),
        OutputFolder(spark, output_dir),
        pace,
    )


@tidy
def running_sensor_profile_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count, mean, standard deviation, minimum and maximum per machine and sensor.

    Returns `sensor_profile`. Each micro-batch upserts only the rows that changed.
    """
    folder = OutputFolder(spark, output_dir)
    values_df = melt_finite(
        read_stream(spark, data_dir, "readings", pace), SENSORS, ["equipment_id"]
    )
    running_stats_df = values_df.groupBy(
        "equipment_id", F.col("column_name").alias("sensor")
    ).agg(
        F.count("*").alias("n"),
        clamped_mean("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    profile_table = UpsertTable(
        folder.child("sensor_profile"),
        SENSOR_PROFILE_SCHEMA,
        ["equipment_id", "sensor"],
    )
    run_stream(running_stats_df, folder, profile_table.upsert, pace)
    return profile_table.read()
