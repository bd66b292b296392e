"""Jobs that split and balance the readings for training. Sampling is deterministic regardless of row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.models.features import labelled_points
from upkeep.models.training_sets import TrainingSets, balanced_table, split_readings
from upkeep.operators.neighbours import nearest_neighbours
from upkeep.operators.oversampling import NEIGHBOURS, synthetic_rows
from upkeep.operators.points import Points
from upkeep.operators.splitting import split_sizes, with_folds
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import tidy

__all__ = [
    "build_training_sets",
    "build_training_sets_split_first",
    "stratified_split",
    "stratified_folds",
    "nearest_readings",
    "oversample_minority",
]


@tidy
def build_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the classifiers' train and test sets: standardize, balance with synthetic rows, then split 70/30.

    Writes `training_sets` and the feature `scaling` and `encoding` outputs.
    """
    training_sets = TrainingSets.build(
        read_table(spark, data_dir, "readings"), OutputFolder(spark, output_dir)
    )
    return training_sets.rows.drop("sample_no")


@tidy
def build_training_sets_split_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build train and test sets without leakage: split first, then impute, scale and balance using the train rows.

    Writes `training_sets` and the feature `scaling` and `encoding` outputs.
    """
    training_sets = TrainingSets.split_then_balance(
        read_table(spark, data_dir, "readings"), OutputFolder(spark, output_dir)
    )
    return training_sets.rows.drop("sample_no")


@tidy
def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the readings 70/30, stratified by the failure label.

    Writes and returns `split`. Also writes the per-class `split_sizes`.
    """
    split_df = split_readings(
        read_table(spark, data_dir, "readings").select("reading_id", "failure")
    )
    builders = {
        "split": lambda: split_df,
        "split_sizes": lambda: split_sizes(split_df, ["failure"]),
    }
    return OutputFolder(spark, output_dir).write_tables(builders)["split"]


@tidy
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to one of five equal-sized cross-validation folds, stratified by the failure label."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "failure")
    return with_folds(readings, ["reading_id"], "failure")


@tidy
def nearest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each failed reading among all failed readings in the fleet."""
    readings = read_table(spark, data_dir, "readings")
    failed_df = labelled_points(readings).frame.filter(F.col("label") == 1)
    neighbours_df = nearest_neighbours(Points(failed_df, failed_df.count()), NEIGHBOURS)
    return neighbours_df.select(
        "id", F.posexplode("neighbours").alias("place", "found")
    ).select(
        F.col("id").alias("reading_id"),
        (F.col("place") + 1).alias("neighbour_rank"),
        "found.neighbour_id",
        "found.distance",
    )


@tidy
def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the failure classes with synthetic rows interpolated between minority-class nearest neighbours.

    Writes and returns `synthetic_rows`. Also writes `balanced_readings`, which includes the original readings.
    """
    folder = OutputFolder(spark, output_dir)
    labelled_df = labelled_points(read_table(spark, data_dir, "readings")).frame
    synthetic_df = folder.write_table("synthetic_rows", synthetic_rows(labelled_df))
    folder.write_table("balanced_readings", balanced_table(labelled_df, synthetic_df))
    return synthetic_df.withColumnRenamed("label", "failure")
