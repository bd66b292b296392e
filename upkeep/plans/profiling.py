"""Exact and sketch-based profiling jobs for the raw readings, without imputation or deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upkeep.operators import frequencies, sketches, summaries
from upkeep.operators.profile_report import unpivot_profile, write_profile
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import LABELS, READING_NUMBERS, SENSORS, UPLOADED_READING
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import tidy

__all__ = [
    "full_profile_report",
    "readings_info",
    "describe_readings",
    "numeric_profile",
    "frequent_values",
    "extreme_values",
    "duplicate_readings",
    "missing_patterns",
    "nullity_correlation",
    "profile_alerts",
    "approx_sensor_quantiles",
    "approx_distinct_counts",
    "approx_frequent_values",
]

APPROX_PERCENTILES = (5, 25, 50, 75, 95, 98)


@tidy
def full_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a full profiling report of the readings for initial data exploration.

    Writes one table per section: overview, inferred types, variables, frequent and extreme values, histograms,
    interactions, correlations, associations, missing values, duplicates and warnings. Returns their statistics
    in long format, with one row per section, subject, item and statistic.
    """
    readings = read_table(spark, data_dir, "readings")
    return unpivot_profile(
        write_profile(
            readings, "reading_id", "equipment_id", OutputFolder(spark, output_dir)
        )
    )


@tidy
def readings_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings schema: each column's position, data type and non-missing count."""
    return summaries.table_info(read_table(spark, data_dir, "readings"))


@tidy
def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    return summaries.describe(read_table(spark, data_dir, "readings"), READING_NUMBERS)


@tidy
def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column: missing and distinct counts, moments, quantiles and dispersion."""
    return summaries.profile(read_table(spark, data_dir, "readings"), READING_NUMBERS)


@tidy
def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's ten most frequent values, which exposes stuck sensors and misspelt categories."""
    return frequencies.most_frequent(
        read_table(spark, data_dir, "readings"), list(UPLOADED_READING)
    )


@tidy
def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sensor's ten smallest and ten largest values with their counts."""
    extremes = frequencies.extremes(
        read_table(spark, data_dir, "readings"), "reading_id", SENSORS
    )
    return extremes.withColumnRenamed("column_name", "sensor")


@tidy
def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate readings, ignoring `reading_id`."""
    groups = frequencies.duplicates(
        read_table(spark, data_dir, "readings"), "reading_id"
    )
    return groups.select(
        "first_reading_id", "last_reading_id", "equipment_id", "time_step", "copies"
    )


@tidy
def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct machines for each pattern of missing sensor values."""
    patterns = frequencies.gap_patterns(
        read_table(spark, data_dir, "readings"), SENSORS, "equipment_id"
    )
    return patterns.withColumnRenamed("owners", "machines")


@tidy
def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the columns' missing-value indicators."""
    return frequencies.gap_correlations(
        read_table(spark, data_dir, "readings"), ["process_type", *SENSORS]
    )


@tidy
def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are constant, unique, often missing or zero, skewed, imbalanced or correlated."""
    return summaries.column_alerts(
        read_table(spark, data_dir, "readings"), READING_NUMBERS, LABELS
    )


@tidy
def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quantiles in one pass, with a rank error of at most 0.1%."""
    readings = read_table(spark, data_dir, "readings")
    estimates = sketches.estimated_percentiles(
        readings, SENSORS, APPROX_PERCENTILES, rank_error=0.001
    )
    return estimates.withColumnRenamed("column_name", "sensor")


@tidy
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of every column in one pass."""
    return sketches.estimated_distinct_counts(read_table(spark, data_dir, "readings"))


@tidy
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's heavy hitters (frequency above 0.2%), such as saturated or stuck values, in one pass."""
    heavy_hitters = sketches.estimated_frequent_values(
        read_table(spark, data_dir, "readings"), SENSORS, share=0.002
    )
    return heavy_hitters.withColumnRenamed("column_name", "sensor")
