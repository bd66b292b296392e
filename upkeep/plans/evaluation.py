"""Jobs that evaluate predictions logged by external classifiers and anomaly detectors.

Input rows are deduplicated, and rows without a finite score are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.detectors import CONTAMINATION
from upkeep.functions.numeric import is_finite
from upkeep.operators import curves, metrics
from upkeep.operators.charts import flag_chart_axes
from upkeep.operators.quantiles import flag_above_quantile
from upkeep.session import run_concurrently
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.report_store import ReportStore
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import materialize, tidy

__all__ = [
    "model_score_summary",
    "confusion_matrices",
    "classification_reports",
    "upsert_model_reports",
    "roc_curve_points",
    "precision_recall_points",
    "approx_curve_areas",
    "contamination_flags",
    "detector_metrics",
    "detector_agreement",
    "anomaly_plot_points",
]

RUN_AND_MODEL = ["run_no", "model"]


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    is_valid = (
        F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1) & is_finite("score")
    )
    return read_table(spark, data_dir, "model_scores").filter(is_valid).distinct()


@tidy
def model_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifiers of each run by accuracy, precision, recall, F1, ROC AUC and average precision."""
    predictions = materialize(
        _read_valid_predictions(spark, data_dir).drop("reading_id")
    )
    auc_df = curves.curve_areas(
        curves.score_tallies(predictions, RUN_AND_MODEL), RUN_AND_MODEL
    )
    metrics_df = metrics.binary_metrics(predictions, RUN_AND_MODEL).join(
        auc_df, RUN_AND_MODEL
    )
    return metrics_df.select(
        *RUN_AND_MODEL,
        "n",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "pr_auc",
    )


@tidy
def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and model."""
    return metrics.confusion_cells(
        _read_valid_predictions(spark, data_dir), RUN_AND_MODEL
    )


@tidy
def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class, with macro and weighted averages, for each run and model."""
    return metrics.class_reports(
        _read_valid_predictions(spark, data_dir), RUN_AND_MODEL
    )


@tidy
def upsert_model_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert classification reports by model in run order, keeping the latest report for each model.

    Returns the `class_reports` table after the last run.
    """
    reports = materialize(classification_reports(spark, data_dir))
    store = ReportStore(spark, OutputFolder(spark, output_dir).path("class_reports"))
    for run in sorted(reports.select("run_no").distinct().collect()):
        store.replace(reports.filter(F.col("run_no") == run.run_no))
    return store.read()


@tidy
def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run and model."""
    return curves.roc_points(
        curves.score_tallies(_read_valid_predictions(spark, data_dir), RUN_AND_MODEL),
        RUN_AND_MODEL,
    )


@tidy
def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for each run and model."""
    return curves.pr_points(
        curves.score_tallies(_read_valid_predictions(spark, data_dir), RUN_AND_MODEL),
        RUN_AND_MODEL,
    )


@tidy
def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost estimates of each classifier's ROC AUC (within 0.002) and average precision (within 0.01)."""
    predictions = _read_valid_predictions(spark, data_dir)
    return curves.estimated_curve_areas(
        predictions, RUN_AND_MODEL, roc_error=0.002, pr_error=0.01
    )


@tidy
def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw scores strictly above their detector's 98th percentile."""
    scores = (
        read_table(spark, data_dir, "detector_scores")
        .filter(is_finite("score"))
        .distinct()
    )
    flagged = flag_above_quantile(
        materialize(scores), "score", CONTAMINATION, ["detector"]
    )
    return flagged.select("detector", "reading_id", "score", "threshold", "flag")


@tidy
def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each detector's top 2% of scores against the confirmed anomalies."""
    ground_truth = read_table(spark, data_dir, "readings").select(
        "reading_id", "anomaly"
    )
    return metrics.flag_quality(
        contamination_flags(spark, data_dir).join(ground_truth, "reading_id"), "anomaly"
    )


@tidy
def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between detectors on which readings are flagged."""
    return metrics.flag_agreement(contamination_flags(spark, data_dir), "reading_id")


@tidy
def anomaly_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each detector's anomaly plot: sample index, load and flag."""
    tasks = {
        "flags": lambda: contamination_flags(spark, data_dir),
        "axes": lambda: flag_chart_axes(read_table(spark, data_dir, "readings")),
    }
    flags, axes = run_concurrently(spark, tasks).values()
    return flags.join(axes, "reading_id").select("detector", *axes.columns, "flag")
