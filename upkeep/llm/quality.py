"""A quality filter: two fixed rules, then an isolation forest over rule statistics with a calibrated threshold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_matrix
from upkeep.functions.draws import SEED
from upkeep.llm.documents import document_id
from upkeep.llm.isolation import BASELINE_ANOMALY_SCORE, IsolationTrees
from upkeep.llm.survivors import filter_kept_documents
from upkeep.llm.text_statistics import STATISTICS, text_statistics
from upkeep.operators.joins import join_lookup
from upkeep.sources.workspace import persist_as_parquet

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
NUM_TREES = 100
# A document is isolated once its node holds at most 1 / RESOLUTION of all documents.
RESOLUTION = 256
UNCALIBRATED_THRESHOLD = 0.7
# Smooth the ratios with this many ordinary pseudo-words, so short texts do not look anomalous by chance.
PRIOR_WORDS = 20
PRIOR_WORD_CHARS = 5
# Upper bounds for ordinary prose, following Rae et al. 2021 where they define the rule. Exceeding one does not by
# itself reject a document: the forest learns which violations are rare in the corpus, and the labels set the cutoff.
RULE_THRESHOLDS = {
    "characters per word": 10,
    "words per character": 1 / 3,
    "symbols per word": 0.1,
    "capitals": 0.2,
    "other characters than letters": 0.25,
    "words without a letter": 0.2,
    "doubled words": 0.1,
    "the most frequent word": 0.2,
}

_SCORE_DIGITS = 4
_VECTORS_PER_TASK = 10_000


def fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def rule_features() -> Column:
    """Return the amount by which a text exceeds each rule's threshold.

    Values are clipped at zero so the trees do not waste splits on variation within ordinary prose.
    """
    n_words = F.col("n_words") + PRIOR_WORDS
    n_chars = F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_CHARS
    ratios = {
        "characters per word": n_chars / n_words,
        "words per character": n_words / n_chars,
        "symbols per word": F.col("n_symbols") / n_words,
        "capitals": F.col("n_capitals") / n_chars,
        "other characters than letters": (F.col("word_chars") - F.col("n_letters"))
        / n_chars,
        "words without a letter": (F.col("n_words") - F.col("n_letter_words"))
        / n_words,
        "doubled words": F.col("n_doubled_words") / n_words,
        "the most frequent word": F.col("n_top_word") / n_words,
    }
    return F.array(
        *(
            F.greatest(ratios[rule] - threshold, F.lit(0.0))
            for rule, threshold in RULE_THRESHOLDS.items()
        )
    )


def fit_isolation_forest(
    statistics: DataFrame, num_trees: int = NUM_TREES, resolution: int = RESOLUTION
) -> IsolationTrees:
    """Fit the forest on all rows. Identical feature vectors, as in ordinary prose, become one weighted row."""
    feature_counts = persist_as_parquet(
        statistics.groupBy(rule_features().alias("features")).count(), "features"
    )
    # Each task emits statistics for every node in a level, so it should have many more rows than a tree has nodes.
    num_partitions = feature_counts.count() // _VECTORS_PER_TASK + 1
    training_data = persist_as_parquet(
        feature_counts.repartition(num_partitions), "packed-features"
    ).coalesce(num_partitions)
    return IsolationTrees.grow(training_data, num_trees, resolution, SEED)


def anomaly_score(forest: IsolationTrees) -> Column:
    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.score(to_matrix(features)).round(_SCORE_DIGITS))

    return score(rule_features())


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the `anomaly_score` rejection threshold that minimizes misclassifications over all labelled rows.

    Ties go to the highest cutoff, placed midway between the two adjacent scores. If it is best to reject no rows or
    all rows, `UNCALIBRATED_THRESHOLD` is adjusted only as far as needed. Labels with a null id or quality are
    ignored, and a document with conflicting labels counts as bad.
    """
    valid_labels = labels.select(document_id().alias("doc_id"), "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_and(F.col("quality") != 0).alias("good")
    )
    labelled = join_lookup(
        scored.select("doc_id", "anomaly_score"), doc_labels, ["doc_id"]
    )
    net_counts = labelled.groupBy("anomaly_score").agg(
        F.count_if("good") - F.count_if(~F.col("good"))
    )
    # Scores are rounded, so this collects at most 10,001 rows.
    scores, net_good = (
        np.array(sorted(net_counts.collect(), reverse=True), float).reshape(-1, 2).T
    )
    cutoff_index = int(np.argmin(np.cumsum([0, *net_good])))
    if cutoff_index == 0:
        return float(max([UNCALIBRATED_THRESHOLD, *scores[:1]]))
    if cutoff_index == len(scores):
        return float(min(UNCALIBRATED_THRESHOLD, np.nextafter(scores[-1], 0)))
    return float(scores[cutoff_index - 1 : cutoff_index + 1].mean())


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = NUM_TREES,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Return each document's `text_statistics`, `base_failed`, `anomaly_score`, `threshold` and `kept` flag.

    A document fails the base rules if it has fewer than ten words (including null or empty texts) or over 20% of
    its words are in repeated passages. Every tree is trained on all remaining documents, and those scoring above
    the threshold calibrated on `labels` (`doc_id`, `quality` 0 or 1) are rejected.
    A score equal to the threshold is kept. The threshold has a floor, so labels cannot make the filter reject
    ordinary documents that exceed no rule threshold. Identical texts get identical results.
    """
    statistics = persist_as_parquet(
        text_statistics(docs).withColumn("base_failed", fails_base_rules()),
        "statistics",
    )
    passes_base = ~F.col("base_failed")
    forest = fit_isolation_forest(statistics.filter(passes_base), num_trees, resolution)
    scored = persist_as_parquet(
        statistics.withColumn("anomaly_score", anomaly_score(forest)), "scores"
    )
    no_violation_score = (
        forest.score(np.zeros((1, len(RULE_THRESHOLDS)))).round(_SCORE_DIGITS).item()
    )
    threshold = max(
        calibrate_threshold(scored.filter(passes_base), labels),
        min(no_violation_score, BASELINE_ANOMALY_SCORE),
    )
    is_kept = passes_base & (F.col("anomaly_score") <= threshold)
    decision_columns = (
        "base_failed",
        "anomaly_score",
        F.lit(threshold).alias("threshold"),
        is_kept.alias("kept"),
    )
    return scored.select("doc_id", *STATISTICS, *decision_columns, "text_key")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` keeps, unchanged and including duplicates."""
    return filter_kept_documents(docs, evaluate_quality(docs, labels))
