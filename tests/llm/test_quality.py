"""Tests for the quality filter, checking counts against brute force and verdicts against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import documents, sort_rows, generate_prose, read_stored_rows
from tests.support import to_sorted_pandas
from upkeep.llm import jobs
from upkeep.llm.documents import read_documents, read_labels
from upkeep.llm.isolation import IsolationTrees
from upkeep.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    calibrate_threshold,
    drop_low_quality,
    evaluate_quality,
)
from upkeep.sources.tables import create_literal_df

LABELS = "doc_id bigint, quality int"


def test_counts_match_brute_force(spark, corpus_dir):
    actual = jobs.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *brute_force.text_counts(text))
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert all(
        row.kept == (not row.base_failed and row.anomaly_score <= row.threshold)
        for row in actual
    )


def test_filter_generalizes_to_held_out_labels(spark, fleet_dir):
    labels = read_labels(spark, fleet_dir)
    verdicts = evaluate_quality(
        read_documents(spark, fleet_dir), labels.where("doc_id % 2 = 0")
    )
    holdout = to_sorted_pandas(
        verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed")
    )
    pass_rate = holdout.groupby("quality").kept.mean()
    assert pass_rate[1] >= 0.98 and pass_rate[0] <= 0.1


def test_outliers_score_higher_and_constant_data_gives_neutral_scores():
    rows = np.vstack(
        [np.random.default_rng(0).normal(size=(1000, 3)), [[9.0, 0, 0], [0, -9.0, 9]]]
    )
    scores = IsolationTrees.grow(rows, 100, 256, seed=1).score(rows)
    assert np.median(scores) < 0.5 and scores[-2:].min() > np.quantile(scores, 0.98)
    for train_rows in (np.ones((300, 3)), np.ones((1, 3)), np.ones((0, 3))):
        assert IsolationTrees.grow(train_rows, 10, 256, seed=1).score(
            rows
        ) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("labels", "threshold"),
    [
        ([(0, 1), (1, 1), (2, 0), (3, 0), (None, 0), (0, None)], 0.55),
        ([(0, 1), (1, 0), (2, 1), (3, 0), (3, 1)], 0.7),
        ([(0, 1), (3, 1)], 0.8),
        ([(1, 0)], 0.5),
        ([], UNCALIBRATED_THRESHOLD),
    ],
)
def test_threshold_minimizes_classification_errors(spark, labels, threshold):
    scores_df = create_literal_df(
        spark, enumerate([0.4, 0.5, 0.6, 0.8]), "doc_id bigint, anomaly_score double"
    )
    assert calibrate_threshold(
        scores_df, create_literal_df(spark, labels, LABELS)
    ) == pytest.approx(threshold)


def test_filter_drops_corrupted_rows_by_text_and_keeps_clean_duplicates(spark):
    clean_rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(200)] + [
        (None, generate_prose(500)),
        (3, generate_prose(3)),
    ]
    # Deliberately corrupted for the test.
    corrupted_rows = [
        (doc_id, generate_prose(-n).replace(" ", "### "))
        for n, doc_id in enumerate([300, 301, 302, 303, 150, None])
    ]
    docs = documents(
        spark, [*clean_rows, *corrupted_rows, (400, None), (401, "too short")]
    )
    labels = create_literal_df(
        spark, [*((doc_id, 1) for doc_id in range(100)), (300, 0), (301, 0)], LABELS
    )
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.dtypes == docs.dtypes and sort_rows(
        row[:2] for row in filtered_df.collect()
    ) == sort_rows(clean_rows)


def test_single_wrong_label_does_not_drop_clean_documents(spark):
    docs = documents(spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(5)])
    assert (
        drop_low_quality(docs, create_literal_df(spark, [(2, 0)], LABELS)).count() == 5
    )


def test_rejects_single_outlier_in_large_clean_corpus(spark):
    # Deliberately corrupted for the test.
    clean_text, corrupted_text = generate_prose(1, 20), generate_prose(1, 20).replace(
        " ", "######## "
    )
    docs = (
        spark.range(100_001)
        .toDF("doc_id")
        .withColumn(
            "text", F.when(F.col("doc_id") == 7, corrupted_text).otherwise(clean_text)
        )
    )
    verdicts = evaluate_quality(
        docs, create_literal_df(spark, [(1, 1), (2, 1), (7, 0)], LABELS)
    )
    assert [row.doc_id for row in verdicts.where("NOT kept").collect()] == [7]


def test_extreme_outliers_do_not_mask_mild_outliers():
    rows = np.concatenate([np.zeros(5000), 10.0 ** np.arange(12)])[:, None]
    scores = IsolationTrees.grow(rows, 20, 256, seed=1).score(rows)
    assert scores[5000:].min() > scores[0]


def test_weighted_dataframe_and_expanded_array_produce_same_trees(spark):
    points = np.random.default_rng(0).normal(size=(20, 3))
    counts = np.arange(1, 21) ** 2
    counts_df = spark.createDataFrame(
        zip(points.tolist(), counts.tolist()), "features array<double>, count bigint"
    )
    distributed_forest, local_forest = (
        IsolationTrees.grow(rows, 5, 256, seed=1)
        for rows in (counts_df, points.repeat(counts, axis=0))
    )
    assert all(map(np.array_equal, distributed_forest.trees, local_forest.trees))


def test_clustered_outliers_with_varying_values_score_above_threshold():
    inliers = np.zeros((5000, 1))
    outliers = np.random.default_rng(0).normal(100, 1, (150, 1))
    scores = IsolationTrees.grow(
        np.vstack([inliers, outliers]), 100, 256, seed=1
    ).score(outliers)
    assert scores.min() > UNCALIBRATED_THRESHOLD
