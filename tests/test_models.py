"""Test models against brute-force references, MLlib and holdout data."""

import math
from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tests import brute_force
from tests.support import to_sorted_pandas, make_points
from upkeep.models.remaining_life import RemainingLifeModel
from upkeep.operators.points import Points, tree_sum
from upkeep.plans import life_histories
from upkeep.sources.schemas import DAILY_SENSORS
from upkeep.sources.tables import read_table


def make_ring_dataset(num_rows, seed):
    """Generate data with failures mostly outside a ring, plus a linear trend that a linear model can learn."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(num_rows, 4))
    risk = (
        (features[:, :2] ** 2).sum(axis=1)
        - 2
        + features[:, 2]
        + rng.normal(0, 0.5, num_rows)
    )
    return features, (risk > 0).astype(np.int32)


@pytest.fixture(scope="module")
def train(spark):
    features, labels = make_ring_dataset(3000, seed=0)
    return make_points(
        spark, features, label=labels, fold=np.arange(3000, dtype=np.int32) % 5
    )


@pytest.fixture(scope="module")
def unseen(spark):
    features, labels = make_ring_dataset(3000, seed=1)
    return make_points(spark, features, label=labels).frame


def compute_auc(model, df):
    scored = to_sorted_pandas(model.with_probability(df))
    assert scored.probability.between(0, 1).all()
    return brute_force.roc_auc(scored.label, scored.probability)


def as_vectors(df):
    return df.withColumn("features", array_to_vector("features"))


def best_split(features, targets):
    """Return the left-child row mask of the split that minimises squared error."""
    left_masks = [
        values <= threshold
        for values in features.T
        for threshold in np.unique(values)[:-1]
    ]
    return min(
        left_masks,
        key=lambda left: sum(
            targets[mask].var() * mask.sum() for mask in (left, ~left)
        ),
    )


def predict_exhaustive_tree(features, targets, queries, depth=math.inf, min_split=2):
    """Fit a regression tree by exhaustive search over midpoint thresholds and return predictions for `queries`."""
    predictions = np.full(len(queries), targets.mean())
    if (
        depth
        and len(targets) >= min_split
        and np.ptp(targets)
        and np.ptp(features, axis=0).any()
    ):

        def score_split(split):
            left = features[:, split[0]] <= split[1]
            return sum(
                Fraction(targets[mask].sum().item()) ** 2 / int(mask.sum())
                for mask in (left, ~left)
            )

        splits = [
            (axis, (a + b) / 2)
            for axis, values in enumerate(features.T)
            for a, b in pairwise(np.unique(values))
        ]
        axis, threshold = max(splits, key=score_split)
        for compare in (np.less_equal, np.greater):
            train_mask = compare(features[:, axis], threshold)
            query_mask = compare(queries[:, axis], threshold)
            predictions[query_mask] = predict_exhaustive_tree(
                features[train_mask],
                targets[train_mask],
                queries[query_mask],
                depth - 1,
                min_split,
            )
    return predictions


def test_tree_sum_aggregates_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("upkeep.operators.points.TASK_ROWS", 10)
    points = Points(spark.range(400, numPartitions=40), 400)
    total = tree_sum(
        points,
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]),
        length=2,
    )
    assert total.tolist() == [400, sum(range(400))]


def test_rul_model_generalises_to_holdout_days(spark, fleet_dir, output):
    actual = to_sorted_pandas(
        life_histories.train_rul_model(spark, fleet_dir, output.root),
        "equipment_id",
        "dia",
    )
    train_rows = actual[actual.split == "train"]
    test_rows = actual[actual.split == "test"]
    assert dict(output.read_table("split_sizes").collect()) == {
        "train": len(train_rows),
        "test": math.ceil(len(actual) / 5),
    }
    assert (
        train_rows.predicted_rul == train_rows.rul
    ).mean() > 0.99 and brute_force.r_squared(test_rows) >= 0.8
    assert output.read_table("test_errors").first().r2 == pytest.approx(
        brute_force.r_squared(test_rows)
    )

    days_df = life_histories.read_machine_days(
        spark, fleet_dir, [*DAILY_SENSORS, "rul"]
    ).dropna(subset="rul")
    predictions_df = RemainingLifeModel.load(output.child("model")).predict(
        days_df, ["equipment_id", "dia"]
    )
    assert to_sorted_pandas(predictions_df, "equipment_id", "dia").predicted_rul.equals(
        actual.predicted_rul
    )


def test_holdout_split_counts_each_labelled_day_once(spark, data_dir):
    actual = to_sorted_pandas(
        life_histories.rul_holdout_split(spark, data_dir), "equipment_id", "dia"
    )
    assert actual.rul.tolist() == brute_force.load_days(data_dir).rul.dropna().tolist()
    assert (actual.split == "test").sum() == math.ceil(len(actual) / 5)
    assert (actual.split_rows == actual.groupby("split").rul.transform("size")).all()
