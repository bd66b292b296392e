"""Test feature importances computed from aggregated row counts against MLlib models fitted on raw rows."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from tests.support import make_points
from upkeep.models import impurity


@pytest.fixture
def labelled(spark, monkeypatch):
    """Return labelled points spanning several blocks, with low-cardinality features so that binning is lossless."""
    monkeypatch.setattr(impurity, "BLOCK_COMBINATIONS", 500)
    rng = np.random.default_rng(1)
    features = rng.integers(0, 5, (4000, 5)).astype(float)
    risk = features[:, 0] + features[:, 1] * features[:, 2] / 4 + rng.normal(size=4000)
    return make_points(spark, features, label=1 * (risk > 4))


def mllib_feature_importances(estimator, points):
    train_df = points.frame.select(
        array_to_vector("features").alias("features"), "label"
    )
    return estimator.fit(train_df).featureImportances.toArray()


def test_gradient_boosting_importances_match_mllib(labelled, monkeypatch):
    monkeypatch.setattr(impurity, "_TREES_PER_STAGE", 2)
    params = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.1, "seed": 42}
    actual = impurity.gradient_boosting_importances(
        impurity.build_weighted_blocks(labelled, 5), 5, params
    )
    np.testing.assert_allclose(
        actual / actual.sum(),
        mllib_feature_importances(GBTClassifier(**params), labelled),
        atol=1e-6,
    )


def test_random_forest_importances_match_mllib_within_sampling_error(labelled):
    params = {"numTrees": 200, "maxDepth": 5, "seed": 42}
    actual = impurity.random_forest_importances(
        impurity.build_weighted_blocks(labelled, 5), 5, params
    )
    expected = mllib_feature_importances(RandomForestClassifier(**params), labelled)
    np.testing.assert_allclose(actual / actual.sum(), expected, atol=0.02)
