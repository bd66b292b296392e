"""Tests for the distributed best-split search on tree nodes too large for a single task."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_points
from upkeep.functions.trees import Trees
from upkeep.models import regression_tree


@pytest.mark.parametrize("shape", ["step", "one far target"])
def test_search_prunes_most_candidates_and_finds_best_split(spark, monkeypatch, shape):
    rng = np.random.default_rng(0)
    points = rng.uniform(-1, 1, (3000, 3))
    targets = 100 * (points[:, 1] > 0.3137) + rng.integers(0, 30, 3000)
    if shape == "one far target":
        targets[np.argsort(points[:, 2])[75]] = 10**6
    candidate_dfs = []
    select_blocks = regression_tree._promising_blocks
    monkeypatch.setattr(
        regression_tree,
        "_promising_blocks",
        lambda summaries_df: candidate_dfs.append(select_blocks(summaries_df))
        or candidate_dfs[0],
    )
    examples_df = make_points(
        spark, points, weight=np.ones(3000, int), total=targets
    ).frame.withColumn("cell", F.lit(0))
    (split,) = regression_tree._find_best_splits(examples_df, blocks_per_unit=25)

    left_counts = np.arange(1, 3000)[:, None]
    gains = np.cumsum(targets[np.argsort(points, axis=0)] - targets.mean(), axis=0)[
        :-1
    ] ** 2 / (left_counts * (3000 - left_counts))
    split_index, feature = np.unravel_index(gains.argmax(), gains.shape)
    assert (split.feature, split.value, split.next_value) == (
        feature,
        *np.sort(points[:, feature])[split_index : split_index + 2],
    )
    assert candidate_dfs[0].count() <= 30


def test_tasks_emit_only_block_summaries_and_candidate_values(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (20_000, 3))
    targets = 100 * (points[:, 2] > -0.3137)
    examples_df = make_points(
        spark, points, weight=np.ones(20_000, int), total=targets
    ).frame.coalesce(2)
    packed_df = regression_tree._pack_examples(examples_df)
    value_reader = regression_tree._make_value_reader(Trees.unsplit(1), [0], 25)
    summaries_df = regression_tree._summarize_blocks(packed_df, value_reader)
    assert packed_df.count() <= 4 and summaries_df.count() <= 2 * 3 * 50
    assert tuple(summaries_df.agg(F.sum("weight"), F.sum("total")).first()) == (
        60_000,
        3 * targets.sum(),
    )
    assert (
        regression_tree._filter_values_by_blocks(
            packed_df, value_reader, regression_tree._promising_blocks(summaries_df)
        ).count()
        < 6000
    )
    (split,) = regression_tree._find_best_splits(packed_df, 25)
    boundary_values = points[targets == 0, 2].max(), points[targets > 0, 2].min()
    assert (split.feature, split.value, split.next_value) == (2, *boundary_values)
