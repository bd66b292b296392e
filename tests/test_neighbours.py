"""Tests for nearest neighbour search and the sampling jobs built on it."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    make_points,
    read_table_rows,
    write_table,
)
from upkeep.operators.neighbours import (
    NeighbourSearch,
    partition_points,
    nearest_neighbours,
)
from upkeep.plans import sampling

RNG = np.random.default_rng(3)
POINT_DATASETS = {
    "lattice with ties": RNG.integers(0, 9, (1500, 3)).astype(float),
    "crowd of copies": RNG.permutation(
        np.vstack([RNG.normal(size=(1000, 4)), np.full((500, 4), 0.25)])
    ),
    "heavy tails": RNG.standard_cauchy((800, 11)),
    "fewer than k": RNG.normal(size=(3, 2)),
}


def neighbour_matrices(neighbours_df):
    neighbour_lists = to_sorted_pandas(neighbours_df, "id").neighbours
    return [
        np.array([[neighbour[field] for neighbour in row] for row in neighbour_lists])
        for field in ("neighbour_id", "distance")
    ]


@pytest.mark.parametrize("shape", POINT_DATASETS)
def test_search_matches_brute_force(spark, tiny_cells, shape):
    ids, distances = neighbour_matrices(
        nearest_neighbours(make_points(spark, POINT_DATASETS[shape]), 7)
    )
    expected_ids, expected_distances = brute_force.neighbours(POINT_DATASETS[shape], 7)
    np.testing.assert_array_equal(ids, expected_ids)
    np.testing.assert_allclose(distances, expected_distances, rtol=1e-11)


def test_approximate_search_stays_within_tolerance(spark, tiny_cells):
    points = RNG.normal(size=(1200, 6))
    _, distances = neighbour_matrices(
        NeighbourSearch(7, tolerance=0.5).run(make_points(spark, points)).lists
    )
    assert (distances <= 1.5 * brute_force.neighbours(points, 7)[1]).all()


def test_cells_are_balanced_for_skewed_data(spark):
    points = np.vstack(
        [RNG.normal(5, 1e-6, (8000, 3)), RNG.lognormal(0, 3, (12_000, 3))]
    )
    partitioned_df, _ = partition_points(make_points(spark, points), capacity=200)
    assert (
        to_sorted_pandas(partitioned_df.groupBy("cell").count())["count"].max() <= 400
    )


def test_nearest_failed_readings_match_brute_force(spark, data_dir):
    readings = brute_force.load_readings(data_dir)
    is_failure = (readings.failure == 1).to_numpy()
    ids = readings.reading_id[is_failure].tolist()
    points = brute_force.standardize(brute_force.raw_features(readings))
    indices, distances = brute_force.neighbours(points[is_failure], 5)
    expected = [
        dict(
            reading_id=ids[row],
            neighbour_rank=rank + 1,
            neighbour_id=ids[neighbour_index],
            distance=distances[row, rank],
        )
        for (row, rank), neighbour_index in np.ndenumerate(indices)
    ]
    assert_same_rows(sampling.nearest_readings(spark, data_dir), expected)


def check_interpolation_fractions(originals, base_ids, neighbour_ids, features):
    """Assert each sample lies between its base and one of the base's five nearest `originals`; return the fractions."""
    points = np.stack(originals.features)
    index_by_id = {
        reading_id: index for index, reading_id in enumerate(originals.reading_id)
    }
    base_indices, neighbour_indices = (
        [index_by_id[reading_id] for reading_id in ids]
        for ids in (base_ids, neighbour_ids)
    )
    segments = points[neighbour_indices] - points[base_indices]
    offsets = np.stack(features) - points[base_indices]
    lengths = np.linalg.norm(segments, axis=1)
    assert (np.array(base_indices) != neighbour_indices).all()
    assert (
        lengths <= brute_force.neighbours(points, 5)[1][base_indices, -1] + 1e-9
    ).all()
    fractions = np.linalg.norm(offsets, axis=1) / np.where(lengths > 0, lengths, np.nan)
    np.testing.assert_allclose(
        offsets, np.nan_to_num(fractions)[:, None] * segments, atol=1e-9
    )
    assert np.nanmax(fractions) <= 1
    return fractions


def test_oversampling_balances_classes(spark, data_dir, output):
    synthetic = to_sorted_pandas(
        sampling.oversample_minority(spark, data_dir, output.root), "sample_no"
    )
    balanced = to_sorted_pandas(output.read_table("balanced_readings"))
    assert synthetic.sample_no.tolist() == list(range(1, balanced.synthetic.sum() + 1))
    assert balanced.failure.mean() == 0.5
    minority = balanced[
        ~balanced.synthetic & (balanced.failure == synthetic.failure[0])
    ]
    fractions = check_interpolation_fractions(
        minority, synthetic.base_id, synthetic.neighbour_id, synthetic.features
    )
    assert (
        np.nanmax(np.abs(fractions - synthetic.gap)) < 1e-6
        and abs(synthetic.gap.mean() - 0.5) < 0.1
    )


def test_training_sets_are_balanced_then_split(spark, data_dir):
    rows = to_sorted_pandas(sampling.build_training_sets(spark, data_dir), "reading_id")
    readings = brute_force.load_readings(data_dir)
    originals = rows[~rows.synthetic]
    synthetic = rows[rows.synthetic]
    assert (
        originals.reading_id.tolist() == readings.reading_id.tolist()
        and originals.neighbour_id.isna().all()
    )
    expected = brute_force.standardize(brute_force.raw_features(readings))
    np.testing.assert_allclose(np.stack(originals.features), expected, atol=1e-9)
    check_interpolation_fractions(
        originals[originals.failure == synthetic.failure.iloc[0]],
        synthetic.reading_id,
        synthetic.neighbour_id,
        synthetic.features,
    )
    test_rows = rows[rows.split == "test"]
    assert rows.failure.mean() == 0.5 and len(test_rows) == math.ceil(
        3 * len(rows) / 10
    )
    assert np.ptp(test_rows.failure.value_counts()) <= 1 and set(synthetic.split) == {
        "train",
        "test",
    }


def test_training_sets_do_not_depend_on_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_table(
        tmp_path, "readings", reversed(read_table_rows(awkward_dir, "readings"))
    )
    original_df, reversed_df = (
        sampling.build_training_sets(spark, input_dir)
        for input_dir in (awkward_dir, reversed_dir)
    )
    summary_exprs = (
        "reading_id",
        "neighbour_id",
        "split",
        "aggregate(features, 0d, (sum, x) -> sum + x) AS sum",
    )
    assert_same_rows(
        original_df.selectExpr(*summary_exprs), reversed_df.selectExpr(*summary_exprs)
    )


def test_splitting_first_prevents_test_data_leakage(spark, data_dir):
    rows = to_sorted_pandas(
        sampling.build_training_sets_split_first(spark, data_dir), "reading_id"
    )
    originals = rows[~rows.synthetic]
    synthetic = rows[rows.synthetic]
    raw_features = brute_force.raw_features(brute_force.load_readings(data_dir))
    is_train = (originals.split == "train").to_numpy()
    np.testing.assert_allclose(
        np.stack(originals.features),
        brute_force.standardize(raw_features, raw_features[is_train]),
        atol=1e-9,
    )
    assert (~is_train).sum() == math.ceil(3 * len(originals) / 10)
    assert (
        set(synthetic.split) == {"train"}
        and rows[rows.split == "train"].failure.mean() == 0.5
    )
    train_minority = originals[
        is_train & (originals.failure == synthetic.failure.iloc[0])
    ]
    check_interpolation_fractions(
        train_minority, synthetic.reading_id, synthetic.neighbour_id, synthetic.features
    )


def test_stratified_split_and_folds_have_exact_proportions(spark, data_dir, output):
    readings = brute_force.load_readings(data_dir)
    split = to_sorted_pandas(
        sampling.stratified_split(spark, data_dir, output.root), "reading_id"
    )
    folds = to_sorted_pandas(sampling.stratified_folds(spark, data_dir), "reading_id")
    assert (
        split.reading_id.tolist()
        == folds.reading_id.tolist()
        == readings.reading_id.tolist()
    )
    test_rows = split[split.split == "test"]
    assert len(test_rows) == math.ceil(3 * len(split) / 10)
    assert abs(test_rows.failure.sum() - len(test_rows) * readings.failure.mean()) < 1
    reported_sizes = {
        row[:2]: row.n for row in output.read_table("split_sizes").collect()
    }
    assert reported_sizes == split.groupby(["split", "failure"]).size().to_dict()
    fold_sizes = folds.groupby(["failure", "fold"]).size().unstack().to_numpy()
    assert (
        fold_sizes.shape == (2, 5)
        and np.ptp([*fold_sizes, fold_sizes.sum(axis=0)], axis=1).max() <= 1
    )
