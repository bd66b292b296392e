"""Tests for nearest neighbour search on data with a few extreme outliers."""

import numpy as np
import pytest

from upkeep.functions import distances


def make_points_with_outliers(num_rows):
    rng = np.random.default_rng(0)
    return rng.uniform(size=(num_rows, 3)) + rng.normal(0, 50, (num_rows, 3)) * (
        rng.random((num_rows, 3)) < 0.002
    )


def search(points, k):
    return distances.find_nearest_neighbours(
        points, np.full(len(points), np.inf), distances.TiledPoints(points), k
    )


def test_outliers_do_not_inflate_comparison_count(monkeypatch):
    comparison_counts = []
    original_rough_squares = distances._rough_squares

    def count_comparisons(queries, points, *axes):
        comparison_counts.append(len(queries) * len(points))
        return original_rough_squares(queries, points, *axes)

    monkeypatch.setattr(distances, "_rough_squares", count_comparisons)
    search(make_points_with_outliers(40_000), 21)
    assert sum(comparison_counts) / 40_000 < 2500


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e25])
def test_neighbours_are_exact_at_any_scale_and_among_near_ties(scale):
    points = make_points_with_outliers(1500)
    points[:500] = np.round(points[:500] * 4) / 4 + 1e-9 * points[500:1000]
    points *= scale
    neighbour_indices, neighbour_distances = search(points, 8)
    distance_matrix = np.array(
        [distances.paired_distances(points, point) for point in points]
    )
    np.testing.assert_array_equal(
        neighbour_indices, np.argsort(distance_matrix, kind="stable")[:, :8]
    )
    np.testing.assert_array_equal(neighbour_distances, np.sort(distance_matrix)[:, :8])
