"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import to_sorted_pandas, run_sql
from upkeep.operators.sketches import estimated_distinct_counts
from upkeep.plans import evaluation, evaluation_sql, life_histories, profiling
from upkeep.sources.schemas import SENSORS


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def sensor_values(data_dir):
    finite_readings = brute_force.finite_columns(
        brute_force.load_readings(data_dir), SENSORS
    )
    return {
        name: values.dropna() + 0.0
        for name, values in finite_readings.items()
        if values.count()
    }


def assert_is_density(curve, values, margin, total_count, tolerance):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, 200
    )
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected = kernels.sum(axis=1) / total_count
    assert curve.point.tolist() == list(range(200))
    np.testing.assert_allclose(curve.x, x, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-9)
    assert (
        curve.density.min() >= 0
        and np.abs(curve.density - expected).max() <= tolerance * expected.max()
    )


def test_rul_density_matches_exact_kde(spark, folder):
    rul = brute_force.load_days(folder).rul.dropna().to_numpy()
    assert_is_density(
        to_sorted_pandas(life_histories.rul_density_curve(spark, folder), "point"),
        rul,
        0,
        len(rul),
        0.001,
    )


def test_approx_quantiles_are_within_error_bounds(spark, folder):
    actual = to_sorted_pandas(
        profiling.approx_sensor_quantiles(spark, folder), "percent"
    )
    values = sensor_values(folder)
    assert len(actual) == 6 * len(values)
    assert actual.groupby("sensor").estimate.is_monotonic_increasing.all()
    for sensor, percent, n, estimate in actual.itertuples(index=False):
        ranks = np.flatnonzero(np.sort(values[sensor]) == estimate) + 1
        assert (
            n == len(values[sensor])
            and np.abs(ranks - n * percent / 100).min() <= 0.001 * n + 1
        )


def test_approx_distinct_counts_are_within_error_bounds(spark, folder):
    readings = brute_force.load_readings(folder)
    readings[list(SENSORS)] = brute_force.finite_columns(readings, SENSORS)
    actual = profiling.approx_distinct_counts(spark, folder).collect()
    assert {row.column_name: row.n for row in actual} == readings.count().to_dict()
    for name, _, estimate in actual:
        assert estimate == pytest.approx(readings[name].nunique(), rel=0.05, abs=1)


def test_approx_distinct_counts_ignore_order_duplicates_and_partitioning(spark):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id", "id % 3000 AS few", "id % 9000 / 7 AS some"
    )
    expected = estimated_distinct_counts(df).drop("n").collect()
    for modified_df in (
        df.sortWithinPartitions(F.desc("id")),
        df.union(df).repartition(5),
    ):
        assert estimated_distinct_counts(modified_df).drop("n").collect() == expected


def test_approx_frequent_values_are_within_error_bounds(spark, folder):
    actual = to_sorted_pandas(profiling.approx_frequent_values(spark, folder))
    for sensor, values in sensor_values(folder).items():
        counts = values.value_counts()
        reported = actual[actual.sensor == sensor].set_index("value")
        assert set(counts.index[counts > 0.002 * len(values)]) <= set(reported.index)
        assert (reported.n == len(values)).all() and (
            counts[reported.index] >= 0.001 * len(values)
        ).all()
        assert (
            (reported.estimate - counts[reported.index]).abs() <= 0.001 * len(values)
        ).all()


def test_approx_roc_and_pr_auc_are_within_error_bounds(spark, folder):
    actual = to_sorted_pandas(
        evaluation.approx_curve_areas(spark, folder), "run_no", "model"
    )
    exact = pd.DataFrame(
        run_sql(evaluation_sql.MODEL_SCORE_SUMMARY, folder)
    ).sort_values(["run_no", "model"])
    assert (actual.positives + actual.negatives).tolist() == exact.n.tolist()
    np.testing.assert_allclose(actual.roc_auc, exact.roc_auc, rtol=0, atol=0.002)
    np.testing.assert_allclose(actual.pr_auc, exact.pr_auc, rtol=0, atol=0.01)
