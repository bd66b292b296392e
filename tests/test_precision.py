"""Tests for the numerical precision of statistics on values with a large offset."""

import numpy as np
import pyarrow as pa

from tests.support import to_sorted_pandas
from upkeep.operators.scaling import Scaling, measure


def test_standardization_is_shift_invariant(spark):
    values = np.random.default_rng(9).normal(size=100_000)
    df = spark.createDataFrame(
        pa.table({"plain": values, "shifted": values + 1e6})
    ).coalesce(1)
    standardized = to_sorted_pandas(
        df.withColumns(Scaling.of(measure(df, df.columns)).standardized())
    )
    np.testing.assert_allclose(
        standardized.shifted, standardized.plain, rtol=0, atol=1e-9
    )
