"""Single-pass approximate statistics using mergeable sketches, which shuffle only kilobytes at any table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.numeric import finite
from upkeep.operators.columns import melt_finite

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15


def estimated_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate percentiles per column. Each estimate is an observed value within `rank_error` * n of the target rank."""
    accuracy = math.ceil(4 / rank_error)
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    aggregated_df = (
        melt_finite(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.lit(list(percentiles)).alias("percent"),
            estimates.alias("estimate"),
        )
    )
    exploded_df = aggregated_df.select(
        "column_name", "n", F.inline(F.arrays_zip("percent", "estimate"))
    )
    return exploded_df.select("column_name", "percent", "n", "estimate")


def estimated_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count `n` and its approximate distinct count."""

    def build_stats_expr(name: str, data_type: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = finite(name) + 0.0 if data_type in ("float", "double") else F.col(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
        )
        # Union the sketch with itself; without a union, its estimate depends on the input order.
        estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            estimate.alias("estimate"),
        )

    aggregated_df = df.agg(
        F.array(*(build_stats_expr(*column) for column in df.dtypes)).alias("columns")
    )
    return aggregated_df.select(F.inline("columns"))


def estimated_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's heavy hitters: all values with relative frequency above `share`, and none below `share` / 2."""
    # A sketch tracking t items has a count error below 3.5 n / t, which here is less than n * `share` / 4.
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("value") + 0.0, F.lit(k), F.lit(max_items_tracked)
    )
    aggregated_df = (
        melt_finite(df, columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("n"), top_k.alias("top"))
    )
    candidates_df = aggregated_df.select(
        "column_name", "n", F.inline("top").alias("value", "estimate")
    )
    frequent_df = candidates_df.filter(F.col("estimate") >= 0.75 * share * F.col("n"))
    return frequent_df.select("column_name", "value", "n", "estimate")
