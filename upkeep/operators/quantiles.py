"""Exact quantiles without sorting or collecting a whole group.

Spark's `percentile` holds all distinct values of a group in one task. This module instead uses a histogram
to locate the bin containing each target rank, then refines only those bins. Each pass narrows a bin by a
factor of several thousand, so three or four passes are enough for a trillion values.

A bin contains `_size` of its group's `_n` values, from `_low` to `_high`. `_first` counts the values below it.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from upkeep.functions.numeric import indicator
from upkeep.operators.joins import (
    join_lookup,
    estimated_bytes,
    broadcast_or_salted_join,
)
from upkeep.sources.workspace import materialize_with_aggregates

# Bins with at most this many values are split into one bin per distinct value.
RESOLVABLE_VALUES = 1_000_000
_SUB_BINS = 8192
# 128 bins per power of two. The bin index is monotonic in the value and needs no known range. The offset
# relies on log2 of every positive double being greater than -1100.
_LOGARITHMIC_BIN = "if(_value = 0, 0, bigint(signum(_value)) * floor((log2(abs(_value)) + 1100) * 128))"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _aggregate_bins(
    values: DataFrame, group_cols: Sequence[str], slot: Column
) -> DataFrame:
    agg_exprs = ("sum(_copies) AS _size", "min(_value) AS _low", "max(_value) AS _high")
    return values.groupBy(*group_cols, slot.alias("_slot")).agg(*map(F.expr, agg_exprs))


def _histogram(values: DataFrame, group_cols: Sequence[str], slot: str) -> DataFrame:
    """Compute each non-empty bin's size and range, and the cumulative count of the preceding bins in its group."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_bins(values, group_cols, F.expr(slot)).withColumn(
        "_earlier", F.zeroifnull(F.sum("_size").over(preceding_window))
    )


def _interpolation_sql(position: str) -> str:
    """Build a SQL aggregate that interpolates between the ranks around `position`. Requires single-value bins."""
    lower, upper = (
        f"max(_low) FILTER (WHERE _first <= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group, with a quantile column for each named probability p.

    Quantiles are interpolated linearly at position p(n - 1) of the sorted values. Values must be
    finite and group keys must not be null. `copies` optionally names a column of frequency weights.
    """
    values_df = df.select(*group_cols, value, copies or F.lit(1)).toDF(
        *group_cols, "_value", "_copies"
    )
    positions = {name: f"{p}D * (_n - 1)" for name, p in probabilities.items()}
    has_target_rank = " OR ".join(
        f"(_first <= ceil({position}) AND floor({position}) < _first + _size)"
        for position in positions.values()
    )
    is_resolvable = f"_size <= {RESOLVABLE_VALUES} OR _low = _high"
    sub_bin = f"if({is_resolvable}, _value, floor((_value - _low) / (_high - _low) * {_SUB_BINS}))"

    bins_df = _histogram(values_df, group_cols, _LOGARITHMIC_BIN).withColumns(
        {
            "_n": F.sum("_size").over(Window.partitionBy(*group_cols)),
            "_first": F.col("_earlier"),
        }
    )
    is_last_pass = False
    while not is_last_pass:
        bins_df = bins_df.filter(has_target_rank).drop("_slot", "_earlier")
        all_resolvable = F.expr(f"count_if(NOT ({is_resolvable})) = 0")
        bins_df, (size_bytes, is_last_pass) = materialize_with_aggregates(
            bins_df, estimated_bytes(bins_df), all_resolvable
        )
        candidates_df = broadcast_or_salted_join(
            values_df, bins_df, size_bytes, group_cols
        ).filter("_value BETWEEN _low AND _high")
        bins_df = _histogram(
            candidates_df, [*group_cols, "_n", "_first"], sub_bin
        ).withColumn("_first", F.expr("_first + _earlier"))

    quantile_exprs = [
        F.expr(_interpolation_sql(position)).alias(name)
        for name, position in positions.items()
    ]
    return (
        bins_df.filter(has_target_rank)
        .groupBy(*group_cols, "_n")
        .agg(*quantile_exprs)
        .drop("_n")
    )


def overall_quantile(df: DataFrame, value: str, probability: float) -> float | None:
    """Return one quantile of a whole column, or None if there are no rows.

    A single histogram is small enough to collect to the driver, so the next pass uses a filter instead of a join.
    """
    values_df = df.select(value, F.lit(1)).toDF("_value", "_copies")

    def collect_histogram(input_df: DataFrame, slot: Column) -> list[Row]:
        return sorted(
            _aggregate_bins(input_df, [], slot)
            .select("_low", "_high", "_size")
            .collect()
        )

    if not (bins := collect_histogram(values_df, F.expr(_LOGARITHMIC_BIN))):
        return None
    position = probability * (sum(size for *_, size in bins) - 1)
    while True:
        offsets = list(accumulate((size for *_, size in bins), initial=0))
        lower_bin, upper_bin = (
            bisect_right(offsets, round_fn(position)) - 1
            for round_fn in (math.floor, math.ceil)
        )
        low, high, _ = bins[lower_bin]
        if lower_bin < upper_bin or low == high:
            return high + (bins[upper_bin]["_low"] - high) * (position % 1)
        position -= offsets[lower_bin]
        candidates_df = values_df.filter(F.col("_value").between(low, high))
        bins = collect_histogram(
            candidates_df, F.floor((F.col("_value") - low) / (high - low) * _SUB_BINS)
        )


def flag_above_quantile(
    df: DataFrame, score: str, share: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `threshold`, the group's quantile at 1 - share, and `flag`, which is 1 for scores strictly above it."""
    if group_cols:
        with_threshold_df = join_lookup(
            df, quantiles(df, group_cols, score, {"threshold": 1 - share}), group_cols
        )
    else:
        with_threshold_df = df.withColumn(
            "threshold", F.lit(overall_quantile(df, score, 1 - share)).cast("double")
        )
    return with_threshold_df.withColumn(
        "flag", indicator(F.col(score) > F.col("threshold"))
    )
