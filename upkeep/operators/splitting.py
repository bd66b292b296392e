"""Exact-size random splits and folds, without shuffling the full DataFrame.

Rows are ordered by a hash of their key. Counts per hash prefix locate the row at each split
boundary, and every row is then assigned to a split by comparing it with those boundary rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from upkeep.functions.draws import SEED, random_bits
from upkeep.functions.numeric import indicator

FOLDS = 5
# Hash buckets with at most this many rows are small enough to sort when locating a boundary.
SORTABLE_ROWS = 1_000_000
_BITS_PER_PASS = 10

Quota = Callable[[Mapping[Hashable, int]], Mapping[Hashable, Sequence[int]]]


class _SplitBoundary(NamedTuple):
    """Position of a split's first row: a zero-based `offset` into a hash-prefix bucket of size `rows`."""

    stratum: Hashable
    offset: int
    prefix: int | None = None
    rows: int = 0

    def narrowed(self, prefix_counts: Sequence[Row]) -> _SplitBoundary:
        offset = self.offset
        for stratum, prefix, row_count in prefix_counts:
            if stratum == self.stratum and self.prefix in (
                None,
                prefix >> _BITS_PER_PASS,
            ):
                if offset < row_count:
                    return _SplitBoundary(stratum, offset, prefix, row_count)
                offset -= row_count
        raise RuntimeError("The rows changed while they were being split")


def _find_boundary_rows(hashed_df: DataFrame, allocate_sizes: Quota) -> list[Row]:
    """Return the stratum and sort key (`ticket`) of each split's first row, skipping each stratum's first split."""
    shift = 64 - _BITS_PER_PASS

    def count_by_prefix(df: DataFrame) -> list[Row]:
        counts = df.groupBy(
            "stratum", F.shiftright("ticket.draw", shift).alias("prefix")
        ).count()
        return sorted(counts.collect(), key=lambda row: row.prefix)

    prefix_counts, stratum_sizes = count_by_prefix(hashed_df), Counter()
    for stratum, _, row_count in prefix_counts:
        stratum_sizes[stratum] += row_count
    boundaries = [
        _SplitBoundary(stratum, offset).narrowed(prefix_counts)
        for stratum, split_counts in allocate_sizes(stratum_sizes).items()
        for offset in accumulate(split_counts)
        if offset < stratum_sizes[stratum]
    ]
    if not boundaries:
        return []
    while (
        max(boundary.rows for boundary in boundaries) > SORTABLE_ROWS
        and shift >= _BITS_PER_PASS
    ):
        candidates = hashed_df.filter(
            F.shiftright("ticket.draw", shift).isin([b.prefix for b in boundaries])
        )
        shift -= _BITS_PER_PASS
        prefix_counts = count_by_prefix(candidates)
        boundaries = [boundary.narrowed(prefix_counts) for boundary in boundaries]

    row_number = F.row_number().over(
        Window.partitionBy("stratum", "prefix").orderBy("ticket")
    )
    boundary_df = (
        hashed_df.withColumn("prefix", F.shiftright("ticket.draw", shift))
        .filter(F.col("prefix").isin([boundary.prefix for boundary in boundaries]))
        .withColumn("offset", row_number - 1)
        .filter(
            reduce(
                or_,
                (
                    F.expr(f"prefix = {b.prefix} AND offset = {b.offset}")
                    for b in boundaries
                ),
            )
        )
    )
    rows_by_position = {
        (row.stratum, row.prefix, row.offset): row for row in boundary_df.collect()
    }
    return [
        rows_by_position[boundary.stratum, boundary.prefix, boundary.offset]
        for boundary in boundaries
    ]


def _assign_stratified_splits(
    df: DataFrame,
    keys: Sequence[str],
    by: str | None,
    allocate_sizes: Quota,
    salt: str,
    seed: int,
) -> Column:
    """Return each row's split index. `allocate_sizes` maps stratum sizes to the split sizes within each stratum."""
    stratum = F.col(by) if by else F.lit(0)
    sort_key = F.struct(random_bits(salt, *keys, seed=seed).alias("draw"), *keys)
    hashed_df = df.select(stratum.alias("stratum"), sort_key.alias("ticket"))
    split_index = F.lit(0)
    for row in _find_boundary_rows(hashed_df, allocate_sizes):
        boundary = F.struct(*map(F.lit, row.ticket)).cast(
            hashed_df.schema["ticket"].dataType
        )
        split_index += indicator(
            stratum.eqNullSafe(row.stratum) & (sort_key >= boundary)
        )
    return split_index


def split_column(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float,
    by: str | None = None,
    seed: int = SEED,
) -> Column:
    """Label exactly ceil(test_fraction * n) random rows 'test' and the rest 'train'. Keys must be unique.

    Test rows are stratified on `by` using the largest remainder method, with ties going to the lower class value.
    """

    def allocate_sizes(sizes: Mapping[Hashable, int]) -> dict[Hashable, list[int]]:
        total = sum(sizes.values())
        n_test = math.ceil(Fraction(str(test_fraction)) * total)
        test_sizes = {
            stratum: n_test * size // total for stratum, size in sizes.items()
        }
        ranked_strata = sorted(
            sizes,
            key=lambda stratum: (
                -(n_test * sizes[stratum] % total),
                stratum is None,
                stratum,
            ),
        )
        for stratum in ranked_strata[: n_test - sum(test_sizes.values())]:
            test_sizes[stratum] += 1
        return {
            stratum: [test_sizes[stratum], size - test_sizes[stratum]]
            for stratum, size in sizes.items()
        }

    return F.when(
        _assign_stratified_splits(df, keys, by, allocate_sizes, "split", seed) == 0,
        "test",
    ).otherwise("train")


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float,
    by: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column with the train/test label from `split_column`."""
    return df.withColumn("split", split_column(df, keys, test_fraction, by, seed))


def with_folds(
    df: DataFrame, keys: Sequence[str], by: str, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes differ by at most one, both per class of `by` and overall."""

    def allocate_sizes(sizes: Mapping[Hashable, int]) -> dict[Hashable, list[int]]:
        fold_sizes, offset = {}, 0
        for stratum in sorted(sizes, key=lambda stratum: (stratum is None, stratum)):
            base_size, remainder = divmod(sizes[stratum], n_folds)
            # Distribute the remainder round-robin, starting where the previous class stopped.
            fold_sizes[stratum] = [
                base_size + ((fold - offset) % n_folds < remainder)
                for fold in range(n_folds)
            ]
            offset += remainder
        return fold_sizes

    return df.withColumn(
        "fold", _assign_stratified_splits(df, keys, by, allocate_sizes, "fold", seed)
    )


def split_sizes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per split and class."""
    return df.groupBy("split", *by).agg(F.count("*").alias("n"))
