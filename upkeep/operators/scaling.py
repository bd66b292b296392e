"""Mean imputation and standardization.

Column statistics are computed in one pass and embedded in later query plans as literals, so applying
them needs no join and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.numeric import finite
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.tables import create_literal_df

SCALING_SCHEMA = "feature string, position int, mean double, scale double"
# Spark only uses codegen for narrow aggregation buffers, and each column adds ten buffer fields.
_COLUMNS_PER_AGGREGATE = 4


@dataclass(frozen=True)
class ColumnStats:
    """Count, mean, population variance and range of a column's finite values."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class TableStats:
    rows: int
    columns: dict[str, ColumnStats]

    def select(self, names: Sequence[str]) -> TableStats:
        return TableStats(self.rows, {name: self.columns[name] for name in names})


def clamped_mean(value: Column | str) -> Column:
    """Return the mean clamped to [min, max], so that the mean of a constant column is exact.

    Integer parts sum without rounding error, so averaging them separately preserves precision at large magnitudes.
    """
    integer_part = F.rint(value)
    mean = F.avg(integer_part) + F.avg(
        (F.col(value) if isinstance(value, str) else value) - integer_part
    )
    return F.least(F.greatest(mean, F.min(value)), F.max(value))


def _aggregate_column_stats(
    df: DataFrame, columns: Sequence[str], offset: int
) -> DataFrame:
    values_df = df.select(*map(finite, columns)).toDF(
        *(f"v{i}" for i in range(len(columns)))
    )
    agg_exprs = [
        F.struct(F.count(v), clamped_mean(v), F.var_pop(v), F.min(v), F.max(v))
        for v in values_df.columns
    ]
    return values_df.agg(F.lit(offset), F.count("*"), F.array(*agg_exprs))


def measure(df: DataFrame, columns: Sequence[str]) -> TableStats:
    """Compute statistics for numeric columns in one query, with one aggregation per batch of columns."""
    offsets = range(0, max(len(columns), 1), _COLUMNS_PER_AGGREGATE)
    batch_dfs = [
        _aggregate_column_stats(
            df, columns[offset : offset + _COLUMNS_PER_AGGREGATE], offset
        )
        for offset in offsets
    ]
    results = sorted(
        reduce(lambda acc, batch_df: acc.union(batch_df), batch_dfs).collect()
    )
    row_count = results[0][1]
    column_stats = [stats for *_, batch_stats in results for stats in batch_stats]
    return TableStats(
        row_count,
        {
            name: ColumnStats(*stats)
            for name, stats in zip(columns, column_stats, strict=True)
        },
    )


def fill_with_means(df: DataFrame, stats: TableStats) -> DataFrame:
    """Replace null, NaN and infinite values in each column of `stats` with the mean of its finite values."""
    means = {name: F.lit(column.mean) for name, column in stats.columns.items()}
    return df.withColumns(
        {name: F.coalesce(finite(name), mean) for name, mean in means.items()}
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and scale of each feature. A constant or empty feature has scale 1."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def of(cls, stats: TableStats, filled: bool = True) -> Scaling:
        """Build a scaler from the population standard deviation, taken after mean imputation if `filled` is true."""

        def compute_scale(column: ColumnStats) -> float:
            if column.minimum == column.maximum:
                return 1.0
            # Imputed values equal the mean, so they add to the denominator but not to the sum of squares.
            return (
                math.sqrt(column.variance * (column.n / stats.rows if filled else 1.0))
                or 1.0
            )

        columns = stats.columns.values()
        return cls(
            tuple(stats.columns),
            tuple(column.mean for column in columns),
            tuple(map(compute_scale, columns)),
        )

    def scaled(self) -> dict[str, Column]:
        """Return (value - mean) / scale for each feature, with null for missing values."""
        params = zip(self.features, self.means, self.scales, strict=True)
        return {
            name: (finite(name) - F.lit(mean)) / scale for name, mean, scale in params
        }

    def standardized(self) -> dict[str, Column]:
        """Return the scaled features, with missing values imputed as 0 (the scaled mean)."""
        return {
            name: F.coalesce(value, F.lit(0.0)) for name, value in self.scaled().items()
        }

    def vector(self) -> Column:
        """Return the standardized features as a single array column."""
        return F.array(*self.standardized().values())

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            self.features,
            range(len(self.features)),
            self.means,
            self.scales,
            strict=True,
        )
        return create_literal_df(spark, rows, SCALING_SCHEMA)

    def save(self, folder: OutputFolder) -> DataFrame:
        return folder.write_table("scaling", self.to_table(folder.spark))

    @classmethod
    def load(cls, folder: OutputFolder) -> Scaling:
        rows = sorted(
            folder.read_table("scaling", SCALING_SCHEMA).collect(),
            key=lambda row: row.position,
        )
        features, _, means, scales = zip(*rows, strict=True)
        return cls(features, means, scales)
