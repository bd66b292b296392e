"""Correlation matrices as tables with one row per ordered pair of columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.functions.numeric import finite
from upkeep.operators.columns import posexplode_nonempty, value_counts
from upkeep.operators.joins import fits_broadcast, broadcast_or_salted_join
from upkeep.operators.ordering import running_totals
from upkeep.operators.scaling import Scaling
from upkeep.sources.tables import create_literal_df
from upkeep.sources.workspace import materialize, materialize_with_aggregates

_BYTES_PER_RANK = 24


def product_sums(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise products) of `columns` in one aggregation.

    Each matrix row is a separate group, since Spark skips codegen for an aggregation with hundreds of sums.
    """
    names = [f"v{index}" for index in range(len(columns))]
    exploded_df = (
        df.select(*columns)
        .toDF(*names)
        .select("*", F.posexplode(F.array(*names)).alias("place", "value"))
    )
    products = np.zeros((len(columns), len(columns)))
    for index, *sums in (
        exploded_df.groupBy("place")
        .agg(*(F.expr(f"sum(value * {name})") for name in names))
        .collect()
    ):
        products[index] = sums
    return products


def _pearson_from_products(
    centred_products: np.ndarray, i: int, j: int
) -> float | None:
    denominator = np.sqrt(centred_products[i, i] * centred_products[j, j])
    return (
        float(np.clip(centred_products[i, j] / denominator, -1, 1))
        if denominator > 0
        else None
    )


def pearson_rows(
    columns: Sequence[str], centred_products: np.ndarray
) -> list[tuple[str, str, float | None]]:
    """Return every ordered pair of columns with its correlation, which is None if either column is constant."""
    indexed = list(enumerate(columns))
    return [
        (col_a, col_b, _pearson_from_products(centred_products, i, j))
        for i, col_a in indexed
        for j, col_b in indexed
    ]


def mean_imputed_correlations(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute Pearson correlations over all rows, imputing missing values with the column mean."""
    products = product_sums(df, list(scaling.standardized().values()))
    rows = pearson_rows(scaling.features, products)
    return create_literal_df(
        df.sparkSession, rows, "column_a string, column_b string, r double"
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each pair's Pearson correlation over the `n` rows in which both columns are finite."""
    value_pairs = (
        df.select(F.array(*map(finite, columns)).alias("values"))
        .select("values", posexplode_nonempty("values", "a", "x"))
        .filter(F.isnotnull("x"))
        .select("a", "x", posexplode_nonempty("values", "b", "y"))
        .filter(F.isnotnull("y") & (F.col("a") <= F.col("b")))
    )
    # `corr` raises an error for a constant column in ANSI mode.
    r = finite(
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    )
    clipped_r = F.when(
        (F.abs(r) > 1) | (F.col("a") == F.col("b")), F.signum(r)
    ).otherwise(r)
    upper_triangle = value_pairs.groupBy("a", "b").agg(
        F.count("*").alias("n"), clipped_r.alias("r")
    )

    indexed = list(enumerate(columns))
    column_pairs = [
        (col_a, col_b, min(i, j), max(i, j))
        for i, col_a in indexed
        for j, col_b in indexed
    ]
    column_pairs_df = create_literal_df(
        df.sparkSession, column_pairs, "column_a string, column_b string, a int, b int"
    )
    full_matrix = column_pairs_df.join(F.broadcast(upper_triangle), ["a", "b"], "left")
    return full_matrix.select("column_a", "column_b", F.zeroifnull("n").alias("n"), "r")


def centred_ranks(df: DataFrame) -> DataFrame:
    """Replace each value with its rank in its column minus the mean rank. All values must be finite doubles.

    Only distinct values are ranked, and ties receive their average rank.
    """
    counts = materialize(value_counts(df, df.columns))
    cumulative_counts = running_totals(
        counts, ["column_name"], ["value"], {"reached": F.col("copies")}
    )
    centred_rank = F.col("reached") - (F.col("copies") + F.col("total_reached")) / 2
    column_filters = {name: F.col("column_name") == name for name in df.columns}
    ranks = cumulative_counts.select(
        "column_name", "value", centred_rank.alias("_rank")
    )
    ranks, lookup_sizes = materialize_with_aggregates(
        ranks,
        *(
            F.count_if(condition) * _BYTES_PER_RANK
            for condition in column_filters.values()
        ),
    )
    for (name, condition), lookup_bytes in zip(
        column_filters.items(), lookup_sizes, strict=True
    ):
        lookup_df = ranks.filter(condition).select(F.col("value").alias(name), "_rank")
        df = (
            broadcast_or_salted_join(df, lookup_df, lookup_bytes, [name])
            .drop(name)
            .withColumnRenamed("_rank", name)
        )
        if not fits_broadcast(lookup_bytes):
            df = materialize(df)
    return df.select(*column_filters)


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman correlations over the `n` rows in which all columns are finite."""
    ranks = centred_ranks(
        materialize(df.select(*(finite(name).alias(name) for name in columns)).dropna())
    )
    products = product_sums(ranks, [*map(F.col, columns), F.lit(1)])
    n = int(products[-1, -1])
    rows = [
        (col_a, col_b, n, rho) for col_a, col_b, rho in pearson_rows(columns, products)
    ]
    return create_literal_df(
        df.sparkSession, rows, "column_a string, column_b string, n bigint, rho double"
    )


def cramers_v(contingency_df: DataFrame) -> DataFrame:
    """Compute Cramer's V for each (column_a, column_b) from its non-zero contingency counts `n` by (bin_a, bin_b)."""
    pair_keys = ["column_a", "column_b"]
    n = F.col("n").cast("double")
    marginals = [
        F.sum(n).over(Window.partitionBy(*pair_keys, bin_column))
        for bin_column in ("bin_a", "bin_b")
    ]
    terms_df = contingency_df.withColumn(
        "share", (n / marginals[0]) * (n / marginals[1])
    )
    phi_squared = F.greatest(F.sum("share") - 1, F.lit(0.0))
    min_dof = F.least(F.count_distinct("bin_a"), F.count_distinct("bin_b")) - 1
    return terms_df.groupBy(*pair_keys).agg(
        F.sum("n").alias("n"), F.sqrt(F.try_divide(phi_squared, min_dof)).alias("v")
    )
