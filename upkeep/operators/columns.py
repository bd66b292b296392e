"""Helpers for selecting columns by type and unpivoting them to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, NumericType, StringType

from upkeep.functions.numeric import is_finite, nan_to_null, quoted
from upkeep.sources.tables import SchemaError, create_literal_df, union_all


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_numeric(df: DataFrame) -> DataFrame:
    """Return `df` if all of its columns are numeric; otherwise raise `SchemaError`."""
    non_numeric = [name for name in df.columns if name not in numeric_columns(df)]
    if non_numeric:
        raise SchemaError(
            f"These columns are not numeric after encoding: {', '.join(non_numeric)}"
        )
    return df


def cast_numerics_to_double(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cast every numeric column to double, except `keys`, which would lose precision."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name in numeric_columns(df)
            if name not in keys
        }
    )


def recorded(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are returned unchanged."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return nan_to_null(name) if is_float else F.col(name)


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` into rows of `id_columns`, `column_name` and a double `value`."""
    value_columns = [
        F.expr(f"double({name}) AS {name}") for name in map(quoted, columns)
    ]
    return df.unpivot(list(id_columns), value_columns, "column_name", "value")


def melt_finite(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot with `melt`, dropping null, NaN and infinite values."""
    return melt(df, columns, id_columns).filter(is_finite("value"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct finite values in `melt_finite` format, with their counts in `copies`.

    Imputed values, labels and other repeated values collapse to one row each, but the output for continuous
    measurements still grows with the table. Bigints are counted before the cast to double, which cannot
    distinguish large values.
    """
    bigint_columns = [
        name for name in columns if df.schema[name].dataType == LongType()
    ]
    count_expr = F.count("*").alias("copies")
    count_dfs = [
        melt_finite(df.groupBy(name).agg(count_expr), [name], ["copies"])
        for name in bigint_columns
    ]
    if other_columns := [name for name in columns if name not in bigint_columns]:
        count_dfs.append(
            melt_finite(df, other_columns)
            .groupBy("column_name", "value")
            .agg(count_expr)
        )
    return union_all(
        df.sparkSession, count_dfs, "column_name string, value double, copies bigint"
    )


def posexplode_nonempty(
    array: Column | str, position_alias: str, value_alias: str
) -> Column:
    """Explode an array known to be non-empty into one row per element, with its position.

    With plain `posexplode`, Spark infers a non-empty filter and pushes it down, which builds the array twice.
    """
    return F.posexplode_outer(array).alias(position_alias, value_alias)


def add_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each `column_name` missing from `stats_df`, with 0 in `count_columns` and null elsewhere."""
    names_df = create_literal_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, list(count_columns)
    )


def name_at(names: Sequence[str], position: Column | str) -> Column:
    """Return the name at the zero-based `position`."""
    return F.get(F.lit(list(names)).cast("array<string>"), position)
