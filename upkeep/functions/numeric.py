"""Column expressions for numeric values that may be null, NaN or infinite."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Numbers = TypeVar("Numbers", Column, np.ndarray)


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _as_double(value: Column | str) -> Column:
    return (
        F.expr(f"double({quoted(value)})")
        if isinstance(value, str)
        else value.cast("double")
    )


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(_as_double(value)) < math.inf


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    double_col = _as_double(value)
    return F.when(F.abs(double_col) < math.inf, double_col)


def nan_to_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN with null. Infinite values are preserved."""
    return F.nanvl(_as_double(value), F.lit(None))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def weighted_sum(array_col: str, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and fixed weights, unrolled to enable Spark code generation."""
    return F.expr(
        " + ".join(
            f"{quoted(array_col)}[{i}] * {weight}D" for i, weight in enumerate(weights)
        )
    )


def round_significant_bits(value: Numbers) -> Numbers:
    """Round finite values to 38 significant bits (Veltkamp's splitting).

    Mathematically equal results often differ in their low-order bits depending on summation order.
    Dropping those bits makes them compare equal, so tie-breaking rules apply and reruns are reproducible.
    """
    scaled = value * float(2**15 + 1)
    return scaled - (scaled - value)
