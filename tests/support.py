"""Helpers for creating test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from upkeep.operators.points import Points
from upkeep.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(data_dir, name, rows):
    """Append dict rows to an input table as a new Parquet file. Missing columns are written as null."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.register("stored", pq.read_table(path))
                connection.execute(f"CREATE TABLE {name} AS FROM stored")
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def to_sorted_pandas(df, *sort_columns):
    """Convert a Spark DataFrame to pandas, sorted by the given columns, if any."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def make_points(spark, features, ids=None, **columns):
    """Create multi-partition `Points` from a feature matrix. IDs default to zero-based row indices."""
    ids = np.arange(len(features)) if ids is None else ids
    table = pa.table(
        {
            "id": ids,
            "features": pa.array(list(features), pa.list_(pa.float64())),
            **columns,
        }
    )
    return Points.stored(spark.createDataFrame(table).repartition(3))


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value)
            for name, value in row.items()
            if name not in float_cols and not isinstance(value, list)
        ]
        return exact_values, [
            -math.inf if row[name] is None else float(f"{row[name]:.8g}")
            for name in row
            if name in float_cols
        ]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        if list(row) != list(expected_row) or not all(
            _values_match(row[name], expected_row[name], tolerance) for name in row
        ):
            pytest.fail(f"Found\n{row}\ninstead of\n{expected_row}")


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]
