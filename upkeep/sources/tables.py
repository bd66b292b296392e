"""Reading the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from upkeep.sources.schemas import TABLES


class SchemaError(ValueError):
    """Raised when a table does not have the required columns or types."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def check_schema(
    df: DataFrame, expected_types: Mapping[str, str], name: str
) -> DataFrame:
    """Select the expected columns in order. Raises `SchemaError` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'absent')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaError(
            f"Table {name} does not match its schema: {'; '.join(mismatches)}"
        )
    return df if df.columns == list(expected_types) else df.select(*expected_types)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return check_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name], name
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, e.g. fitted parameters. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union the DataFrames by column name, or return an empty DataFrame if there are none."""
    return reduce(
        lambda acc, df: acc.unionByName(df), dfs, create_literal_df(spark, [], schema)
    )
