"""Storage for a job's output tables, exports and fitted parameters."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from upkeep.functions.numeric import quoted
from upkeep.session import try_run_concurrently
from upkeep.sources.tables import create_literal_df
from upkeep.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

# RFC 4180 CSV options that preserve whitespace and microsecond timestamp precision.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read well-formed CSV files, such as the library's own exports. Fails on malformed records."""
    options = {**CSV_FORMAT, "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether `path` exists, on any Hadoop-compatible file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def read_if_present(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Recursively read the Parquet files under `paths`, or return an empty DataFrame if none exist yet."""
    if existing_paths := [path for path in paths if exists(spark, path)]:
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*existing_paths)
        )
    return create_literal_df(spark, [], schema)


class OutputFolder:
    """Named outputs under one root folder. Writing to an existing name overwrites only that output.

    The root defaults to a new folder under the session's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads the written table."""
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .options(**(options or {}))
        )
        writer.parquet(self.path(name), partitionBy=list(partition_by) or None)
        log.info("Wrote %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(quoted, df.columns))
        )

    def write_tables(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        optional: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently. Failures of `optional` tables are written to `errors`, not raised."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        step_results = try_run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )
        for name, error in step_results.errors.items():
            if name not in optional:
                raise error
        if optional:
            self.write_table("errors", step_results.error_table(self.spark))
        return step_results.results

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Export `df` as CSV files with a header, one per partition, and return a DataFrame that reads them."""
        df.write.mode("overwrite").options(**CSV_FORMAT).csv(self.path(name))
        log.info("Exported %s", self.path(name))
        return read_csv(self.spark, self.path(name), df.schema)

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step has completed."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).createNewFile(
            hadoop_path
        )

    def is_marked(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a short string as a single text file."""
        create_literal_df(self.spark, [(text,)], "value string").write.mode(
            "overwrite"
        ).text(self.path(name))

    def write_document(self, name: str, content: dict) -> None:
        """Write fitted parameters as JSON, converting NumPy arrays to lists."""
        self.write_text(name, json.dumps(content, default=lambda array: array.tolist()))

    def read_document(self, name: str) -> dict:
        """Read a stored JSON document, converting lists to NumPy arrays."""

        def convert_lists_to_arrays(obj: dict) -> dict:
            return {
                key: np.array(value) if isinstance(value, list) else value
                for key, value in obj.items()
            }

        return json.loads(
            self.spark.read.text(self.path(name)).first().value,
            object_hook=convert_lists_to_arrays,
        )
