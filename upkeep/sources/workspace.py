"""Intermediate tables stored in a folder shared by all executors.

Results that are read more than once, or that end an iteration, are persisted there. They survive executor loss
and truncate the lineage of downstream plans. A job deletes its intermediate tables when it finishes, except those
that its result still reads.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

P = ParamSpec("P")
T = TypeVar("T")


class _JobContext:
    """Tracks the running job's intermediate `tables`. Pickles as an empty instance when sent to a task."""

    def __init__(self) -> None:
        self.tables: ContextVar[list[DataFrame]] = ContextVar("working tables")

    def __reduce__(self) -> tuple:
        return _JobContext, ()

    def note(self, table: DataFrame) -> DataFrame:
        self.tables.get([]).append(table)
        return table


_job_context = _JobContext()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, initializing it if needed. Must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir and (
        active_dir is None
        or urlparse(configured_dir).path.strip("./") not in active_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="upkeep-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    return f"{get_shared_folder(spark)}/upkeep-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def persist_as_parquet(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Materialize `df` as an intermediate Parquet table, so downstream steps scan only the data they need."""
    path = new_temp_path(df.sparkSession, prefix)
    df.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    return _job_context.note(df.sparkSession.read.schema(df.schema).parquet(path))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Suited to intermediate tables that are small or always read in full."""
    get_shared_folder(df.sparkSession)
    # `toDF` assigns new attribute IDs, avoiding ambiguous columns when joining back to the source DataFrame.
    return _job_context.note(df.checkpoint()).toDF(*df.columns)


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with the values of `aggregates` computed over it.

    An `Observation` would avoid the second scan, but in Spark 4.1 it leaves the session unable to apply
    newly fitted MLlib models.
    """
    table = materialize(df)
    return table, list(table.agg(*aggregates).first())


def _get_input_folders(df: DataFrame) -> set[str]:
    """Return the checkpoint and file source paths that `df` reads, including in subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    folders = set()
    for leaf in (
        leaf
        for subplan in (plan, *to_list(plan.subqueriesAll()))
        for leaf in to_list(subplan.collectLeaves())
    ):
        if (
            leaf.nodeName() == "LogicalRDD"
            and (checkpoint := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            folders.add(checkpoint.get())
        elif (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            folders.update(
                path.toString()
                for path in to_list(leaf.relation().location().rootPaths())
            )
    return folders


def _delete_unreferenced_tables(tables: list[DataFrame], result: object) -> None:
    referenced_folders = (
        _get_input_folders(result)
        if tables and isinstance(result, DataFrame)
        else set()
    )
    for table in tables:
        spark, (folder,) = table.sparkSession, _get_input_folders(table)
        if folder in referenced_folders:
            _job_context.note(table)
        else:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def tidy(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to delete its intermediate tables on exit, except those the returned DataFrame reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        tables, result = [], None
        token = _job_context.tables.set(tables)
        try:
            return (result := job(*args, **kwargs))
        finally:
            _job_context.tables.reset(token)
            _delete_unreferenced_tables(tables, result)

    return wrapper
