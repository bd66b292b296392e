"""Helpers for reading input tables as streams and running streaming queries with checkpoint recovery."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from upkeep.sources.outputs import OutputFolder, exists
from upkeep.sources.schemas import TABLES, to_ddl
from upkeep.sources.tables import table_path
from upkeep.sources.workspace import tidy

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
ROWS_PER_BATCH = 500_000_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and restart settings for a streaming query.

    Without an `interval` (such as '5 seconds'), the query processes the available data and stops. With one, it
    keeps running and restarts from its checkpoint after a failure, using exponential backoff.

    Most queries read up to `files_per_batch` files per micro-batch. Those that count rows in arrival order must
    read all pending files to sort the rows, so they process `rows_per_batch` rows at a time instead.
    """

    interval: str | None = None
    files_per_batch: int | None = FILES_PER_BATCH
    restarts: int = 12
    first_wait_seconds: float = 1.0
    longest_wait_seconds: float = 60.0
    rows_per_batch: int = ROWS_PER_BATCH


AVAILABLE_NOW = TriggerConfig()
AVAILABLE_NOW_NO_FILE_LIMIT = TriggerConfig(files_per_batch=None)


def file_reader(spark: SparkSession, trigger_config: TriggerConfig) -> DataStreamReader:
    """Return a stream reader that reads files in arrival order, with an optional file limit per trigger."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        if trigger_config.files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    if not exists(spark, table_path(data_dir, table_name)):
        raise FileNotFoundError(
            f"There is no table at {table_path(data_dir, table_name)}"
        )
    # The file source can stream a single file only if the path is a glob pattern.
    return (
        file_reader(spark, trigger_config)
        .schema(to_ddl(TABLES[table_name]))
        .parquet(table_path(data_dir, f"{{{table_name}}}"))
    )


def fit_once(
    folder: OutputFolder, fit: Callable[[OutputFolder], object]
) -> OutputFolder:
    """Return the stream's model folder, calling `fit` to populate it on the first run. Restarts reuse the model."""
    model_folder = folder.child("model")
    if not exists(folder.spark, model_folder.path("fitted")):
        fit(model_folder)
        model_folder.write_table(
            "fitted", folder.spark.sql("SELECT current_timestamp() AS fitted_at")
        )
    return model_folder


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context to avoid recomputing it within a batch."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _start_with_state_store(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query with the RocksDB state store, unless the session already configures a provider.

    Keys never expire, so state must be kept off the JVM heap.
    """
    with _QUERY_START_LOCK:
        if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
            return writer.start()
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)


def _run_with_restarts(
    spark: SparkSession, writer: DataStreamWriter, trigger_config: TriggerConfig
) -> None:
    failures = 0
    while True:
        query = _start_with_state_store(spark, writer)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            failures = 1 if query.recentProgress else failures + 1
            if trigger_config.interval is None or failures > trigger_config.restarts:
                raise
            backoff_seconds = min(
                trigger_config.first_wait_seconds * 2 ** (failures - 1),
                trigger_config.longest_wait_seconds,
            )
            log.warning(
                "The stream failed and restarts in %g seconds",
                backoff_seconds,
                exc_info=True,
            )
            time.sleep(backoff_seconds)
        finally:
            query.stop()


def run_stream(
    stream_df: DataFrame,
    folder: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows. A batch may be reprocessed after a failure."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", folder.path("checkpoint")
    )
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    _run_with_restarts(
        folder.spark,
        writer.foreachBatch(tidy(process_batch)).trigger(**trigger),
        trigger_config,
    )
