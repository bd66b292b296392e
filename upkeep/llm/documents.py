"""Helpers for reading documents and passing their text to tasks in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.arrays import vector
from upkeep.sources.tables import table_path

T = TypeVar("T")

MAX_BATCH_BYTES = 4 * 2**20
MAX_BATCH_ROWS = 10_000
MAX_MODEL_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_id() -> Column:
    return F.col("doc_id").cast("bigint")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id().alias("doc_id"), sanitized_text().alias("text"))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_rows` rows and `max_bytes` of `text`. A longer text is yielded alone, untruncated."""
    for batch in batches:
        byte_offsets = np.concatenate(
            [[0], np.cumsum(vector(pc.binary_length(batch["text"])), dtype=np.int64)]
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, side="right"
                    )
                )
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets that delimit its values."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of `values` between consecutive element offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    large_array = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )
    return large_array.cast(pa.binary())


def broadcast_with_worker_cache(
    spark: SparkSession, deserialize: Callable[[bytes], T], model_bytes: bytes
) -> Callable[[], T]:
    """Broadcast a serialized model. Each Python worker deserializes it once and caches it across tasks."""
    if len(model_bytes) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(model_bytes)} bytes is too large to send to every executor"
        )
    model_broadcast = spark.sparkContext.broadcast({"model": model_bytes})

    def get_model() -> T:
        cache = model_broadcast.value
        if "built" not in cache:
            cache["built"] = deserialize(cache["model"])
        return cache["built"]

    return get_model
