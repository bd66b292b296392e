"""DataFrames of feature vectors, with helpers for vectorized scoring and aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_matrix
from upkeep.functions.draws import uniform
from upkeep.sources.workspace import materialize_with_aggregates

# Target maximum number of rows that a task holds at once.
TASK_ROWS = 1_000_000
SAMPLE_ROWS = 4096
# MLlib's forests store a count per tree with every row, which makes each row several times larger.
ENSEMBLE_TASK_ROWS = 200_000
# Cells vary in cost, so balancing the load takes several waves of tasks with about this many rows each.
CELL_TASK_ROWS = 125_000
# Each task returns partial sums on every pass; smaller partitions do not justify that overhead.
_MIN_PASS_ROWS = 4000
_PARTIALS_PER_MERGE = 32


@dataclass(frozen=True)
class Points:
    """A DataFrame with a unique bigint `id` and an array of finite `features`, plus its row count."""

    frame: DataFrame
    count: int
    least_task_rows: int = 1000

    @classmethod
    def stored(cls, df: DataFrame) -> Points:
        """Materialize `df` and wrap it with its row count."""
        materialized_df, (count,) = materialize_with_aggregates(df, F.count("*"))
        return cls(materialized_df, count)

    @property
    def tasks(self) -> int:
        """The target task count: up to one per core, or more if needed to stay within `TASK_ROWS`."""
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return max(
            min(cores, self.count // self.least_task_rows),
            math.ceil(self.count / TASK_ROWS),
            1,
        )

    @property
    def cell_tasks(self) -> int:
        """The task count for expensive per-cell work, rounded up to a multiple of the core count for large inputs."""
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(self.count / (CELL_TASK_ROWS * cores))
        return waves * cores if waves > 1 else self.tasks

    def require_rows(self) -> None:
        if not self.count:
            raise ValueError("There are no labelled rows to learn from")

    def spread(self) -> DataFrame:
        """Repartition small tables, which are read by few tasks, across the cores. Large tables need no shuffle."""
        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return (
            self.frame.repartition(self.tasks, "id")
            if self.tasks <= cores
            else self.frame
        )

    def dealt_for_ensembles(self) -> DataFrame:
        """Repartition and sort deterministically, keeping partitions small regardless of the file layout."""
        waves = max(math.ceil(self.count / (ENSEMBLE_TASK_ROWS * self.tasks)), 1)
        return self.frame.repartition(waves * self.tasks, "id").sortWithinPartitions(
            "id"
        )

    def sample(self, salt: str, sample_size: int = SAMPLE_ROWS) -> np.ndarray:
        """Return the features of about `sample_size` random points. The sample is independent of row order."""
        sample_df = self.frame.filter(
            uniform(salt, "id") * self.count < sample_size
        ).select("id", "features")
        return to_matrix(sample_df.toArrow().sort_by("id")["features"])

    @contextmanager
    def cached(self) -> Iterator[Points]:
        """Repartition the points if needed and cache them on the executors for iterative algorithms.

        Concurrent jobs on the same points should share one outer context. Nested contexts reuse its cache
        without unpersisting it.
        """
        if self.frame.is_cached:
            yield self
            return
        cached_df = Points(self.frame, self.count, _MIN_PASS_ROWS).spread().persist()
        try:
            yield Points(cached_df, self.count, _MIN_PASS_ROWS)
        finally:
            cached_df.unpersist()


def score_with(
    score_fn: Callable[[np.ndarray], np.ndarray], features: Column | str = "features"
) -> Column:
    """Apply `score_fn` to each batch's feature matrix in an Arrow UDF and return a double column."""

    @F.arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(score_fn(to_matrix(batch)), pa.float64())

    return score_batch(features)


def _sum_and_compress(
    arrays: Iterable[np.ndarray], length: int
) -> Iterator[pa.RecordBatch]:
    total = sum(arrays, np.zeros(length))
    yield pa.record_batch({"sums": [pa.compress(total, "lz4", asbytes=True)]})


def _decompress_sum(payload: bytes, length: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(payload, 8 * length, "lz4"))


def tree_sum(
    points: Points, batch_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the arrays of `length` doubles that `batch_fn` returns for each batch, using tree aggregation."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_compress(map(batch_fn, batches), length)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_compress(
            (
                _decompress_sum(payload, length)
                for batch in batches
                for payload in batch[0].to_pylist()
            ),
            length,
        )

    partials_df, num_tasks = (
        points.frame.mapInArrow(compute_partials, "sums binary"),
        points.tasks,
    )
    while num_tasks > _PARTIALS_PER_MERGE:
        num_tasks = math.ceil(num_tasks / _PARTIALS_PER_MERGE)
        partials_df = partials_df.repartition(num_tasks).mapInArrow(
            merge_partials, "sums binary"
        )
    return sum(
        (
            _decompress_sum(payload, length)
            for payload in partials_df.toArrow()["sums"].to_pylist()
        ),
        np.zeros(length),
    )
