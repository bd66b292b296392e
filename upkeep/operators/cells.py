"""Partition a feature space into cells that each fit in one task, and assign rows to those cells.

Cells are the leaves of a tree fitted on samples. Dense regions get more cells, so cell sizes stay
balanced for any data distribution, provided there are few exact duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upkeep.functions.arrays import to_matrix, vector
from upkeep.functions.draws import uniform
from upkeep.functions.trees import TREES_SCHEMA, Trees
from upkeep.operators.points import TASK_ROWS, Points

# Cap the target cell count because the tree is sent to every task. Beyond this, cell size increases instead.
MAX_CELLS = 2**18
MIN_CELL_ROWS = 1024
# Cell size is this multiple of sqrt(row count), so cell size and cell count grow at the same rate.
CELL_ROWS_PER_ROOT = 16
# Minimum and maximum number of sampled rows per cell.
_CELL_SAMPLE = (32, 256)
_NODES_PER_CELL = 32

# Builds one tree from a cell's sample, the maximum sampled rows per leaf and the maximum node count.
Splitter = Callable[[pa.Table, float, float], Trees]


def get_cell_capacity(row_count: int) -> int:
    """Return the target number of rows per cell for a table of `row_count` rows."""
    return max(
        min(CELL_ROWS_PER_ROOT * math.isqrt(row_count), TASK_ROWS),
        MIN_CELL_ROWS,
        row_count // MAX_CELLS,
    )


def with_cells(df: DataFrame, trees: Trees) -> DataFrame:
    """Add each row's leaf index as `cell`, traversing from its `root`, or from node 0 if that column is absent."""

    @F.arrow_udf("bigint")
    def find_leaves(features: pa.Array, roots: pa.Array) -> pa.Array:
        return pa.array(trees.descend(to_matrix(features), vector(roots)))

    root = (F.col("root") if "root" in df.columns else F.lit(0)).cast("bigint")
    # Without the coalesce, joins on `cell` would infer a null check that evaluates the UDF again.
    return df.withColumn(
        "cell",
        (
            F.coalesce(find_leaves("features", root), F.lit(0))
            if trees.is_split.any()
            else root
        ),
    )


def group_by_cell(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by `cell`, assigning cells round-robin to `num_partitions` since byte size understates their cost."""
    return (
        df.withColumn("cell", F.col("cell").cast("int"))
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
    )


def apply_per_cell(
    points: Points, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each cell."""
    return group_by_cell(points.frame, points.cell_tasks).applyInArrow(func, schema)


def _build_subtrees(
    sample: Points, splitter: Splitter, max_leaf_rows: float
) -> dict[int, Trees]:
    def build_subtree(table: pa.Table) -> pa.Table:
        tree = splitter(
            table.sort_by("id"),
            max_leaf_rows,
            _NODES_PER_CELL * len(table) / max_leaf_rows,
        )
        return tree.to_row(cell=table["cell"][0].as_py())

    subtrees = apply_per_cell(
        sample, build_subtree, f"cell bigint, {TREES_SCHEMA}"
    ).toArrow()
    return {
        cell: Trees.from_row(subtrees, index)
        for index, cell in enumerate(subtrees["cell"].to_pylist())
    }


def build_partition_tree(points: Points, splitter: Splitter, capacity: int) -> Trees:
    """Build a tree whose leaves contain about `capacity` rows or fewer.

    Each pass splits every cell using a sample that fits in one task. A single pass handles billions of rows.
    """
    trees = Trees.unsplit(1)
    max_cell_rows = points.count
    min_samples, max_samples = _CELL_SAMPLE
    while max_cell_rows > capacity:
        sample_rate = min(capacity / max_cell_rows, max_samples / capacity)
        max_cell_rows = max(capacity, int(min_samples / sample_rate))
        is_sampled = uniform(f"cells of {max_cell_rows}", "id") < sample_rate
        sample = Points(
            with_cells(points.frame.filter(is_sampled), trees),
            int(points.count * sample_rate),
        )
        trees = trees.grafted(
            _build_subtrees(sample, splitter, max_cell_rows * sample_rate)
        )
    return trees


def cogroup_by_cell(
    query_df: DataFrame,
    reference_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    capacity: int,
    num_partitions: int,
) -> DataFrame:
    """Apply `func` to the query and reference rows of each queried cell. `query_df` must have an `id` column.

    Cells with more than `capacity` query rows are salted, and their reference rows are replicated for each salt.
    """
    # Safe to broadcast: with one row per cell, this is no larger than the tree already sent to every task.
    salt_counts = F.broadcast(
        query_df.groupBy("cell").agg(F.ceil(F.count("*") / capacity).alias("shifts"))
    )
    salted_df = query_df.join(salt_counts, "cell").withColumn(
        "shift", F.pmod(F.xxhash64("id"), "shifts") + 1
    )
    replicated_df = reference_df.join(salt_counts, "cell").withColumn(
        "shift", F.explode(F.sequence(F.lit(1), "shifts"))
    )
    left, right = (
        df.drop("shifts")
        .repartition(num_partitions, "cell", "shift")
        .groupBy("cell", "shift")
        for df in (salted_df, replicated_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda queries, references: func(queries, references), schema
    )
