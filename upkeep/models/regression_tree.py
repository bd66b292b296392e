"""An unpruned regression tree with exact split finding over all rows and thresholds.

Nodes too large for one task are split level by level, using cumulative sums over each feature's distinct values.
A histogram first prunes the value ranges (blocks) that cannot contain the best split. Each remaining branch is then
fitted in a single task with the same criterion, so the size cutoff affects the execution plan but never the tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_matrix, to_matrix_column, vector
from upkeep.functions.draws import SEED
from upkeep.functions.regression_trees import EVENNESS, regression_trees
from upkeep.functions.trees import Trees, ensure_separating_threshold
from upkeep.models.forest import BRANCH_SCHEMA, Forest, branch_rows
from upkeep.operators.cells import get_cell_capacity, apply_per_cell, with_cells
from upkeep.operators.joins import estimated_bytes, broadcast_or_salted_join
from upkeep.operators.points import TASK_ROWS, Points
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.workspace import materialize, materialize_with_aggregates

# Fitting a branch of this many rows in one task is faster than another table scan.
MIN_BRANCH_ROWS = 50_000
# Target number of branches for a large table, subject to a maximum row count per branch.
_TARGET_BRANCHES = 32
_MAX_BRANCH_ROWS = 250_000
_EXAMPLES_PER_CHUNK = 200_000
# Candidate blocks are sent to tasks as a bitmap with one bit per hash bucket.
_BLOCK_HASH_BUCKETS = 2**22
_BLOCK_KEYS = ("cell", "feature", "block")
_BLOCK_AGGREGATIONS = {
    "weight": "sum",
    "total": "sum",
    "low": "min",
    "high": "max",
    "first_value": "min",
}

# Maps record batches to tables with one row per example and feature: `_BLOCK_KEYS`, `value`, `weight` and `total`.
_ValueReader = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]]


def _flatten_to_numpy(column: pa.Array) -> np.ndarray:
    return vector(column.flatten() if pa.types.is_list(column.type) else column)


def _upcast_to_64_bit(array: np.ndarray) -> np.ndarray:
    return array.astype(np.result_type(array, np.int64), copy=False)


def _sums_schema(examples: DataFrame) -> str:
    """Return the DDL for `weight` and `total`, using bigint for integer types and double otherwise."""
    dtypes = dict(examples.dtypes)
    return ", ".join(
        f"{name} {'bigint' if 'int' in dtypes[name] else 'double'}"
        for name in ("weight", "total")
    )


def _select_training_columns(examples: DataFrame) -> DataFrame:
    return examples.select("features", "weight", "total")


def _pack_examples(examples: DataFrame) -> DataFrame:
    """Pack each batch of examples into one row of flat arrays, which is much faster to scan than individual rows."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    to_matrix_column(_flatten_to_numpy(column)[None])
                    for column in batch.columns
                ],
                batch.schema.names,
            )

    schema = examples.select(
        "features", *(F.array(name).alias(name) for name in ("weight", "total"))
    ).schema
    return materialize(
        _select_training_columns(examples).mapInArrow(pack_batches, schema.toNullable())
    )


def _make_value_reader(
    trunk: Trees, cells: Sequence[int], blocks_per_unit: int
) -> _ValueReader:
    """Build a reader for packed or unpacked examples that keeps those assigned to the given leaves of `trunk`."""

    def read_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            weight, total = (
                _upcast_to_64_bit(_flatten_to_numpy(batch[name]))
                for name in ("weight", "total")
            )
            points = _flatten_to_numpy(batch["features"]).reshape(len(weight), -1)
            for start in range(0, len(points), _EXAMPLES_PER_CHUNK):
                leaves = trunk.descend(
                    points[start : start + _EXAMPLES_PER_CHUNK], np.zeros(1, int)
                )
                indices = start + np.flatnonzero(np.isin(leaves, cells))
                shared_columns = {
                    "cell": leaves[indices - start],
                    "weight": weight[indices],
                    "total": total[indices],
                }
                for feature, value in enumerate(points[indices].T.copy()):
                    block = np.floor(value * blocks_per_unit).astype(int)
                    yield pa.table(
                        {
                            "feature": np.full(len(indices), feature),
                            "block": block,
                            "value": value,
                            **shared_columns,
                        }
                    )

    return read_values


def _summarize_blocks(examples: DataFrame, values: _ValueReader) -> DataFrame:
    """Compute partial `_BLOCK_AGGREGATIONS` for each block within each partition."""

    def merge_partials(partials: Sequence[pa.Table]) -> pa.Table:
        aggregated = (
            pa.concat_tables(partials)
            .group_by(_BLOCK_KEYS, use_threads=False)
            .aggregate(list(_BLOCK_AGGREGATIONS.items()))
        )
        renamed = aggregated.rename_columns(
            {f"{name}_{agg}": name for name, agg in _BLOCK_AGGREGATIONS.items()}
        )
        return renamed.select([*_BLOCK_KEYS, *_BLOCK_AGGREGATIONS])

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for table in values(batches):
            mean = vector(table["total"]) / vector(table["weight"])
            columns = [
                *table.select([*_BLOCK_KEYS, "weight", "total"]).columns,
                mean,
                mean,
                table["value"],
            ]
            partials.append(
                merge_partials(
                    [pa.table(columns, [*_BLOCK_KEYS, *_BLOCK_AGGREGATIONS])]
                )
            )
            if sum(map(len, partials)) > TASK_ROWS:
                yield from merge_partials(partials).to_batches()
                partials = []
        if partials:
            yield from merge_partials(partials).to_batches()

    key_schema = "cell bigint, feature bigint, block bigint"
    schema = f"{key_schema}, {_sums_schema(examples)}, low double, high double, first_value double"
    return _select_training_columns(examples).mapInArrow(summarize_partition, schema)


def _slot(
    cell: Column | np.ndarray, feature: Column | np.ndarray, block: Column | np.ndarray
) -> Column | np.ndarray:
    # Keep the sum positive, since Spark and NumPy handle modulo of negative numbers differently.
    return (
        cell * 2_654_435_761
        + feature * 40_503
        + block % _BLOCK_HASH_BUCKETS
        + _BLOCK_HASH_BUCKETS
    ) % _BLOCK_HASH_BUCKETS


def _filter_values_by_blocks(
    examples: DataFrame, values: _ValueReader, blocks: DataFrame
) -> DataFrame:
    """Return all values in `blocks`, plus a few false positives from hash collisions."""
    bucket_mask = np.zeros(_BLOCK_HASH_BUCKETS, bool)
    bucket_mask[
        vector(blocks.select(_slot(*map(F.col, _BLOCK_KEYS))).distinct().toArrow()[0])
    ] = True
    bitmap = np.packbits(bucket_mask)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_candidate = np.unpackbits(bitmap).view(bool)
        for table in values(batches):
            yield from table.filter(
                is_candidate[_slot(*(vector(table[name]) for name in _BLOCK_KEYS))]
            ).to_batches()

    schema = f"feature bigint, block bigint, value double, cell bigint, {_sums_schema(examples)}"
    return _select_training_columns(examples).mapInArrow(filter_partition, schema)


def _promising_blocks(summaries: DataFrame) -> DataFrame:
    """Return the blocks that may contain an impure cell's best split, with their prefix sums and cell totals.

    The gain of a split is excess^2 * n / (left * right), where excess is the left side's sum of residuals from the
    cell mean. Within a block, excess deviates from the linear interpolation of its endpoints by at most a quarter
    of the block's row count times its target range. A block is pruned if the resulting upper bound on its gain is
    below the best gain at a block boundary.
    """
    blocks = summaries.groupBy(*_BLOCK_KEYS).agg(
        *(
            F.expr(f"{agg}({name}) AS {name}")
            for name, agg in _BLOCK_AGGREGATIONS.items()
        )
    )
    cell_window = Window.partitionBy("cell")
    feature_window = Window.partitionBy("cell", "feature").orderBy("block")
    preceding_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = feature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats = blocks.withColumns(
        {
            "rows_before": F.zeroifnull(F.sum("weight").over(preceding_window)),
            "sum_before": F.zeroifnull(F.sum("total").over(preceding_window)),
            "total_rows": F.sum("weight").over(full_window),
            "total_sum": F.sum("total").over(full_window),
            "value_after": F.lead("first_value").over(feature_window),
        }
    )
    n, start, weight = (
        F.col(name).cast("double") for name in ("total_rows", "rows_before", "weight")
    )
    mean, end = F.col("total_sum") / n, start + weight
    start_excess = F.abs(stats.sum_before - start * mean)
    end_excess = F.abs(stats.sum_before + stats.total - end * mean)
    # The last term adds tolerance for `EVENNESS` and rounding error.
    max_excess = (
        F.greatest(start_excess, end_excess)
        + weight * (stats.high - stats.low) / 4
        + n * EVENNESS * (1 + F.abs(mean))
    )
    best_boundary_score = F.zeroifnull(
        F.max(F.try_divide(end_excess * end_excess, end * (n - end))).over(cell_window)
    )
    is_candidate = max_excess * max_excess >= best_boundary_score * F.least(
        start * (n - start), end * (n - end)
    )
    is_impure = F.min("low").over(cell_window) < F.max("high").over(cell_window)
    candidates = stats.withColumn("kept", is_impure & is_candidate).filter("kept")
    return candidates.select(
        *_BLOCK_KEYS,
        "rows_before",
        "sum_before",
        "total_rows",
        "total_sum",
        "value_after",
    )


def _find_best_splits(
    examples: DataFrame,
    blocks_per_unit: int,
    trunk: Trees | None = None,
    cells: Sequence[int] = (0,),
) -> list[Row]:
    """Find the split that minimizes squared error for each `cell` whose examples differ in mean target.

    The cells are leaves of `trunk`. If no trunk is given, all examples belong to cell 0.
    """
    value_reader = _make_value_reader(trunk or Trees.unsplit(1), cells, blocks_per_unit)
    blocks = _promising_blocks(_summarize_blocks(examples, value_reader))
    blocks, (size_bytes,) = materialize_with_aggregates(blocks, estimated_bytes(blocks))
    candidate_values = _filter_values_by_blocks(examples, value_reader, blocks)
    value_sums = candidate_values.groupBy(*_BLOCK_KEYS, "value").agg(
        *(F.sum(name).alias(name) for name in ("weight", "total"))
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("value")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sums = broadcast_or_salted_join(
        value_sums, blocks, size_bytes, _BLOCK_KEYS
    ).withColumns(
        {
            "rows": F.col("rows_before") + F.sum("weight").over(cumulative_window),
            "sum": F.col("sum_before") + F.sum("total").over(cumulative_window),
            "next_value": F.coalesce(F.lead("value").over(block_window), "value_after"),
        }
    )
    n_left = F.col("rows").cast("double")
    n_right = (F.col("total_rows") - F.col("rows")).cast("double")
    means = F.array(
        F.col("sum") / n_left, F.try_divide(F.col("total_sum") - F.col("sum"), n_right)
    )
    mean_diff = F.abs(means[0] - means[1]) + EVENNESS
    loss = -(n_left * n_right / (n_left + n_right) * (mean_diff * mean_diff))
    split = F.struct(
        loss,
        "feature",
        "value",
        "next_value",
        F.array(n_left, n_right).alias("rows"),
        means.alias("means"),
    )
    best_splits = (
        cumulative_sums.filter(n_right > 0)
        .groupBy("cell")
        .agg(F.min(split).alias("split"))
    )
    return best_splits.select("cell", "split.*").collect()


def _build_stump(split: Row) -> Trees:
    threshold = ensure_separating_threshold(
        (split.value + split.next_value) / 2, split.value, split.next_value
    )
    weights = [sum(split.rows), *split.rows]
    means = [np.average(split.means, weights=split.rows), *split.means]
    return Trees(
        *map(
            np.array,
            (
                [split.feature, 0, 0],
                [threshold, np.inf, np.inf],
                [1, 1, 2],
                weights,
                means,
            ),
        )
    )


def _grow_trunk(examples: Points, capacity: int) -> tuple[Trees, list[int]]:
    """Return the top levels of the tree and the leaves that exceed `capacity` rows but need no split."""
    trunk, pure_cells = Trees.unsplit(1), []
    oversized_cells = [0] if examples.count > capacity else []
    packed_df = _pack_examples(examples.frame) if oversized_cells else None
    blocks_per_unit = math.isqrt(examples.count) // 16 + 1
    while oversized_cells:
        stumps = {
            split.cell: _build_stump(split)
            for split in _find_best_splits(
                packed_df, blocks_per_unit, trunk, oversized_cells
            )
        }
        pure_cells += [cell for cell in oversized_cells if cell not in stumps]
        first_new_node, trunk = len(trunk.left), trunk.grafted(stumps)
        oversized_cells = (
            first_new_node + np.flatnonzero(trunk.weight[first_new_node:] > capacity)
        ).tolist()
    return trunk, pure_cells


def _grow_branch(rows: pa.Table) -> pa.Table:
    points, (weight, total) = to_matrix(rows["features"]), (
        vector(rows[name]).astype(float) for name in ("weight", "total")
    )
    branch = regression_trees(
        points, weight[None], total[None], None, np.random.default_rng(SEED)
    )
    return branch_rows(rows["cell"][0].as_py(), branch, points.shape[1])


def fit_regression_tree(
    examples: Points, folder: OutputFolder, capacity: int | None = None
) -> Forest:
    """Fit the tree with at most `capacity` examples per task and save it to `folder`.

    Each example has distinct standardized `features`, a row count (`weight`) and a target sum (`total`). Integer
    targets sum exactly, so ties resolve to the first feature and its lowest threshold regardless of row order.
    """
    branch_size = max(
        MIN_BRANCH_ROWS, min(examples.count // _TARGET_BRANCHES, _MAX_BRANCH_ROWS)
    )
    trunk, pure_cells = _grow_trunk(
        examples, capacity or max(get_cell_capacity(examples.count), branch_size)
    )
    assigned_df = with_cells(examples.frame, trunk).select(
        "cell", "features", "weight", "total"
    )
    if pure_cells:
        is_pure = F.col("cell").isin(pure_cells)
        pure_totals = (
            assigned_df.filter(is_pure)
            .groupBy("cell")
            .agg(F.first("features"), F.sum("weight"), F.sum("total"))
        )
        assigned_df = assigned_df.filter(~is_pure).union(pure_totals)
    return Forest.saved(
        trunk,
        apply_per_cell(
            Points(assigned_df, examples.count), _grow_branch, BRANCH_SCHEMA
        ),
        folder,
    )
