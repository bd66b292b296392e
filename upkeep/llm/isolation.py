"""Isolation forest (Liu, Ting and Zhou 2008), trained level by level on min/max/count aggregates of all rows.

A tree trained on a subsample cannot split on a feature that varies only in rare rows, so no subsampling is used.
Instead, a row counts as isolated once its node holds at most 1 / `resolution` of all rows. This keeps scores
comparable to trees trained on `resolution` rows and leaves fewer than `resolution` nodes to split per tree and level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_matrix, vector
from upkeep.functions.trees import Trees, ensure_separating_threshold

# The score of a row whose path length equals the expected path length.
BASELINE_ANOMALY_SCORE = 0.5

_RANGES_SCHEMA = "node bigint, feature bigint, rows bigint, low double, high double"


def expected_depth(num_rows: np.ndarray | float) -> np.ndarray:
    """Return the average number of random splits needed to isolate one of `num_rows` rows."""
    others = np.maximum(num_rows - 1, 1)
    return np.where(
        num_rows <= 2,
        np.maximum(num_rows - 1, 0),
        2 * (np.log(others) + np.euler_gamma - others / (others + 1)),
    )


def _compute_leaf_ranges(
    trees: Trees, first_node: int, points: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Compute the row count and per-feature min and max for each leaf with an index of at least `first_node`."""
    leaves = trees.descend(points, trees.roots[:, None]).ravel()
    active_indices = np.flatnonzero(leaves >= first_node)
    active_indices = active_indices[np.argsort(leaves[active_indices])]
    nodes, starts = np.unique(leaves[active_indices], return_index=True)
    row_indices = active_indices % len(points)
    num_features = points.shape[1]
    values = points.T.take(row_indices, axis=1)
    return pa.record_batch(
        {
            "node": np.repeat(nodes, num_features),
            "feature": np.tile(np.arange(num_features), len(nodes)),
            "rows": np.repeat(
                np.add.reduceat(counts[row_indices], starts), num_features
            ),
            "low": np.minimum.reduceat(values, starts, axis=1).T.ravel(),
            "high": np.maximum.reduceat(values, starts, axis=1).T.ravel(),
        }
    )


def _aggregate_leaf_ranges(
    data: DataFrame | np.ndarray, trees: Trees, first_node: int
) -> pa.Table | pa.RecordBatch:
    if isinstance(data, np.ndarray):
        return _compute_leaf_ranges(
            trees, first_node, data, np.ones(len(data), np.int64)
        )

    def compute_batch_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _compute_leaf_ranges(
                trees, first_node, to_matrix(batch["features"]), vector(batch["count"])
            )

    ranges_df = (
        data.mapInArrow(compute_batch_ranges, _RANGES_SCHEMA)
        .groupBy("node", "feature")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return ranges_df.toArrow().sort_by(
        [("node", "ascending"), ("feature", "ascending")]
    )


@dataclass(frozen=True)
class IsolationTrees:
    """An isolation forest in which each leaf stores the path length of the rows that reach it."""

    trees: Trees
    usual_length: float

    @classmethod
    def grow(
        cls, data: DataFrame | np.ndarray, num_trees: int, resolution: int, seed: int
    ) -> IsolationTrees:
        """Fit every tree on all of `data`: a matrix, or a DataFrame of `features` and `count`, scanned once per level.

        Depth is unlimited, so a few extreme rows cannot exhaust the splits needed to isolate others. Once a node's
        path length is below the expected length, it caps the path lengths of its descendants. Otherwise a large
        cluster of outliers would score as normal just because its rows are hard to separate from each other.
        """
        rng, forest = np.random.default_rng(seed), Trees.unsplit(num_trees)
        first_node, depth, total_rows, expected_length, max_length = (
            0,
            0,
            0,
            0.0,
            np.inf,
        )
        while first_node < len(forest.left) and len(
            ranges := _aggregate_leaf_ranges(data, forest, first_node)
        ):
            nodes = np.arange(first_node, len(forest.left))
            counts, low, high = (
                vector(ranges[name]).reshape(len(nodes), -1)
                for name in ("rows", "low", "high")
            )
            total_rows = total_rows or int(counts[0, 0])
            expected_length = float(expected_depth(min(resolution, total_rows)))
            weight = counts[:, 0] * min(resolution, total_rows) / total_rows
            feature = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
            low = low[nodes - first_node, feature]
            high = high[nodes - first_node, feature]
            threshold = np.where(
                weight > 1,
                ensure_separating_threshold(rng.uniform(low, high), low, high),
                np.inf,
            )

            is_split = threshold < np.inf
            num_nodes = len(forest.left)
            left = np.where(is_split, num_nodes + 2 * (np.cumsum(is_split) - 1), nodes)
            path_length = np.minimum(depth + expected_depth(weight), max_length)
            max_length = np.where(
                (depth > 0) & (path_length < expected_length), path_length, np.inf
            )[is_split].repeat(2)
            level = Trees(feature, threshold, left, weight, path_length)
            children = Trees.unsplit(2 * is_split.sum())
            parts = (
                (array[:first_node] for array in forest),
                level,
                children._replace(left=children.left + num_nodes),
            )
            forest, first_node, depth = (
                Trees(*map(np.concatenate, zip(*parts, strict=True))),
                num_nodes,
                depth + 1,
            )
        return cls(forest, expected_length)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Rows isolated in fewer splits than expected score above 0.5."""
        if not self.usual_length or not len(features):
            return np.full(len(features), BASELINE_ANOMALY_SCORE)
        unique_rows, inverse_indices = np.unique(features, axis=0, return_inverse=True)
        path_lengths = self.trees.value[
            self.trees.descend(unique_rows, self.trees.roots[:, None])
        ]
        return (2 ** (-sum(path_lengths) / len(path_lengths) / self.usual_length))[
            inverse_indices.ravel()
        ]
