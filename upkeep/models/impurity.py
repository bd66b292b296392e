"""Impurity-based feature importances for random forests and gradient-boosted trees.

MLlib scans every row for every level of every tree. This module trains the same two models on row counts per bin
combination, which stay distributed across tasks in packed blocks. Each pass aggregates the histograms for one
level, and splits are chosen from those histograms. Hyperparameters follow MLlib's names and semantics.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_matrix
from upkeep.functions.trees import split_gain
from upkeep.models.binning import BINS, BinnedRows, training_counts
from upkeep.models.classifier import Setting
from upkeep.operators.cells import apply_per_cell
from upkeep.operators.points import Points, tree_sum
from upkeep.sources.workspace import materialize

# Sized so that a block's arrays fit in the CPU cache.
BLOCK_COMBINATIONS = 16_384
# Maximum number of histogram sums a task returns per pass, unless a single tree needs more.
_SUMS_PER_PASS = 2**20
# Refresh the cached margins after this many boosted trees. In between, tasks apply the newer trees on the fly.
_TREES_PER_STAGE = 10
# Residuals are rounded to multiples of this, so their sums are exact regardless of order.
_QUANTIZATION_STEP = 2.0**-20
_BLOCK_DTYPES = {
    "bins": np.uint8,
    "labels": np.int8,
    "weights": np.float64,
    "margins": np.float64,
}

# A block's `number` and its arrays, with one entry per (bin combination, label). `bins` has one row per feature.
_Block = dict[str, np.ndarray]


def build_weighted_blocks(points: Points, num_features: int) -> Points:
    """Count all points by bin combination and 0/1 `label`, and pack the counts into blocks."""
    counts = BinnedRows.of(points, num_features, max_rows=None).counts

    def pack_block(combinations: pa.Table) -> pa.Table:
        combinations = combinations.sort_by("id")
        row_counts, failure_counts = training_counts(combinations, None)
        counts_by_label = np.array([row_counts - failure_counts, failure_counts])
        labels, indices = np.nonzero(counts_by_label)
        bins = to_matrix(combinations["features"])[indices].T
        arrays = {
            "bins": bins,
            "labels": labels,
            "weights": counts_by_label[labels, indices],
        }
        packed = {
            name: [array.astype(_BLOCK_DTYPES[name]).tobytes()]
            for name, array in arrays.items()
        }
        return pa.table({"number": combinations["cell"][:1], **packed})

    bucketed_df = counts.frame.withColumn(
        "cell",
        F.pmod("id", F.lit(max(math.ceil(counts.count / BLOCK_COMBINATIONS), 1))),
    )
    schema = "number int, bins binary, labels binary, weights binary"
    blocks = apply_per_cell(
        Points(bucketed_df, counts.count, BLOCK_COMBINATIONS), pack_block, schema
    )
    return Points(materialize(blocks), counts.count, BLOCK_COMBINATIONS)


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[_Block]:
    for row in range(len(batch)):
        block = {
            name: np.frombuffer(batch[name][row].as_py(), _BLOCK_DTYPES[name])
            for name in batch.schema.names[1:]
        }
        yield {
            **block,
            "number": batch["number"][row].as_py(),
            "bins": block["bins"].reshape(-1, len(block["labels"])),
        }


class _Tree:
    """A complete binary tree rooted at node 1. Node i routes bins above its `cut` to 2i + 1 and the rest to 2i.

    `tried` holds each internal node's candidate features. A node with zero `gain` routes all rows left.
    """

    def __init__(self, candidate_features: np.ndarray) -> None:
        self.tried = candidate_features.astype(np.int16)
        self.depth = 0
        self.feature = np.zeros(len(candidate_features), int)
        self.cut = np.full(len(candidate_features), BINS, np.uint8)
        self.gain = np.zeros(len(candidate_features))
        self.value = np.zeros(2 * len(candidate_features))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        rows = np.arange(bins.shape[1])
        nodes = np.ones(len(rows), int)
        offsets = self.feature * len(rows)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                bins.take(offsets.take(nodes) + rows) > self.cut.take(nodes)
            )
        return nodes

    def histograms(
        self, bins: np.ndarray, weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return weighted row counts and target sums per candidate feature, leaf and bin."""
        leaves = self.leaves(bins)
        rows = np.arange(bins.shape[1])
        num_leaves = 2**self.depth
        if self.tried.shape[1] < len(bins):
            bins = [
                bins.take(offsets.take(leaves) + rows)
                for offsets in self.tried.T.astype(int) * len(rows)
            ]
        sums = np.zeros((len(bins), num_leaves * BINS), complex)
        packed_stats = weights * (1 + 1j * targets)
        leaf_offsets = (leaves - num_leaves) * BINS
        for feature_sums, feature_bins in zip(sums, bins, strict=True):
            np.add.at(feature_sums, leaf_offsets + feature_bins, packed_stats)
        return sums.view(float).ravel()

    def deepen(self, sums: np.ndarray) -> None:
        """Split the leaves to minimize squared error, which is equivalent to Gini impurity for 0/1 targets."""
        leaf_idx = np.arange(2**self.depth)
        nodes = len(leaf_idx) + leaf_idx
        left = (
            sums.reshape(-1, len(leaf_idx), BINS, 2)
            .transpose(3, 1, 0, 2)
            .cumsum(axis=3)
        )
        counts, target_sums = np.stack([left, left[..., -1:] - left], axis=1).reshape(
            2, 2, len(leaf_idx), -1
        )
        means = target_sums / np.maximum(counts, 1)
        gains = split_gain(*counts, means[0] - means[1])
        is_split = (gains.max(axis=1) > 0) & (
            (nodes == 1) | (self.gain[nodes // 2] > 0)
        )
        best = np.where(is_split, gains.argmax(axis=1), BINS - 1)
        self.feature[nodes], self.cut[nodes] = (
            self.tried[nodes, best // BINS],
            best % BINS,
        )
        self.value[2 * nodes], self.value[2 * nodes + 1] = (
            means[0, leaf_idx, best],
            means[1 * is_split, leaf_idx, best],
        )
        self.gain[nodes] = gains[leaf_idx, best]
        self.depth += 1

    def decisive(self) -> np.ndarray:
        """Return a mask of the internal nodes whose descendant leaves predict different classes."""
        predictions = self.value[2**self.depth :] > 0.5
        levels = (predictions.reshape(2**depth, -1) for depth in range(self.depth))
        return np.concatenate(
            [
                [False],
                *(subtrees.any(axis=1) & ~subtrees.all(axis=1) for subtrees in levels),
            ]
        )


def _grow_level(
    blocks: Points,
    trees: dict[int, _Tree],
    get_examples: Callable[[_Block, int], tuple[np.ndarray, ...]],
) -> None:
    """Add a level to trees of equal depth in one pass. `get_examples` returns bins, weights and targets per tree."""

    def compute_histograms(block: _Block) -> np.ndarray:
        return np.concatenate(
            [
                tree.histograms(*get_examples(block, tree_idx))
                for tree_idx, tree in trees.items()
            ]
        )

    num_sums = sum(
        2 * BINS * 2**tree.depth * tree.tried.shape[1] for tree in trees.values()
    )
    sums = tree_sum(
        blocks,
        lambda batch: sum(map(compute_histograms, _unpack_blocks(batch))),
        num_sums,
    )
    for tree, histograms in zip(
        trees.values(), np.split(sums, len(trees)), strict=True
    ):
        tree.deepen(histograms)


def random_forest_importances(
    blocks: Points, num_features: int, params: Setting
) -> np.ndarray:
    """Sum each feature's Gini impurity decrease, normalized per tree, over a forest (numTrees, maxDepth, seed).

    As in MLlib, each tree uses a Poisson bootstrap, each node considers sqrt(num_features) features, and a split
    counts only if it can change the tree's prediction.
    """
    seed = params["seed"]
    max_depth = params["maxDepth"]
    subset_size = math.ceil(math.sqrt(num_features))
    rng = np.random.default_rng(seed)
    features = np.tile(np.arange(num_features), (2**max_depth, 1))
    trees = [
        _Tree(np.sort(rng.permuted(features, axis=1)[:, :subset_size]))
        for _ in range(params["numTrees"])
    ]

    def bootstrap(block: _Block, tree_idx: int) -> tuple[np.ndarray, ...]:
        # Sampling each of n identical rows Poisson(1) times is equivalent to a single Poisson(n) draw.
        weights = np.random.default_rng([seed, tree_idx + 1, block["number"]]).poisson(
            block["weights"]
        )
        sampled_indices = np.flatnonzero(weights)
        return (
            block["bins"].take(sampled_indices, axis=1),
            weights[sampled_indices],
            block["labels"][sampled_indices],
        )

    for level in range(max_depth):
        trees_per_pass = max(_SUMS_PER_PASS // (2 * BINS * 2**level * subset_size), 1)
        for start in range(0, len(trees), trees_per_pass):
            _grow_level(
                blocks,
                dict(enumerate(trees[start : start + trees_per_pass], start)),
                bootstrap,
            )
    decreases = [
        np.bincount(tree.feature, tree.gain * tree.decisive(), num_features)
        for tree in trees
    ]
    return sum(decrease / (decrease.sum() or 1) for decrease in decreases)


def _predict_margins(
    trees: Sequence[_Tree], bins: np.ndarray, start: np.ndarray
) -> np.ndarray:
    return sum((tree.value.take(tree.leaves(bins)) for tree in trees), start)


def _with_margins(blocks: Points, trees: Sequence[_Tree]) -> Points:
    def append_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = (
                _predict_margins(trees, block["bins"], np.zeros(len(block["labels"])))
                for block in _unpack_blocks(batch)
            )
            yield batch.append_column(
                "margins", pa.array([array.tobytes() for array in margins], pa.binary())
            )

    schema = f"{blocks.frame.schema.toDDL()}, margins binary"
    return Points(
        blocks.frame.mapInArrow(append_margins, schema),
        blocks.count,
        blocks.least_task_rows,
    )


def _fit_next_boosted_tree(
    blocks: Points,
    pending_trees: Sequence[_Tree],
    number: int,
    num_features: int,
    params: Setting,
) -> _Tree:
    """Fit the tree for boosting iteration `number`. The margins in `blocks` don't yet include `pending_trees`."""

    def compute_residuals(block: _Block, tree_idx: int) -> tuple[np.ndarray, ...]:
        signs = 2.0 * block["labels"] - 1
        margins = _predict_margins(pending_trees, block["bins"], block["margins"])
        targets = 2 * (signs - np.tanh(margins)) if tree_idx else signs
        return (
            block["bins"],
            block["weights"],
            np.rint(targets / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
        )

    tree = _Tree(np.tile(np.arange(num_features), (2 ** params["maxDepth"], 1)))
    for _ in range(params["maxDepth"]):
        _grow_level(blocks, {number: tree}, compute_residuals)
    tree.value *= params["stepSize"] if number else 1
    return tree


def gradient_boosting_importances(
    blocks: Points, num_features: int, params: Setting
) -> np.ndarray:
    """Sum each feature's squared error reduction over gradient-boosted trees (maxIter, maxDepth, stepSize).

    As in MLlib, the first tree fits the labels encoded as -1 and 1 at full weight, and each subsequent tree fits
    the negative gradient of the log loss.
    """
    trees: list[_Tree] = []
    for stage_start in range(0, params["maxIter"], _TREES_PER_STAGE):
        stage_blocks = _with_margins(blocks, trees[:stage_start])
        stage_blocks.frame.persist()
        try:
            for tree_idx in range(
                stage_start, min(stage_start + _TREES_PER_STAGE, params["maxIter"])
            ):
                trees.append(
                    _fit_next_boosted_tree(
                        stage_blocks,
                        trees[stage_start:],
                        tree_idx,
                        num_features,
                        params,
                    )
                )
        finally:
            stage_blocks.frame.unpersist()
    return sum(np.bincount(tree.feature, tree.gain, num_features) for tree in trees)
