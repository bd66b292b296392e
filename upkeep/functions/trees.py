"""Array-backed binary trees, grown level by level on the in-memory rows of a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from upkeep.functions.arrays import to_ragged_column, sort_pairs, vector

TREES_SCHEMA = "feature array<bigint>, threshold array<double>, left array<bigint>, weight array<double>, value array<double>"


class Trees(NamedTuple):
    """One or more binary trees stored as flat node arrays, with the roots first.

    A point goes to node `left + 1` if its `feature` exceeds `threshold`, and to `left` otherwise. A leaf
    has an infinite threshold and its `left` points to itself. `weight` is the number of rows that reached
    the node and `value` is their mean.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int) -> Trees:
        return cls(
            np.zeros(num_trees, int),
            np.full(num_trees, np.inf),
            np.arange(num_trees),
            np.ones(num_trees),
            np.zeros(num_trees),
        )

    @classmethod
    def joined(cls, forests: Sequence[Trees]) -> Trees:
        """Concatenate several forests, preserving tree order."""
        offsets = np.cumsum([0, *(len(forest.left) for forest in forests)])
        reindexed = [
            forest._replace(left=forest.left + offset)
            for forest, offset in zip(forests, offsets)
        ]
        is_non_root = np.concatenate(
            [np.arange(len(forest.left)) >= len(forest.roots) for forest in forests]
        )
        order = np.argsort(is_non_root, kind="stable")
        merged = cls(
            *(np.concatenate(arrays)[order] for arrays in zip(*reindexed, strict=True))
        )
        return merged._replace(left=np.argsort(order, kind="stable")[merged.left])

    @classmethod
    def from_row(cls, table: pa.Table, row_idx: int) -> Trees:
        return cls(*(vector(table[name][row_idx].values) for name in cls._fields))

    def to_row(self, **keys: int) -> pa.Table:
        arrays = {
            name: to_ragged_column(array, [len(array)])
            for name, array in self._asdict().items()
        }
        return pa.table({**{name: [key] for name, key in keys.items()}, **arrays})

    @property
    def is_split(self) -> np.ndarray:
        return self.threshold < np.inf

    @property
    def roots(self) -> np.ndarray:
        return np.arange(len(self.left) - 2 * self.is_split.sum())

    def split_levels(self) -> Iterator[np.ndarray]:
        """Yield the internal nodes, one array per depth, starting at the roots."""
        is_split, nodes = self.is_split, self.roots
        while len(nodes := nodes[is_split[nodes]]):
            yield nodes
            nodes = np.concatenate([self.left[nodes], self.left[nodes] + 1])

    def depths(self) -> np.ndarray:
        depths = np.zeros(len(self.left), int)
        for depth, nodes in enumerate(self.split_levels(), start=1):
            depths[self.left[nodes]] = depths[self.left[nodes] + 1] = depth
        return depths

    def values_if_stopped(self, prune_mask: np.ndarray) -> np.ndarray:
        """Return each node's prediction as if the trees were pruned at the nodes in `prune_mask`."""
        prune_mask = prune_mask.copy()
        value = self.value.copy()
        for nodes in self.split_levels():
            pruned_nodes = nodes[prune_mask[nodes]]
            for children in (self.left[pruned_nodes], self.left[pruned_nodes] + 1):
                prune_mask[children], value[children] = True, value[pruned_nodes]
        return value

    def cut_back(self, prune_mask: np.ndarray) -> Trees:
        """Return a pruned copy without the descendants of the nodes in `prune_mask`."""
        is_split = self.is_split & ~prune_mask
        is_reachable = np.zeros(len(prune_mask), bool)
        nodes = self.roots
        while len(nodes):
            is_reachable[nodes], children = True, self.left[nodes[is_split[nodes]]]
            nodes = np.concatenate([children, children + 1])
        new_ids = np.cumsum(is_reachable) - 1
        left = np.where(is_split, new_ids[self.left], new_ids)
        threshold = np.where(is_split, self.threshold, np.inf)
        return Trees(
            *(
                array[is_reachable]
                for array in self._replace(left=left, threshold=threshold)
            )
        )

    def gains(self) -> np.ndarray:
        """Return the reduction in squared error from each node's split, or 0 for leaves."""
        left, right = self.left, self.left + self.is_split
        return split_gain(
            self.weight[left], self.weight[right], self.value[left] - self.value[right]
        )

    def descend(self, points: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        """Return the leaves reached from `start_nodes`: one node per point, or a column of nodes shared by all points."""
        leaves = start_nodes + np.zeros(len(points), int)
        nodes = leaves.reshape(-1)
        flat_points = points.ravel()
        active = np.arange(len(nodes))
        while len(active):
            current = nodes[active]
            row_offsets = active % len(points) * points.shape[1]
            for _ in range(4):
                current = self.left.take(current) + (
                    flat_points.take(row_offsets + self.feature.take(current))
                    > self.threshold.take(current)
                )
            nodes[active] = current
            active = active[self.left.take(current) != current]
        return leaves

    def grafted(self, subtrees: Mapping[int, Trees]) -> Trees:
        """Return a copy with each leaf in `subtrees` replaced by the single tree it maps to."""
        parts = [Trees(*(array.copy() for array in self))]
        num_nodes = len(self.left)
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = subtree._replace(
                left=np.where(subtree.left == 0, leaf, subtree.left + num_nodes - 1)
            )
            for array, subtree_array in zip(parts[0], reindexed, strict=True):
                array[leaf] = subtree_array[0]
            parts.append(Trees(*(array[1:] for array in reindexed)))
            num_nodes += len(reindexed.left) - 1
        return Trees(*map(np.concatenate, zip(*parts, strict=True)))


class Level(NamedTuple):
    """The nodes at one depth. `members` holds row indices grouped by node, with counts `sizes` and offsets `starts`."""

    depth: int
    members: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    def reduce(self, ufunc: np.ufunc, row_values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(row_values, self.starts)


# Returns the feature, threshold, weight and value of every node in a level.
SplitSelector = Callable[[Level], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def split_gain(
    left_weight: np.ndarray, right_weight: np.ndarray, mean_diff: np.ndarray
) -> np.ndarray:
    """Return the reduction in squared error. For 0/1 targets this is half the reduction in Gini impurity."""
    return (
        left_weight
        * right_weight
        / np.maximum(left_weight + right_weight, 1)
        * mean_diff**2
    )


def grow(
    points: np.ndarray,
    root_sizes: Sequence[int],
    select_splits: SplitSelector,
    max_nodes: float = math.inf,
) -> Trees:
    """Grow one tree per consecutive slice of `root_sizes` points. Splitting stops once `max_nodes` is reached."""
    row_indices = np.arange(len(points))
    sizes = np.asarray(root_sizes)
    levels = []
    num_nodes = 0
    flat_points = points.ravel()
    while len(sizes):
        feature, threshold, weight, value = select_splits(
            Level(len(levels), row_indices, sizes, np.cumsum(sizes) - sizes)
        )
        num_nodes += len(sizes)
        is_split = (threshold < np.inf) & (num_nodes < max_nodes)
        levels.append(
            (
                feature,
                np.where(is_split, threshold, np.inf),
                weight.astype(float),
                value,
            )
        )
        row_indices = row_indices[np.repeat(is_split, sizes)]
        split_nodes = np.flatnonzero(is_split)
        parent = np.repeat(np.arange(len(split_nodes)), sizes[split_nodes])
        feature_values = flat_points.take(
            row_indices * points.shape[1] + feature[split_nodes].take(parent)
        )
        child, row_indices = sort_pairs(
            2 * parent + (feature_values > threshold[split_nodes].take(parent)),
            row_indices,
        )
        sizes = np.bincount(child)
    feature, threshold, weight, value = map(np.concatenate, zip(*levels, strict=True))
    is_split = threshold < np.inf
    left = np.where(
        is_split, len(root_sizes) + 2 * (np.cumsum(is_split) - 1), np.arange(num_nodes)
    )
    return Trees(feature, threshold, left, weight, value)


def ensure_separating_threshold(
    threshold: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return `threshold` if it lies in [low, high), otherwise `low`. Return infinity if the bounds are equal."""
    return np.where(
        low < high,
        np.where((low <= threshold) & (threshold < high), threshold, low),
        np.inf,
    )


def build_kd_tree(
    points: np.ndarray, leaf_size: float, max_nodes: float = math.inf, lean: float = 0.0
) -> Trees:
    """Build a k-d tree, splitting nodes with more than `leaf_size` points at the mean of their highest-variance feature.

    A few outliers can keep one feature's variance the highest, so mean splits put the other points in narrow cells.
    Shifting each split up to `lean` standard deviations towards the middle of the range isolates the outliers instead.
    """

    def select_splits(level: Level) -> tuple[np.ndarray, ...]:
        rows = points[level.members]
        means = level.reduce(np.add, rows) / level.sizes[:, None]
        # Centre on the node's first row instead of its mean so that a constant feature has exactly zero variance.
        offsets = rows - np.repeat(rows[level.starts], level.sizes, axis=0)
        sum_of_squares = (
            level.reduce(np.add, offsets**2)
            - level.reduce(np.add, offsets) ** 2 / level.sizes[:, None]
        )
        feature = sum_of_squares.argmax(axis=1)
        nodes = np.arange(len(means))
        feature_values = rows[np.arange(len(rows)), np.repeat(feature, level.sizes)]
        low = level.reduce(np.minimum, feature_values)
        mean = means[nodes, feature]
        high = level.reduce(np.maximum, feature_values)
        max_shift = lean * np.sqrt(
            np.maximum(sum_of_squares[nodes, feature], 0) / level.sizes
        )
        threshold = ensure_separating_threshold(
            np.clip((low + high) / 2, mean - max_shift, mean + max_shift), low, high
        )
        return (
            feature,
            np.where(level.sizes > leaf_size, threshold, np.inf),
            level.sizes,
            np.zeros(len(nodes)),
        )

    return grow(points, [len(points)], select_splits, max_nodes)
