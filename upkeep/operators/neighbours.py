"""Exact k-nearest-neighbour search without an all-pairs comparison.

Each point is first queried against its own cell. This gives an upper bound on its neighbour distances, so only
cells whose bounding box is within that bound are searched next. Most points in a large cell need no other cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_matrix, to_ragged_column, vector
from upkeep.functions.distances import (
    DISTANCE_TOLERANCE,
    TiledPoints,
    find_any_within_radius,
    box_distances,
    find_nearest_neighbours,
    rank_nearest_pairs,
)
from upkeep.functions.trees import Trees, build_kd_tree
from upkeep.operators.cells import (
    build_partition_tree,
    get_cell_capacity,
    apply_per_cell,
    cogroup_by_cell,
    with_cells,
)
from upkeep.operators.joins import join_lookup, broadcast_or_salted_join
from upkeep.operators.ordering import top_per_group
from upkeep.operators.points import Points
from upkeep.sources.workspace import materialize, materialize_with_aggregates

NEIGHBOURS_SCHEMA = (
    "id bigint, neighbours array<struct<distance: double, neighbour_id: bigint>>"
)
_CELL_NEIGHBOURS_SCHEMA = f"cell bigint, {NEIGHBOURS_SCHEMA}"
_ROUTES_PER_CHUNK = 100_000
_BYTES_PER_REPRESENTATIVE = 32
_FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


@dataclass(frozen=True)
class CellIndex:
    """A partition tree with a bounding box (per-feature minimum and maximum) for each node."""

    tree: Trees
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def measure(cls, tree: Trees, points_df: DataFrame) -> CellIndex:
        """Compute bounding boxes from the `cell` and `features` columns. Empty cells are at infinite distance."""
        coordinates_df = points_df.select(
            "cell", F.posexplode("features").alias("axis", "x")
        )
        bounds = (
            coordinates_df.groupBy("cell", "axis").agg(F.min("x"), F.max("x")).toArrow()
        )
        cell, axis, minimums, maximums = map(vector, bounds.columns)
        low = np.full((len(tree.left), axis.max(initial=0) + 1), np.inf)
        high = -low
        low[cell, axis], high[cell, axis] = minimums, maximums
        return cls(tree, subtree_minimums(tree, low), -subtree_minimums(tree, -high))

    def cells_within(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.ListArray:
        """Return the non-empty cells within each point's radius, pruning nodes that fail `should_visit(point, node)`."""
        stack = [np.stack([np.arange(len(points)), np.zeros(len(points), int)])]
        matches = []
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _ROUTES_PER_CHUNK:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            point, node = pairs = pairs[:, should_visit(*pairs)]
            distances = box_distances(
                points[point], points[point], self.low[node], self.high[node]
            )
            point, node = pairs = pairs[
                :,
                (distances <= radii[point] * (1 + DISTANCE_TOLERANCE))
                & (distances < np.inf),
            ]
            left = self.tree.left[node]
            matches.append(pairs[:, left == node])
            if (is_internal := left != node).any():
                stack.append(
                    np.stack(
                        [
                            np.tile(point[is_internal], 2),
                            np.concatenate([left[is_internal], left[is_internal] + 1]),
                        ]
                    )
                )
        point, cell = np.concatenate(matches, axis=1)
        return to_ragged_column(
            cell[np.argsort(point, kind="stable")],
            np.bincount(point, minlength=len(points)),
        )


def subtree_minimums(tree: Trees, leaf_values: np.ndarray) -> np.ndarray:
    """Return the minimum leaf value in each node's subtree."""
    minimums = leaf_values.copy()
    for nodes in reversed(list(tree.split_levels())):
        minimums[nodes] = np.minimum(
            minimums[tree.left[nodes]], minimums[tree.left[nodes] + 1]
        )
    return minimums


def partition_points(points: Points, capacity: int) -> tuple[DataFrame, CellIndex]:
    """Assign each point a k-d tree `cell` and return the materialized points with their cell index."""

    def build_tree(sample: pa.Table, leaf_rows: float, max_nodes: float) -> Trees:
        return build_kd_tree(to_matrix(sample["features"]), leaf_rows, max_nodes)

    tree = build_partition_tree(points, build_tree, capacity)
    partitioned_df = materialize(with_cells(points.frame, tree))
    return partitioned_df, CellIndex.measure(tree, partitioned_df)


def _with_fingerprint(points_df: DataFrame) -> DataFrame:
    """Select `id`, `features` and a 128-bit hash of the features, which sorts and joins much faster than an array."""
    return points_df.select(
        "id",
        "features",
        *(
            F.xxhash64(F.lit(name), "features").alias(name)
            for name in _FINGERPRINT_COLUMNS
        ),
    )


def _neighbour_column(
    ids: np.ndarray, distances: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    pairs = pa.StructArray.from_arrays(
        [distances[mask], ids[mask]], ["distance", "neighbour_id"]
    )
    return to_ragged_column(pairs, mask.sum(axis=1))


@dataclass(frozen=True)
class NeighbourSearch:
    """A search for each point's `k` nearest neighbours, excluding itself and breaking ties by smallest id.

    `within` is the maximum neighbour distance. With `any_will_do`, the search stops as soon as it finds any
    k points in that radius. A positive `tolerance` enables a cheaper, approximate search: each neighbour is
    at most 1 + tolerance times as far away as the true neighbour of the same rank.
    """

    k: int
    within: float = math.inf
    any_will_do: bool = False
    tolerance: float = 0.0

    def _at_home(self, cell_rows: pa.Table, cell_index: CellIndex) -> pa.Table:
        """Find neighbours within one cell, keeping features only for points that need a cross-cell search."""
        cell_rows = cell_rows.sort_by("id")
        ids = vector(cell_rows["id"])
        points = to_matrix(cell_rows["features"])
        if self.any_will_do:
            indices, distances = find_any_within_radius(
                TiledPoints(points), self.within, self.k + 1
            )
        else:
            indices, distances = find_nearest_neighbours(
                points, np.full(len(ids), self.within), TiledPoints(points), self.k + 1
            )
        has_k_neighbours = distances[:, -1] < np.inf
        radii = np.minimum(distances[:, -1], self.within)
        cell_id = cell_rows["cell"][0].as_py()
        needs_search = ~(has_k_neighbours & self.any_will_do)
        candidate_cells = cell_index.cells_within(
            points,
            np.where(has_k_neighbours, radii / (1 + self.tolerance), radii),
            lambda point, node: needs_search[point] & (node != cell_id),
        )
        is_neighbour = (ids[indices] != ids[:, None]) & (distances < np.inf)
        is_boundary = vector(candidate_cells.value_lengths()) > 0
        return pa.table(
            {
                "cell": np.full(len(ids), cell_id),
                "id": ids,
                "neighbours": _neighbour_column(ids[indices], distances, is_neighbour),
                "features": to_ragged_column(
                    points[is_boundary].ravel(), is_boundary * points.shape[1]
                ),
                "reach": radii,
                "visits": candidate_cells,
            }
        )

    def _on_visit(self, queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        cell_rows = cell_rows.sort_by("id")
        index = TiledPoints(to_matrix(cell_rows["features"]))
        indices, distances = find_nearest_neighbours(
            to_matrix(queries["features"]), vector(queries["reach"]), index, self.k
        )
        neighbours = _neighbour_column(
            vector(cell_rows["id"])[indices], distances, distances < np.inf
        )
        candidates = pa.table(
            {"cell": queries["home"], "id": queries["id"], "neighbours": neighbours}
        )
        return candidates.filter(distances[:, 0] < np.inf)

    def _back_home(self, candidates: pa.Table) -> pa.Table:
        """Merge candidates into each point's k nearest. `foreign_ids` lists each cross-cell neighbour once per cell."""
        neighbour_lists = candidates["neighbours"].combine_chunks()
        (distances, neighbour_ids), lengths = map(
            vector, neighbour_lists.flatten().flatten()
        ), vector(neighbour_lists.value_lengths())
        ids, inverse = np.unique(vector(candidates["id"]), return_inverse=True)
        query_indices = np.repeat(inverse, lengths)
        top_k, _ = rank_nearest_pairs(query_indices, neighbour_ids, distances, self.k)
        cross_cell = top_k[np.repeat(vector(candidates["abroad"]), lengths)[top_k]]
        cross_cell = cross_cell[
            np.sort(np.unique(neighbour_ids[cross_cell], return_index=True)[1])
        ]
        pairs = pa.StructArray.from_arrays(
            [distances[top_k], neighbour_ids[top_k]], ["distance", "neighbour_id"]
        )
        return pa.table(
            {
                "cell": np.full(len(ids), candidates["cell"][0].as_py()),
                "id": ids,
                "neighbours": to_ragged_column(
                    pairs, np.bincount(query_indices[top_k], minlength=len(ids))
                ),
                "foreign_ids": to_ragged_column(
                    neighbour_ids[cross_cell],
                    np.bincount(query_indices[cross_cell], minlength=len(ids)),
                ),
            }
        )

    def run(self, points: Points) -> NeighbourSearchResult:
        # Among duplicate points, only the k + 1 with the smallest ids can be selected as neighbours.
        capped_df = top_per_group(
            _with_fingerprint(points.frame),
            _FINGERPRINT_COLUMNS,
            [F.col("id")],
            self.k + 1,
        )
        capped_df = capped_df.select(
            "id", "features", (F.col("place") == self.k + 1).alias("stands_in")
        )
        capped_df, (count, num_representatives) = materialize_with_aggregates(
            capped_df, F.count("*"), F.count_if("stands_in")
        )
        capacity = get_cell_capacity(count)
        partitioned_df, cell_index = partition_points(
            Points(capped_df, count), capacity
        )

        schema = f"{_CELL_NEIGHBOURS_SCHEMA}, features array<double>, reach double, visits array<bigint>"
        local_df = materialize(
            apply_per_cell(
                Points(partitioned_df, count),
                lambda rows: self._at_home(rows, cell_index),
                schema,
            )
        )
        queries_df = local_df.selectExpr(
            "cell AS home", "explode(visits) AS cell", "id", "features", "reach"
        )
        cross_cell_df = cogroup_by_cell(
            queries_df,
            partitioned_df,
            self._on_visit,
            _CELL_NEIGHBOURS_SCHEMA,
            capacity,
            points.cell_tasks,
        )

        is_boundary = F.size("visits") > 0
        interior_df, boundary_df = (
            local_df.filter(condition).select("cell", "id", "neighbours")
            for condition in (~is_boundary, is_boundary)
        )
        candidates_df = boundary_df.withColumn("abroad", F.lit(False)).unionByName(
            cross_cell_df.withColumn("abroad", F.lit(True))
        )
        schema = f"{_CELL_NEIGHBOURS_SCHEMA}, foreign_ids array<bigint>"
        merged_df = apply_per_cell(
            Points(candidates_df, count),
            lambda candidates: self._back_home(candidates),
            schema,
        )
        return NeighbourSearchResult(
            points,
            partitioned_df,
            cell_index,
            num_representatives,
            interior_df,
            materialize(merged_df),
        )


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result of a neighbour search. Only points in `near_borders` can have neighbours in other cells.

    Their `foreign_ids` column lists each cross-cell neighbour once per cell.

    When more than k + 1 points are identical, the last one in `searched` represents the remaining duplicates,
    which share its neighbours. This caps the search cost of each duplicate group, regardless of its size.
    `crowds` is the number of groups with a representative.
    """

    points: Points
    searched: DataFrame
    cell_map: CellIndex
    crowds: int
    inner: DataFrame
    near_borders: DataFrame

    @property
    def lists(self) -> DataFrame:
        """Each searched point's `cell`, `id` and `neighbours`, nearest first."""
        return self.inner.unionByName(self.near_borders.drop("foreign_ids"))

    def for_all_points(self, results_df: DataFrame) -> DataFrame:
        """Extend `results_df`, which has one row per `id` in `lists`, to the duplicates excluded from the search."""
        if not self.crowds:
            return results_df
        representatives_df = _with_fingerprint(self.searched.filter("stands_in")).drop(
            "features"
        )
        lookup_df = broadcast_or_salted_join(
            results_df,
            representatives_df,
            self.crowds * _BYTES_PER_REPRESENTATIVE,
            ["id"],
        )
        fingerprints_df = _with_fingerprint(self.points.frame).drop("features")
        duplicates_df = join_lookup(
            fingerprints_df,
            lookup_df.withColumnRenamed("id", "stand_in"),
            _FINGERPRINT_COLUMNS,
        )
        return results_df.unionByName(
            materialize(
                duplicates_df.filter(F.col("id") > F.col("stand_in")).select(
                    *results_df.columns
                )
            )
        )


def nearest_neighbours(points: Points, k: int) -> DataFrame:
    """Return each point's `id` and exact k nearest `neighbours`, or all other points if there are fewer than k."""
    result = NeighbourSearch(k).run(points)
    return result.for_all_points(result.lists.drop("cell"))
