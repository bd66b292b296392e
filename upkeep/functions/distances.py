"""Euclidean nearest-neighbour and radius searches over the in-memory points of a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from upkeep.functions.arrays import sort_pairs
from upkeep.functions.numeric import round_significant_bits
from upkeep.functions.trees import build_kd_tree

TILE_POINTS = 96
# Tile splits are shifted up to this many standard deviations from the mean, towards the outliers.
_SPLIT_BIAS = 3.0
# Maximum number of entries in a distance matrix.
_MAX_MATRIX_ENTRIES = 2_000_000
# If a radius matches more than this multiple of the requested pairs, shrink it before computing exact distances.
_SPARE_PAIRS = 3
# Rounding tolerance for prefilters; only directly computed distances determine the final result.
DISTANCE_TOLERANCE = 1e-9
# Rounding tolerance for float32, valid up to this many axes and for squared distances in this range.
_FLOAT32_TOLERANCE = 1e-4
_FLOAT32_MAX_AXES = 100
_FLOAT32_SQUARED_RANGE = (1e-34, 1e34)
# The initial radius is estimated from seeds: this fraction of the previous tile's candidate count, within these bounds.
_SEED_FRACTION = 1 / 4
_MIN_SEEDS_PER_NEIGHBOUR = 8
_MAX_SEEDS = 2300
# Seeds come from blocks totalling this many points. A single block can miss the closest tiles near its boundary.
_SEED_POOL_SIZE = 36_000
# Overhead of an additional query group, expressed as extra queries plus extra distance computations.
_GROUP_QUERIES = 24
_GROUP_ENTRIES = 75_000


def box_distances(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Compute distances between bounding boxes along the last axis. Pass a point as a box with equal corners."""
    gaps = np.maximum(np.maximum(other_low - high, low - other_high), 0)
    return np.sqrt(np.einsum("...i,...i->...", gaps, gaps))


def paired_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return round_significant_bits(np.sqrt(((first - second) ** 2).sum(axis=1)))


def tiles(points: np.ndarray) -> list[np.ndarray]:
    """Partition the points into small spatial tiles and return the point indices of each tile."""
    if (is_varying := (points != points[:1]).any(axis=0)).any():
        points = points.compress(is_varying, axis=1)
    leaves = build_kd_tree(points, TILE_POINTS, lean=_SPLIT_BIAS).descend(
        points, np.zeros(1, int)
    )
    order = np.argsort(leaves, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1)


def _concat_groups(groups: list[np.ndarray], group_ids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, int), *map(groups.__getitem__, group_ids.tolist())]
    )


def _nearest_groups(distances: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Return the closest groups that together contain at least `count` points, or all groups if there are fewer."""
    order = np.argsort(distances)
    return order[: np.searchsorted(np.cumsum(sizes[order]), count) + 1]


class TiledPoints:
    """Spatial index that groups points into tiles and tiles into blocks, with bounding boxes to prune searches."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.tiles = tiles(points)
        self.sizes = np.array([len(tile) for tile in self.tiles])
        self.low = np.array([points[tile].min(axis=0) for tile in self.tiles])
        self.high = np.array([points[tile].max(axis=0) for tile in self.tiles])
        self._centres = np.array([points[tile].mean(axis=0) for tile in self.tiles])
        self._blocks = tiles(self._centres)
        self._block_sizes = np.array(
            [self.sizes[block].sum() for block in self._blocks]
        )
        self._block_low = np.array(
            [self.low[block].min(axis=0) for block in self._blocks]
        )
        self._block_high = np.array(
            [self.high[block].max(axis=0) for block in self._blocks]
        )

    def around(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of at least `count` points, if available, from tiles near the queries."""
        centroid = queries.mean(axis=0)
        block_distances = box_distances(
            centroid, centroid, self._block_low, self._block_high
        )
        tile_ids = _concat_groups(
            self._blocks,
            _nearest_groups(
                block_distances, self._block_sizes, max(count, _SEED_POOL_SIZE)
            ),
        )
        offsets = self._centres.take(tile_ids, axis=0) - centroid
        return _concat_groups(
            self.tiles,
            tile_ids[
                _nearest_groups(
                    np.einsum("ij,ij->i", offsets, offsets), self.sizes[tile_ids], count
                )
            ],
        )

    def _reached(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate tile indices and a query-by-tile mask of the tiles within each query's radius."""
        reach = reach * (1 + DISTANCE_TOLERANCE)
        low = queries.min(axis=0)
        high = queries.max(axis=0)
        block_distances = box_distances(low, high, self._block_low, self._block_high)
        tile_ids = _concat_groups(
            self._blocks, np.flatnonzero(block_distances <= reach.max())
        )
        tile_ids = tile_ids[
            box_distances(
                low,
                high,
                self.low.take(tile_ids, axis=0),
                self.high.take(tile_ids, axis=0),
            )
            <= reach.max()
        ]
        tile_lows = self.low.take(tile_ids, axis=0)
        tile_highs = self.high.take(tile_ids, axis=0)
        sq_distances, gaps = np.zeros((2, len(queries), len(tile_ids)))
        # Skip axes on which every tile spans all queries, since they add nothing to the distance.
        for axis in np.flatnonzero(
            ((tile_lows > low) | (tile_highs < high)).any(axis=0)
        ):
            coords = queries[:, axis, None]
            np.minimum(
                np.maximum(coords, tile_lows[:, axis].copy(), out=gaps),
                tile_highs[:, axis].copy(),
                out=gaps,
            )
            sq_distances += np.square(np.subtract(gaps, coords, out=gaps), out=gaps)
        return tile_ids, sq_distances <= reach[:, None] ** 2

    def within(self, queries: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Return the point indices of all tiles within radius `reach` of any query."""
        tile_ids, in_radius = self._reached(queries, reach)
        return _concat_groups(self.tiles, tile_ids[in_radius.any(axis=0)])

    def within_by_group(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return query groups and their `within` candidates, split so a few large radii do not slow other queries."""
        tile_ids, in_radius = self._reached(queries, reach)
        order = np.argsort(reach)
        # In radius order, a tile is a candidate from the first query whose radius intersects it onwards.
        first_query = np.where(
            in_radius.any(axis=0), in_radius[order].argmax(axis=0), len(order)
        )
        candidate_counts = np.cumsum(
            np.bincount(first_query, self.sizes[tile_ids], len(order) + 1)[:-1]
        )
        savings = (
            np.arange(1, len(order) + 1) * (candidate_counts[-1] - candidate_counts)
            - _GROUP_QUERIES * candidate_counts
        )
        ends = (
            [savings.argmax() + 1, len(order)]
            if savings.max() > _GROUP_ENTRIES
            else [len(order)]
        )
        return [
            (order[start:end], _concat_groups(self.tiles, tile_ids[first_query < end]))
            for start, end in zip([0, *ends], ends)
        ]


def chunk_positions(indices: np.ndarray, num_candidates: int) -> Iterator[np.ndarray]:
    """Split `indices` into chunks small enough to compare with `num_candidates` points in one distance matrix."""
    chunk_size = max(_MAX_MATRIX_ENTRIES // max(num_candidates, 1), 1)
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _rough_squares(
    queries: np.ndarray, points: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate squared distances over `axes` with one matrix product, and return them with per-query error bounds."""
    queries = queries.take(axes, axis=1)
    centroid, (min_squared, max_squared) = queries.mean(axis=0), _FLOAT32_SQUARED_RANGE
    queries = queries - centroid
    sq_norms = np.einsum("ij,ij->i", queries, queries)
    for dtype in (np.float32, np.float64):
        right = np.ones((len(axes) + 2, len(points)), dtype)
        with np.errstate(over="ignore"):
            for row, axis in enumerate(axes):
                right[row] = points[:, axis] - centroid[row]
            np.einsum("ij,ij->j", right[:-2], right[:-2], out=right[-1])
        if (
            len(axes) <= _FLOAT32_MAX_AXES
            and max(sq_norms.max(), right[-1].max(initial=0)) < max_squared
        ):
            break
    left = np.ones((len(queries), len(right)), dtype)
    left[:, :-2], left[:, -2] = -2 * queries, sq_norms
    return left @ right, _FLOAT32_TOLERANCE * sq_norms + min_squared


def _shrink_search_radius(
    sq_distances: np.ndarray, error_bound: np.ndarray, reach: np.ndarray, count: int
) -> np.ndarray:
    """Shrink each query's radius while still covering `count` points. Reorders `sq_distances` in place."""
    if sq_distances.shape[1] < count:
        return reach
    sq_distances.partition(count - 1)
    return np.minimum(
        reach,
        np.sqrt((sq_distances[:, count - 1] + error_bound) * (1 + _FLOAT32_TOLERANCE)),
    )


def find_pairs_within_radius(
    queries: np.ndarray,
    points: np.ndarray,
    reach: np.ndarray,
    count: int | None = None,
    axes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, point indices and distances of the pairs within radius `reach`.

    Pairs beyond a query's `count` nearest may be omitted. If given, `axes` must include every axis on which
    the queries and points differ.
    """
    sq_distances, error_bound = _rough_squares(
        queries, points, np.arange(points.shape[1]) if axes is None else axes
    )

    def get_sq_thresholds(reach: np.ndarray) -> np.ndarray:
        return np.minimum(
            reach**2 * (1 + _FLOAT32_TOLERANCE) + error_bound,
            np.finfo(sq_distances.dtype).max,
        ).astype(sq_distances.dtype)

    pairs = np.flatnonzero(sq_distances <= get_sq_thresholds(reach)[:, None])
    if count is not None:
        pair_counts = np.diff(
            np.searchsorted(pairs, np.arange(len(queries) + 1) * len(points))
        )
        if (has_excess_pairs := pair_counts > _SPARE_PAIRS * count).any():
            reach = reach.astype(float)
            reach[has_excess_pairs] = _shrink_search_radius(
                sq_distances[has_excess_pairs],
                error_bound[has_excess_pairs],
                reach[has_excess_pairs],
                count,
            )
            pairs = pairs[
                sq_distances.take(pairs)
                <= np.repeat(get_sq_thresholds(reach), pair_counts)
            ]
    query_idx = pairs // max(len(points), 1)
    point_idx = pairs - query_idx * len(points)
    distances = paired_distances(
        queries.take(query_idx, axis=0), points.take(point_idx, axis=0)
    )
    in_radius = distances <= reach[query_idx]
    return query_idx[in_radius], point_idx[in_radius], distances[in_radius]


def rank_nearest_pairs(
    query_idx: np.ndarray, point_idx: np.ndarray, distance: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return indices and 0-based ranks of each query's `count` nearest pairs, sorted by query, distance and point."""
    order = np.argsort(distance)
    sorted_query_idx, permutation = sort_pairs(query_idx[order], np.arange(len(order)))
    order = order[permutation]
    if len(ties := np.flatnonzero(np.diff(distance[order]) == 0)):
        ties = np.union1d(ties, ties + 1)
        tied_pairs = order[ties]
        order[ties] = tied_pairs[
            np.lexsort(
                (point_idx[tied_pairs], distance[tied_pairs], query_idx[tied_pairs])
            )
        ]
    pair_counts = np.bincount(sorted_query_idx)
    ranks = np.arange(len(order)) - np.repeat(
        np.cumsum(pair_counts) - pair_counts, pair_counts
    )
    return order[ranks < count], ranks[ranks < count]


def find_nearest_neighbours(
    queries: np.ndarray, reach: np.ndarray, index: TiledPoints, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `count` nearest neighbours within radius `reach`.

    Ties are broken by point index. Rows with fewer neighbours are padded with infinite distances.
    """
    indices = np.zeros((len(queries), count), int)
    distances = np.full((len(queries), count), np.inf)
    reach, num_candidates = reach.copy(), 0
    axes = np.flatnonzero(
        np.ptp(np.concatenate([queries, index.low, index.high]), axis=0)
    )
    for tile in index.tiles if queries is index.points else tiles(queries):
        tile_queries = queries[tile]
        groups = (
            index.within_by_group(tile_queries, reach[tile])
            if reach[tile].max() < np.inf
            else None
        )
        if groups is None or len(groups[-1][1]) * _SEED_FRACTION > _MAX_SEEDS:
            num_seeds = max(
                _MIN_SEEDS_PER_NEIGHBOUR * count,
                min(int(num_candidates * _SEED_FRACTION), _MAX_SEEDS),
            )
            seeds = index.points.take(index.around(tile_queries, num_seeds), axis=0)
            reach[tile] = _shrink_search_radius(
                *_rough_squares(tile_queries, seeds, axes), reach[tile], count
            )
            groups = index.within_by_group(tile_queries, reach[tile])
        for group, candidates in reversed(groups):
            candidate_points = index.points.take(candidates, axis=0)
            num_candidates = len(candidates)
            for chunk in chunk_positions(tile[group], len(candidates)):
                query_idx, point_idx, distance = find_pairs_within_radius(
                    queries[chunk], candidate_points, reach[chunk], count, axes
                )
                top_pairs, ranks = rank_nearest_pairs(
                    query_idx, candidates[point_idx], distance, count
                )
                flat_idx = chunk[query_idx[top_pairs]] * count + ranks
                indices.put(flat_idx, candidates[point_idx[top_pairs]])
                distances.put(flat_idx, distance[top_pairs])
    return indices, distances


def find_any_within_radius(
    index: TiledPoints, reach: float, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `find_nearest_neighbours` on the indexed points, but accept any `count` points within radius `reach`.

    Each point first checks itself and the points adjacent to it in tile order. A full search runs only if one of
    these is outside the radius, so dense regions cost `count` distance computations per point.
    """
    points = index.points
    order = np.concatenate(index.tiles)
    indices, distances = np.zeros((len(points), count), int), np.full(
        (len(points), count), np.inf
    )
    if len(points) >= count:
        tile_ends = np.repeat(np.cumsum(index.sizes), index.sizes)
        window_starts = np.maximum(
            np.minimum(np.arange(len(points)), tile_ends - count), 0
        )
        indices[order] = np.sort(order[window_starts[:, None] + np.arange(count)])
        distances = np.column_stack(
            [
                paired_distances(points, points.take(neighbour_idx, axis=0))
                for neighbour_idx in indices.T
            ]
        )
        distance_order = np.argsort(distances, kind="stable")
        indices, distances = (
            np.take_along_axis(array, distance_order, 1)
            for array in (indices, distances)
        )
    if len(
        unresolved := np.flatnonzero(
            (distances[:, -1] > reach) | np.isinf(distances[:, -1])
        )
    ):
        indices[unresolved], distances[unresolved] = find_nearest_neighbours(
            points[unresolved], np.full(len(unresolved), float(reach)), index, count
        )
    return indices, distances
