"""A hierarchical index for exact Hamming-distance search (the HA-Index of Tang et al. 2015).

Neighbours in Gray order share many bits. Each node stores the bits common to all its descendants that no
ancestor already stores. A search accumulates the Hamming distance from the root down and prunes a subtree as
soon as the total exceeds the maximum distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Batch sizes for expanding (query, node) pairs and for yielding matches.
FRONTIER_BATCH_SIZE = 2**14
MATCH_BATCH_SIZE = 2**20


class Level(NamedTuple):
    """The nodes at one depth, with one row per parent. Entries beyond `size` in the last row are padding."""

    patterns: np.ndarray
    masks: np.ndarray
    size: int


class GrayIndex:
    """An index over one or more unsigned 64-bit patterns. Results are exact in any order, but Gray order prunes best.

    If `masks` is given, each entry represents all values that match its pattern on the masked bits.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self.levels: list[Level] = []
        while (size := len(patterns)) > 1:
            child_patterns, child_masks = (
                np.pad(x, (0, -size % FANOUT), "edge").reshape(-1, FANOUT)
                for x in (patterns, masks)
            )
            masks = np.bitwise_and.reduce(
                child_masks & ~(child_patterns ^ child_patterns[:, :1]), axis=1
            )
            patterns = child_patterns[:, 0] & masks
            self.levels.insert(
                0, Level(child_patterns, child_masks & ~masks[:, None], size)
            )
        self.levels.insert(0, Level(patterns[:, None], masks[:, None], 1))
        self.root_pattern = patterns
        self.root_mask = masks

    def search(self, queries: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Yield all matches within `max_distance` in batches, each a two-row array of query and entry indices."""
        num_queries = len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, np.int64),
                np.zeros(num_queries, np.uint8),
            )
        ]
        matches, num_buffered = [], 0
        while stack:
            depth, query_idx, nodes, partial_distances = stack.pop()
            if depth == len(self.levels):
                matches.append(np.stack([query_idx, nodes]))
                num_buffered += len(query_idx)
            elif len(query_idx) > FRONTIER_BATCH_SIZE:
                chunks = (
                    slice(start, start + FRONTIER_BATCH_SIZE)
                    for start in range(0, len(query_idx), FRONTIER_BATCH_SIZE)
                )
                stack += [
                    (depth, query_idx[chunk], nodes[chunk], partial_distances[chunk])
                    for chunk in chunks
                ]
            elif len(query_idx):
                patterns, masks, size = self.levels[depth]
                diff_bits = (
                    queries[query_idx, None] ^ patterns.take(nodes, axis=0)
                ) & masks.take(nodes, axis=0)
                distances = partial_distances[:, None] + np.bitwise_count(diff_bits)
                children = nodes[:, None] * FANOUT + np.arange(patterns.shape[1])
                candidates = np.flatnonzero(
                    (distances <= max_distance) & (children < size)
                )
                next_query_idx = query_idx[candidates // patterns.shape[1]]
                stack.append(
                    (
                        depth + 1,
                        next_query_idx,
                        children.take(candidates),
                        distances.take(candidates),
                    )
                )
            if num_buffered and (num_buffered >= MATCH_BATCH_SIZE or not stack):
                yield np.concatenate(matches, axis=1)
                matches, num_buffered = [], 0
