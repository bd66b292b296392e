"""Near-duplicate detection using SimHash and a distributed Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into cells of similar size, so neither exact duplicates nor
dense clusters cause skew. Each cell indexes and links its own fingerprints. The cells' index roots form a global
index, which routes a fingerprint only to the other cells that may contain a near match. Links are merged into
components locally, and document pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from upkeep.functions.arrays import to_ragged_column, vector
from upkeep.llm.documents import broadcast_with_worker_cache, split_batches
from upkeep.llm.gray_index import GrayIndex
from upkeep.llm.survivors import (
    filter_kept_documents,
    mark_kept_rows,
    select_keyed_texts,
)
from upkeep.operators.components import connected_components, relabel, union_sets
from upkeep.sources.workspace import persist_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CELL_FINGERPRINTS = 2**19

# A fingerprint's leader is its union-find representative: the first fingerprint of its component within the cell.
_CELL_BATCH_SCHEMA = "cell bigint, fingerprints array<bigint>, leaders array<bigint>"


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return (
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view("<i8").item()
    )


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, `text_key` and `fingerprint` (the bits set in over half its shingle hashes).

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted.
    A text shorter than a shingle is treated as one shingle; a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = [
                _fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    return select_keyed_texts(docs).mapInArrow(
        compute_fingerprints, "doc_id bigint, text_key bigint, fingerprint bigint"
    )


def gray_rank(code: Column) -> Column:
    """Return the position of a 64-bit value in the reflected Gray code, offset to start at the minimum bigint."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    rank = F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(-(2**63)))


def _iter_cell_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for cell, fingerprints, leaders in zip(
            batch["cell"], batch["fingerprints"], batch["leaders"]
        ):
            yield cell.as_py(), vector(fingerprints.values).view(np.uint64), vector(
                leaders.values
            )


def _build_cell(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Collapse a Gray-ordered partition into one row with its fingerprints, their leaders and the index root."""
    if not (
        chunks := [vector(batch["fingerprint"]) for batch in batches if len(batch)]
    ):
        return
    fingerprints = np.concatenate(chunks)
    index = GrayIndex(fingerprints.view(np.uint64))
    leaders = np.arange(len(fingerprints))
    for query_indices, match_indices in index.search(
        fingerprints.view(np.uint64), max_distance
    ):
        leaders = union_sets(leaders, query_indices, match_indices)
    yield pa.record_batch(
        {
            "cell": [TaskContext.get().partitionId()],
            "fingerprints": to_ragged_column(fingerprints, [len(fingerprints)]),
            "leaders": to_ragged_column(fingerprints[leaders], [len(fingerprints)]),
            "pattern": index.root_pattern.view(np.int64),
            "mask": index.root_mask.view(np.int64),
        }
    )


def _build_global_index(roots: bytes) -> tuple[np.ndarray, GrayIndex]:
    cells, patterns, masks = np.frombuffer(roots, np.int64).reshape(3, -1)
    return cells, GrayIndex(patterns.view(np.uint64), masks.view(np.uint64))


def _route_fingerprints(
    upper: Callable[[], tuple[np.ndarray, GrayIndex]],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route batches of each cell's fingerprints to the other cells whose common bits are within `max_distance`."""
    for source_cell, fingerprints, leaders in _iter_cell_batches(batches):
        cells, index = upper()
        # Probe each pair of cells in one direction only. Choosing the direction by parity balances the load.
        is_target = np.where(
            (cells + source_cell) % 2 == 0, cells > source_cell, cells < source_cell
        )
        for matches in index.search(fingerprints, max_distance):
            query_indices, match_indices = matches[:, is_target[matches[1]]]
            query_indices = query_indices[np.argsort(match_indices, kind="stable")]
            targets, sizes = np.unique(match_indices, return_counts=True)
            yield pa.record_batch(
                {
                    "cell": cells[targets],
                    "fingerprints": to_ragged_column(
                        fingerprints[query_indices].view(np.int64), sizes
                    ),
                    "leaders": to_ragged_column(leaders[query_indices], sizes),
                }
            )


def _link_across_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the leaders of different cells.

    A cell's own row must come first. It builds the index, which the following rows for that cell probe.
    """
    current_cell = None
    for cell, fingerprints, leaders in _iter_cell_batches(batches):
        if cell != current_cell:
            current_cell = cell
            index = GrayIndex(fingerprints)
            cell_leaders = leaders
            continue
        for query_indices, match_indices in index.search(fingerprints, max_distance):
            edges = np.unique(
                np.stack([leaders[query_indices], cell_leaders[match_indices]], axis=1),
                axis=0,
            )
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_FINGERPRINTS,
) -> DataFrame:
    """Find connected components of `fingerprint` values, linking those within Hamming distance `max_distance`.

    One representative fingerprint is each group's `component`; every other one is returned as a `node`. Only the
    cell roots are collected to the driver, at 24 bytes per `cell_size` rows. `cell_size` does not affect the groups.
    """
    spark = fingerprints.sparkSession
    num_cells = max(
        spark.sparkContext.defaultParallelism, -(-fingerprints.count() // cell_size)
    )
    ranked = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("rank", gray_rank(F.col("fingerprint")))
    )
    ordered = ranked.repartitionByRange(num_cells, "rank").sortWithinPartitions("rank")
    indexed = ordered.mapInArrow(
        partial(_build_cell, max_distance),
        f"{_CELL_BATCH_SCHEMA}, pattern bigint, mask bigint",
    )
    cells = persist_as_parquet(indexed, "cells")
    roots = np.array(
        sorted(cells.select("cell", "pattern", "mask").collect()), np.int64
    )
    get_global_index = broadcast_with_worker_cache(
        spark, _build_global_index, roots.T.tobytes()
    )

    build_rows = cells.select("cell", "fingerprints", "leaders")
    probe_rows = build_rows.mapInArrow(
        partial(_route_fingerprints, get_global_index, max_distance), _CELL_BATCH_SCHEMA
    )
    combined = build_rows.withColumn("visits", F.lit(False)).union(
        probe_rows.withColumn("visits", F.lit(True))
    )
    partitioned = combined.repartition(num_cells, "cell").sortWithinPartitions(
        "cell", "visits"
    )
    edges = partitioned.mapInArrow(
        partial(_link_across_cells, max_distance), "a bigint, b bigint"
    )

    members = build_rows.select(F.inline(F.arrays_zip("fingerprints", "leaders"))).toDF(
        "node", "component"
    )
    return relabel(members, "component", connected_components(edges)).filter(
        F.col("node") != F.col("component")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: `doc_id`, `fingerprint`, `component_id`, `group_size`, `kept` and `text_key`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Blank texts are linked like any others. Exactly one row per component
    is kept, even among duplicate rows. A row with a null id is kept only if its component has no non-null id.
    """
    fingerprints = persist_as_parquet(
        simhash_fingerprints(docs, shingle_words), "fingerprints"
    )
    rows = relabel(
        fingerprints.withColumn("group", F.col("fingerprint")),
        "group",
        link_fingerprints(fingerprints, max_distance),
    )
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    marked = mark_kept_rows(rows, groups.filter(F.col("group_size") > 1), "group")
    return marked.select(
        "doc_id",
        "fingerprint",
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` keeps, unchanged."""
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )
