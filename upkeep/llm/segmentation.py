"""SentencePiece n-best encoding for subword regularisation, and decoding back to text."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_ragged_column
from upkeep.llm.documents import (
    MAX_BATCH_BYTES,
    select_ids_and_texts,
    broadcast_with_worker_cache,
    split_batches,
)
from upkeep.llm.piece_lattice import PieceModel

N_BEST = 4
_IDS_PER_BATCH = 2**20


def _segment_batch(
    model: PieceModel, batch: pa.RecordBatch, n_best: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = batch["doc_id"].to_pylist()
    texts = batch["text"].to_pylist()
    rows, num_buffered_ids = [], 0
    for doc_index, segmentations in enumerate(model.segment(texts, n_best)):
        rows += [
            (doc_index, rank, score, ids)
            for rank, (score, ids) in enumerate(segmentations, 1)
        ]
        num_buffered_ids += sum(len(ids) for _, ids in segmentations)
        if num_buffered_ids >= _IDS_PER_BATCH or doc_index == len(texts) - 1:
            doc_indices, ranks, scores, paths = zip(*rows)
            ids = to_ragged_column(np.concatenate(paths), list(map(len, paths)))
            yield pa.record_batch(
                {
                    "doc_id": pa.array([doc_ids[i] for i in doc_indices], pa.int64()),
                    "rank": pa.array(ranks, pa.int32()),
                    "score": pa.array(scores, pa.float64()),
                    "ids": ids,
                    "round_trip": [
                        text == texts[i]
                        for i, text in zip(doc_indices, model.decode(ids))
                    ],
                }
            )
            rows, num_buffered_ids = [], 0


def encode_n_best(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """Return each full text's top `n_best` segmentations: `doc_id`, 1-based `rank`, `score`, `ids` and `round_trip`.

    A score is the sum of the model's piece scores: log probabilities in a unigram model, and negated merge ranks
    in a BPE model, where the best path may differ from greedy merging. Ties are broken deterministically.
    A text with fewer segmentations produces fewer rows; a null or empty text produces one row with no ids.
    `round_trip` indicates whether the ids decode to the original text, and is false only where the model's
    normalisation or vocabulary is lossy.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for")
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MAX_BATCH_BYTES // 2):
            yield from _segment_batch(get_model(), batch, n_best)

    schema = "doc_id bigint, rank int, score double, ids array<int>, round_trip boolean"
    return select_ids_and_texts(docs).mapInArrow(encode, schema)


def decode_piece_ids(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """Decode an array of piece ids to text. Null arrays decode to an empty string, and null ids are skipped."""
    get_model = broadcast_with_worker_cache(
        spark, PieceModel, Path(model_file).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(get_model().decode(id_lists), pa.string())

    return decode(ids)
