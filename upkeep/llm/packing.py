"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.documents import to_binary_column, select_ids_and_texts, split_batches
from upkeep.llm.expressions import let
from upkeep.llm.tokenizing import END_ID, ID_TYPE, broadcast_encoder
from upkeep.operators.joins import join_lookup
from upkeep.operators.ordering import running_totals
from upkeep.sources.workspace import persist_as_parquet

WINDOW = 4096
_PARTITION_BLOCK_BITS = 10


def _encode_with_partition_offsets(
    docs_df: DataFrame, tokenizer_file: str, eos_id: int
) -> DataFrame:
    """Tokenize each document, recording its `partition` and its token offset within that partition."""
    get_encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in split_batches(batches):
            token_ids, doc_offsets = get_encoder().encode(batch["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "partition": np.full(len(batch), TaskContext.get().partitionId()),
                    "before": batch_offset + doc_offsets[:-1],
                    "doc_tokens": np.diff(doc_offsets),
                    "ids": to_binary_column(token_ids, doc_offsets),
                }
            )
            batch_offset += len(token_ids)

    schema = (
        "doc_id bigint, partition bigint, before bigint, doc_tokens bigint, ids binary"
    )
    return select_ids_and_texts(docs_df).mapInArrow(encode_partition, schema)


def _split_into_windows(
    ids: Column, doc_start: Column, doc_end: Column, window: int
) -> Column:
    """Split a document spanning global token offsets [`doc_start`, `doc_end`) into one piece per window."""

    def build_piece(sequence_id: Column) -> Column:
        global_start = F.greatest(doc_start, sequence_id * window)
        start = global_start - doc_start
        length = F.least(doc_end, (sequence_id + 1) * window) - global_start
        piece_tokens = F.substring(
            ids,
            (start * ID_TYPE.itemsize + 1).cast("int"),
            (length * ID_TYPE.itemsize).cast("int"),
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (global_start - sequence_id * window).alias("offset"),
            piece_tokens.alias("ids"),
        )

    first_window, last_window = (
        F.call_function("div", position, F.lit(window))
        for position in (doc_start, doc_end - 1)
    )
    return F.transform(F.sequence(first_window, last_window), build_piece)


def pack_documents(
    docs_df: DataFrame, tokenizer_file: str, window: int = WINDOW, eos_id: int = END_ID
) -> DataFrame:
    """Pack all documents into sequences of `window` tokens. Only the last sequence may be shorter.

    Returns one boundary record per document piece: `doc_id`, `doc_tokens`, `start` (position in the document),
    `length`, `sequence_id`, `offset` (position in the sequence) and `ids`. Every document ends with `eos_id`, so a
    null or empty text produces a single-token piece. Rows are not deduplicated.

    Documents are packed in the row order of `docs_df`; sort or shuffle it first for a different order. The first
    pass persists the token ids with their offsets within each partition, which keeps the order stable across task
    retries. The second adds the prefix sums of the partition totals. Token ids are never shuffled.
    """
    if window < 1:
        raise ValueError("A window must hold at least one id")
    encoded_df = persist_as_parquet(
        _encode_with_partition_offsets(docs_df, tokenizer_file, eos_id), "encoded"
    )
    totals_df = persist_as_parquet(
        encoded_df.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens")),
        "partition-totals",
    )
    block = F.shiftright("partition", _PARTITION_BLOCK_BITS)
    cumulative_df = running_totals(
        totals_df, [], ["partition"], {"through": F.col("tokens")}, block=block
    )
    offsets_df = cumulative_df.select(
        "partition", (F.col("through") - F.col("tokens")).alias("partition_start")
    )

    doc_start = F.col("partition_start") + F.col("before")
    pieces = let(
        F.col("ids"),
        lambda ids: _split_into_windows(
            ids, doc_start, doc_start + F.col("doc_tokens"), window
        ),
    )
    return join_lookup(encoded_df, offsets_df, ["partition"]).select(
        "doc_id", "doc_tokens", F.inline(pieces)
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Group `pack_documents` output by `sequence_id` into `ids`, `n_tokens` (excluding padding) and `boundaries`.

    A short sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    num_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(window)
        * ID_TYPE.itemsize
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    return grouped_df.select(
        "sequence_id",
        F.rpad(
            token_ids,
            padded_bytes.cast("int"),
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        num_tokens,
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )
