"""Exact histogram of document lengths in tokens, with suffix sums for deriving corpus size statistics.

A corpus of T tokens has at most about sqrt(2T) distinct lengths, so the histogram stays small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.llm.documents import select_ids_and_texts, split_batches
from upkeep.llm.tokenizing import broadcast_encoder
from upkeep.operators.ordering import running_totals
from upkeep.sources.workspace import persist_as_parquet

_LENGTH_BLOCK_BITS = 10


def count_tokens(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Return `doc_id` and `n_tokens` per document. Null or empty text has no tokens except `end_id`, if given."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
            )

    return select_ids_and_texts(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_tokens bigint"
    )


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Aggregate `count_tokens` output into one row per distinct `n_tokens`, with its `documents` count and:

    - `documents_at_least`, `tokens_at_least`: totals over documents of this length or longer;
    - `total_documents`, `total_tokens`: corpus totals, including duplicate rows;
    - `quantile`: the fraction of documents of this length or shorter;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length;
    - `shorter_length`: the next smaller length, null for the smallest.
    """
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    length_counts = persist_as_parquet(
        token_counts.groupBy(length).agg(F.count("*").alias("documents")), "lengths"
    )
    cumulative_df = running_totals(
        length_counts.withColumn("descending", -length),
        [],
        ["descending"],
        {"documents_at_least": doc_count, "tokens_at_least": doc_count * length},
        block=F.shiftright("descending", _LENGTH_BLOCK_BITS),
        look_ahead=["n_tokens"],
    )
    total_docs = F.col("total_documents_at_least")
    total_tokens = F.col("total_tokens_at_least")
    return cumulative_df.select(
        length,
        doc_count,
        "documents_at_least",
        "tokens_at_least",
        total_docs.alias("total_documents"),
        total_tokens.alias("total_tokens"),
        ((total_docs - F.col("documents_at_least") + doc_count) / total_docs).alias(
            "quantile"
        ),
        (
            total_tokens
            - F.col("tokens_at_least")
            + length * F.col("documents_at_least")
        ).alias("truncated_tokens"),
        F.col("next_n_tokens").alias("shorter_length"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`) in [0, 1], return the smallest `n_tokens` covering that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("A share must lie between 0 and 1")
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit([Decimal(str(p)) for p in probabilities]))
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_documents")), F.lit(1))
    shorter_count = F.col("total_documents") - F.col("documents_at_least")
    quantiles_df = exploded_df.filter(
        (shorter_count < rank) & (rank <= shorter_count + F.col("documents"))
    )
    return quantiles_df.select(F.col("share").cast("double"), "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` when truncating to each `context_limit`."""
    limit = F.col("context_limit")
    exploded_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    # Suffix sums decrease with length, so max picks those of the shortest length above the limit.
    long_doc_count, long_doc_tokens = (
        F.zeroifnull(F.max(F.when(F.col("n_tokens") > limit, F.col(name))))
        for name in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = long_doc_tokens - limit * long_doc_count
    return exploded_df.groupBy(limit).agg(
        long_doc_count.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
