"""Exact deduplication by shuffling compressed fingerprints (Sanders, Schlag and Mueller 2013).

1. Each partition (sender) sorts short text fingerprints and sends them, Golomb-coded, to each range's reducer (owner).
2. Each owner returns bitmaps marking the fingerprints it received from more than one sender.
3. Only the duplicate candidates are grouped by full text, which removes false positives from fingerprint collisions.

A partition sends each fingerprint, and later each text, only once, so a huge duplicate group does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.arrays import to_ragged_column, vector
from upkeep.llm.flags import flag_documents
from upkeep.llm.golomb import decode, encode
from upkeep.llm.survivors import (
    filter_kept_documents,
    mark_kept_rows,
    select_keyed_texts,
)
from upkeep.operators.joins import join_lookup
from upkeep.session import get_shuffle_partitions
from upkeep.sources.workspace import materialize, persist_as_parquet

EXTRA_FINGERPRINT_BITS = 10
ROWS_PER_SENDER = 2**21
ROWS_PER_OWNER = 2**22


def _normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space. The regex skips single spaces, the common case."""
    return F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _row_address() -> Column:
    """Return the hash a sender uses to identify a row. Collisions only make the rows become candidates together."""
    return F.xxhash64("doc_id", "text_key").alias("address")


def _group_sender_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_SENDER:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _encode_fingerprint_messages(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode one message per sender and owner, along with its source rows' addresses and row counts per fingerprint."""
    for sender_table in _group_sender_batches(batches):
        sorted_table = sender_table.sort_by("fingerprint")
        fingerprints, row_counts = np.unique(
            vector(sorted_table["fingerprint"]), return_counts=True
        )
        owners, starts, sizes = np.unique(
            fingerprints // span, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "owner": owners,
                "code": [
                    encode(part) for part in np.split(fingerprints % span, starts[1:])
                ],
                "copies": to_ragged_column(row_counts, sizes),
                "addresses": to_ragged_column(
                    vector(sorted_table["address"]), np.add.reduceat(row_counts, starts)
                ),
            }
        )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Return a bitmap per message marking fingerprints that also occur in another message. Omit messages with none."""
    fingerprints = [decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    is_duplicate = (sender_counts > 1)[inverse]
    offsets = np.cumsum([0, *map(len, fingerprints)])
    bitmaps = [
        np.packbits(is_duplicate[start:end]).tobytes()
        for start, end in pairwise(offsets)
    ]
    bitmap_table = pa.table({"message": messages["message"], "bitmap": bitmaps})
    return bitmap_table.filter(np.logical_or.reduceat(is_duplicate, offsets[:-1]))


def _decode_candidate_addresses(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the addresses of rows whose fingerprint is set in the bitmap or duplicated within the same sender."""
    for batch in batches:
        row_counts = vector(batch["copies"].flatten())
        is_candidate = row_counts > 1
        offsets = np.cumsum([0, *vector(batch["copies"].value_lengths())])
        for bitmap, (start, end) in zip(batch["bitmap"].to_pylist(), pairwise(offsets)):
            if bitmap:
                is_candidate[start:end] |= np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), count=end - start
                ).view(bool)
        addresses = vector(batch["addresses"].flatten())[
            np.repeat(is_candidate, row_counts)
        ]
        yield pa.record_batch({"address": np.unique(addresses)})


def find_duplicate_candidates(
    hashes: DataFrame, spare_bits: int = EXTRA_FINGERPRINT_BITS
) -> DataFrame:
    """Return the `address` of every row with a duplicate 64-bit `hash`.

    About one in `2 ** spare_bits` of the other rows is included as a false positive.
    """
    num_rows = max(hashes.count(), 1)
    num_owners = max(
        get_shuffle_partitions(hashes.sparkSession), -(-num_rows // ROWS_PER_OWNER)
    )
    span = -(-min(num_rows << spare_bits, 2**62) // num_owners)
    fingerprints = hashes.select(
        "address", F.pmod("hash", F.lit(span * num_owners)).alias("fingerprint")
    )
    schema = "owner bigint, code binary, copies array<bigint>, addresses array<bigint>"
    encoded = fingerprints.mapInArrow(
        partial(_encode_fingerprint_messages, span), schema
    )
    messages = persist_as_parquet(
        encoded.withColumn("message", F.monotonically_increasing_id()), "outbox"
    )

    messages_by_owner = messages.select("owner", "message", "code").groupBy("owner")
    bitmaps = messages_by_owner.applyInArrow(
        _build_duplicate_bitmaps, "message bigint, bitmap binary"
    )
    messages_with_bitmaps = join_lookup(
        messages.select("message", "copies", "addresses"), bitmaps, ["message"], "left"
    )
    return messages_with_bitmaps.mapInArrow(
        _decode_candidate_addresses, "address bigint"
    ).distinct()


def exact_duplicates(
    docs: DataFrame, spare_bits: int = EXTRA_FINGERPRINT_BITS
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (binary) and `text_key`.

    Texts are duplicates if they are byte-identical after collapsing each run of ASCII whitespace to one space. A null
    text equals an empty one. Exactly one row per group is kept, even among identical rows: one with the smallest id,
    which is `keep_id`. A null id is kept only if its group has no non-null id. `spare_bits` never affects the result.
    """
    texts = select_keyed_texts(docs)
    digest = F.unhex(F.sha2("text", 256)).alias("text_sha256")
    hashed = persist_as_parquet(
        texts.withColumn("text", _normalized_text()).select(
            "doc_id", "text_key", digest
        ),
        "digests",
    )
    candidates = find_duplicate_candidates(
        hashed.select(_row_address(), F.xxhash64("text_sha256").alias("hash")),
        spare_bits,
    )

    flags = materialize(
        candidates.select(F.col("address").alias("key"), F.lit(True).alias("flag"))
    )
    candidate_docs = (
        flag_documents(texts, _row_address(), flags).filter("flag").select("document.*")
    )
    text_groups = candidate_docs.groupBy(_normalized_text().alias("text")).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = text_groups.filter(F.col("group_size") > 1).select(
        digest, "keep_id", "group_size"
    )
    marked = mark_kept_rows(hashed, duplicate_groups, "text_sha256")
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key"
    )


def drop_exact_duplicates(
    docs: DataFrame, spare_bits: int = EXTRA_FINGERPRINT_BITS
) -> DataFrame:
    """Deduplicate `docs`, returning the rows kept by `exact_duplicates` unchanged."""
    return filter_kept_documents(docs, exact_duplicates(docs, spare_bits))
