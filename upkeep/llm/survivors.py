"""Helpers for selecting one row per duplicate group and applying keep/drop decisions to documents.

Decisions are computed on narrow rows, then joined back to the documents on `doc_id` and a hash of the text, so ids
may be null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.documents import document_id, sanitized_text
from upkeep.llm.flags import flag_documents
from upkeep.operators.joins import join_lookup
from upkeep.operators.ordering import top_per_group
from upkeep.sources.workspace import materialize_with_aggregates, persist_as_parquet


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's `doc_id`, `text_key` (a hash of the text) and `text`."""
    return docs.select(
        document_id().alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        sanitized_text().alias("text"),
    )


def mark_kept_rows(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, which is true for exactly one row per value of `key`.

    `groups` provides `keep_id` and `group_size` for keys with multiple rows. If several rows in a group have that
    id, the one with the smallest `text_key` is kept.
    """
    is_singleton = F.col("group_size").isNull()
    joined = join_lookup(df, groups, [key], "left").withColumns(
        {
            "keep_id": F.when(is_singleton, F.col("doc_id")).otherwise(
                F.col("keep_id")
            ),
            "group_size": F.coalesce("group_size", F.lit(1)),
            "row": F.monotonically_increasing_id(),
        }
    )
    with_row_ids = persist_as_parquet(joined, "grouped")
    has_keep_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    candidates = with_row_ids.filter(has_keep_id & (F.col("group_size") > 1)).groupBy(
        key
    )
    tiebreaks = candidates.agg(
        F.count("*").alias("rows"),
        F.min_by("row", F.struct("text_key", "row")).alias("winner"),
    )
    resolved = join_lookup(
        with_row_ids,
        tiebreaks.filter(F.col("rows") > 1).select(key, "winner"),
        [key],
        "left",
    )
    wins_tiebreak = F.coalesce(F.col("row") == F.col("winner"), F.lit(True))
    return resolved.withColumn("kept", has_keep_id & wins_tiebreak).drop(
        "row", "winner"
    )


def _document_key(doc_id: Column, text_key: Column) -> Column:
    return F.concat_ws(":", doc_id, text_key)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` to the rows marked as kept in `decisions` (`doc_id`, `text_key`, `kept`), preserving all columns.

    If only some of the rows with the same id and text are marked as kept, they are deduplicated to one row. Only
    keys with a dropped row are joined to the documents, each flagged with whether any of its rows is kept.
    """
    decisions_by_key = decisions.groupBy("doc_id", "text_key").agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("flag")
    )
    keys_with_drops = decisions_by_key.filter(~F.col("all_stay"))
    key_flags, (num_partially_kept,) = materialize_with_aggregates(
        keys_with_drops.select(
            _document_key(F.col("doc_id"), F.col("text_key")).alias("key"), "flag"
        ),
        F.count_if("flag"),
    )
    flagged_docs = flag_documents(
        docs, _document_key(document_id(), F.xxhash64("text")), key_flags
    )
    kept_docs = flagged_docs.filter(F.col("flag").isNull()).select("document")
    if num_partially_kept:
        deduplicated = top_per_group(
            flagged_docs.filter("flag"), ["key"], [F.xxhash64(F.to_json("document"))], 1
        )
        kept_docs = kept_docs.union(deduplicated.select("document"))
    return kept_docs.select("document.*")
