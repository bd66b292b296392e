"""Join flags computed on a narrow projection back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.operators.joins import estimated_bytes, broadcast_or_salted_join


def flag_documents(docs: DataFrame, join_key: Column, flags: DataFrame) -> DataFrame:
    """Left-join `docs` to `flags`, returning `key`, the original row as a `document` struct, and `flag` (null if unmatched).

    `flags` is an intermediate table with one boolean `flag` per distinct `key`, a non-null string or integer.
    It is broadcast if small. Otherwise the documents are shuffled once, with skewed keys salted.
    """
    (size_bytes,) = flags.agg(estimated_bytes(flags)).first()
    return broadcast_or_salted_join(
        docs.select(join_key.alias("key"), F.struct("*").alias("document")),
        flags,
        size_bytes,
        ["key"],
        "left",
    )
