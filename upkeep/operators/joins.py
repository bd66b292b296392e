"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from upkeep.session import get_shuffle_partitions
from upkeep.sources.workspace import materialize_with_aggregates

BROADCAST_BYTES = 32 * 2**20
MAX_SALTS = 1024


def estimated_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 16 * F.zeroifnull(F.array_size(field.name))
    return F.zeroifnull(F.sum(row_bytes))


def fits_broadcast(table_bytes: int) -> bool:
    return table_bytes <= BROADCAST_BYTES


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the hot keys to spread their rows across tasks.

    With s salts, the s most frequent keys are each split s ways, and no other key can account for more than
    1/s of the fact rows. Only the lookup rows for those s keys are replicated. The salt is derived from the
    partition ID, so it also spreads exact duplicates and is stable across task retries.
    """
    keys = list(keys)
    num_salts = min(get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS)
    top_key_counts = (
        fact_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), *keys)
        .limit(num_salts)
    )
    hot_keys = F.broadcast(
        top_key_counts.select(*keys, F.lit(num_salts).alias("_salts"))
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))
    salted_df = fact_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.spark_partition_id(), salts_per_key)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup_bytes` is within the broadcast threshold, and a salted join otherwise."""
    if fits_broadcast(lookup_bytes):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how)


def join_uniform_keys(
    fact_df: DataFrame, lookup_df: DataFrame, lookup_bytes: int, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner broadcast or sort-merge join on uniformly distributed keys, skipping the scan for hot keys."""
    return fact_df.join(
        lookup_df.hint("broadcast" if fits_broadcast(lookup_bytes) else "merge"),
        list(keys),
    )


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup_df`, estimate its size and join it to `fact_df` with `broadcast_or_salted_join`."""
    lookup_df, (lookup_bytes,) = materialize_with_aggregates(
        lookup_df, estimated_bytes(lookup_df)
    )
    return broadcast_or_salted_join(fact_df, lookup_df, lookup_bytes, keys, how)
