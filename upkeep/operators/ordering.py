"""Running totals and row numbers over groups of any size.

A window over a whole group runs in a single task. To avoid this, rows are range-partitioned into blocks:
windows run within each block, and a table with one row per block supplies the cumulative offsets.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from upkeep.functions.draws import random_bits
from upkeep.functions.numeric import quoted
from upkeep.session import get_shuffle_partitions
from upkeep.sources.tables import create_literal_df

MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 16
# Enough hash buckets per requested row to make collisions among the smallest keys rare.
HASH_BUCKETS_PER_RANK = 16


def with_range_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "_block",
) -> DataFrame:
    """Add a block number that is non-decreasing in `order_cols` and splits `df` into similarly sized ranges.

    Range boundaries come from a fixed-size sample and are embedded in the plan as literals, so every evaluation
    assigns a row to the same block. They affect only load balancing, never the results.
    """
    num_blocks = min(4 * get_shuffle_partitions(df.sparkSession), MAX_BLOCKS)
    hashed_df = df.withColumn("_draw", random_bits("blocks", *group_cols, *order_cols))
    buckets = hashed_df.groupBy(F.pmod("_draw", F.lit(num_blocks * _SAMPLES_PER_BLOCK)))
    sample_df = buckets.agg(
        *(F.min_by(column, "_draw").alias(column) for column in order_cols)
    ).select(*order_cols)
    boundaries = [
        row.asDict()
        for row in sorted(sample_df.collect())[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]

    # Unroll the binary search into one projection per step so Spark uses codegen; a lambda would be interpreted.
    result_df = df.withColumn(output_col, F.lit(0))
    block_index = F.col(output_col)
    sort_key = F.struct(*order_cols)
    for power in reversed(range(len(boundaries).bit_length())):
        boundaries_json = json.dumps(
            boundaries[2**power - 1 :: 2 ** (power + 1)],
            default=lambda dt: dt.isoformat(),
        )
        boundary = F.get(
            F.from_json(F.lit(boundaries_json), ArrayType(sample_df.schema)),
            F.shiftright(block_index, power + 1),
        )
        result_df = result_df.withColumn(
            output_col,
            F.when(boundary <= sort_key, block_index + 2**power).otherwise(block_index),
        )
    return result_df


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
    *,
    block: Column | None = None,
    look_ahead: Sequence[str] = (),
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add running sums by ascending `order_cols`, which must be unique within a group. Keys must not be null.

    Each entry in `sum_exprs` adds NAME (the sum up to and including the current row) and total_NAME (the
    group total). Each column in `look_ahead` adds next_NAME, its value in the group's next row.
    `per_group` is left-joined through the per-block table, so large groups do not cause join skew.
    `block` overrides the sampled blocks with any numeric expression that is non-decreasing in `order_cols`.
    """
    rows_df = (
        with_range_blocks(df, group_cols, order_cols)
        if block is None
        else df.withColumn("_block", block)
    ).withColumns(dict(sum_exprs))
    block_totals_df = rows_df.groupBy(*group_cols, "_block").agg(
        *(F.sum(name).alias(name) for name in sum_exprs),
        *(
            F.min_by(
                name, F.struct(*order_cols) if order_cols[1:] else order_cols[0]
            ).alias(name)
            for name in look_ahead
        ),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    group_running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = block_totals_df.select(
        *group_cols,
        "_block",
        *(
            (F.sum(name).over(group_running_window) - F.col(name)).alias(
                f"_before_{name}"
            )
            for name in sum_exprs
        ),
        *(
            F.sum(name).over(group_total_window).alias(f"total_{name}")
            for name in sum_exprs
        ),
        *(F.lead(name).over(group_window).alias(f"next_{name}") for name in look_ahead),
    )
    if per_group is not None:
        offsets_df = offsets_df.join(per_group, list(group_cols), "left")

    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order_cols)
    block_running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_exprs = {
        name: F.col(f"_before_{name}") + F.sum(name).over(block_running_window)
        for name in sum_exprs
    }
    output_exprs |= {
        f"next_{name}": F.coalesce(F.lead(name).over(block_window), f"next_{name}")
        for name in look_ahead
    }
    joined_df = rows_df.join(offsets_df, [*group_cols, "_block"])
    return joined_df.withColumns(output_exprs).drop(
        "_block", *(f"_before_{name}" for name in sum_exprs)
    )


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index by ascending `order_cols`, which must be unique and not null."""
    rows_df = with_range_blocks(df, [], order_cols)
    offsets, offset = [], 0
    for block, size in sorted(rows_df.groupBy("_block").count().collect()):
        offsets.append((block, offset))
        offset += size
    offsets_df = F.broadcast(
        create_literal_df(df.sparkSession, offsets, "_block int, _start bigint")
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order_cols))
    return rows_df.join(offsets_df, "_block").select(
        *map(quoted, df.columns), (F.col("_start") + row_number - 1).alias(output_col)
    )


def first_distinct_rows(
    df: DataFrame, order_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` distinct rows by `order_cols`, which must not be null, with a zero-based `position`.

    The minimum keys of the hash buckets are distinct, so the `limit`-th smallest is an upper bound on the
    result's keys. Only rows up to that bound are shuffled for deduplication.
    """
    sort_key = F.struct(*order_cols)
    min_keys_df = df.groupBy(
        F.pmod(F.xxhash64(sort_key), F.lit(HASH_BUCKETS_PER_RANK * limit))
    ).agg(F.min(sort_key).alias("key"))
    if bound_row := min_keys_df.orderBy("key").offset(limit - 1).first():
        upper_bound = F.struct(*map(F.lit, bound_row.key)).cast(
            min_keys_df.schema["key"].dataType
        )
        df = df.filter(
            (F.col(order_cols[0]) <= upper_bound[order_cols[0]])
            & (sort_key <= upper_bound)
        )
    entry = F.struct(sort_key.alias("key"), F.struct("*").alias("row"))
    head_df = (
        df.distinct()
        .orderBy(*order_cols)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return head_df.select(F.posexplode("entries").alias("position", "entry")).select(
        "position", "entry.row.*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their one-based row number in `place`.

    Spark applies the `row_number` limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
