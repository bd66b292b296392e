"""Processing a backlog in ordered batches of bounded size, regardless of input file order."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.operators.ordering import with_row_index
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.workspace import persist_as_parquet, tidy


def split_evenly(
    df: DataFrame, order_by: Sequence[str], num_parts: int
) -> list[DataFrame]:
    """Split `df` into equal-sized parts in ascending `order_by` order. Ties are broken arbitrarily."""
    if num_parts < 1:
        raise ValueError("Rows cannot be cut into fewer than one part")
    if num_parts == 1:
        return [df]
    part_expr = F.expr(f"part_no * {num_parts} div {max(df.count(), 1)}")
    staged_df = persist_as_parquet(
        with_row_index(df, order_by, "part_no").withColumn("part_no", part_expr),
        "parts",
        "part_no",
    )
    return [
        staged_df.filter(F.col("part_no") == part_no).drop("part_no")
        for part_no in range(num_parts)
    ]


def process_backlog(
    micro_batch_df: DataFrame,
    micro_batch_id: int,
    order_by: Sequence[str],
    rows_per_batch: int,
    folder: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Split a micro-batch into sub-batches by the unique sort key `order_by` and pass each to `process_batch`.

    Sub-batch IDs are consecutive across micro-batches. The `progress` folder records how each micro-batch was
    split and which sub-batches have completed, so only unfinished ones are retried after a failure.
    """
    progress = folder.child("progress")
    if progress.is_marked(f"planned-{micro_batch_id}"):
        plan = progress.read_document(f"plan-{micro_batch_id}")
    else:
        first_batch_id = (
            progress.read_document(f"plan-{micro_batch_id - 1}")["end"]
            if micro_batch_id
            else 0
        )
        plan = {
            "first": first_batch_id,
            "end": first_batch_id
            + max(math.ceil(micro_batch_df.count() / rows_per_batch), 1),
        }
        progress.write_document(f"plan-{micro_batch_id}", plan)
        progress.mark(f"planned-{micro_batch_id}")

    for batch_id, batch_df in enumerate(
        split_evenly(micro_batch_df, order_by, plan["end"] - plan["first"]),
        plan["first"],
    ):
        if not progress.is_marked(f"done-{batch_id}"):
            tidy(process_batch)(batch_df, batch_id)
            progress.mark(f"done-{batch_id}")
