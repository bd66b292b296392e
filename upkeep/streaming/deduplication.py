"""Stream deduplication: each row is emitted once, even if it is redelivered."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import to_ddl
from upkeep.sources.workspace import persist_as_parquet
from upkeep.streaming.tables import UpsertTable

Transform = Callable[[DataFrame], DataFrame]


def deduplicate_batch(
    batch_df: DataFrame,
    batch_id: int,
    folder: OutputFolder,
    keys: Sequence[str],
    transform: Transform | None = None,
) -> DataFrame:
    """Deduplicate by `keys` within and across batches, apply `transform` and return an intermediate table.

    On a stream, `dropDuplicates` would shuffle every duplicate to the task that holds its key. Within a batch
    it runs as an aggregate, which drops duplicates map-side before the shuffle. Keys are retained indefinitely
    in `seen_keys`, since a redelivery can be arbitrarily late. A duplicate has the same `received_at` as its
    original, so only the keys in the batch's time range are read.
    """
    key_columns = ["received_at", *keys]
    seen_keys = UpsertTable(
        folder.child("seen_keys"),
        to_ddl(dict(batch_df.select(key_columns).dtypes)),
        key_columns,
    )
    deduplicated_df = batch_df.dropDuplicates(list(keys))
    if batch_id:
        time_range = batch_df.agg(
            F.min("received_at").cast("string"), F.max("received_at").cast("string")
        ).first()
        previous_keys_df = seen_keys.versions_before(batch_id).filter(
            F.col("received_at").between(*time_range)
        )
        deduplicated_df = deduplicated_df.join(
            previous_keys_df, list(keys), "left_anti"
        )
    new_records_df = persist_as_parquet(
        transform(deduplicated_df) if transform else deduplicated_df, "arrivals"
    )
    seen_keys.upsert(new_records_df, batch_id)
    return new_records_df
