"""Parquet sink tables for streaming jobs. Writes are idempotent, so a batch can be retried after a failure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upkeep.operators.ordering import top_per_group
from upkeep.sources.outputs import OutputFolder, read_if_present


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    folder: OutputFolder
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.folder.write_table(
            f"batch={batch_id}", df.select(*StructType.fromDDL(self.schema).names)
        )

    def read(self) -> DataFrame:
        return read_if_present(self.folder.spark, self.schema, self.folder.root)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with the latest row per key, ordered by the `newest_by` columns and then by batch ID.

    Each batch writes only its own rows, and reads select the latest version of each key. Once a level has
    `merge_every` folders, they are compacted into one folder at the next level and their slots are reused. This
    keeps write amplification low and ensures that no write overwrites the only copy of a row.
    """

    folder: OutputFolder
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    merge_every: int = 16

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("A merge needs at least two folders")

    def _versions(self, paths: Sequence[str]) -> DataFrame:
        return read_if_present(
            self.folder.spark, f"{self.schema}, batch bigint", *paths
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_per_group(
            versions_df, self.keys, [*map(F.desc, self.newest_by), F.desc("batch")], 1
        ).drop("place")

    def _paths(self, level: int, num_slots: int) -> list[str]:
        return [self.folder.path(f"level-{level}-{slot}") for slot in range(num_slots)]

    def read(self) -> DataFrame:
        return self._latest(self._versions([self.folder.root])).drop("batch")

    def versions_before(self, batch_id: int) -> DataFrame:
        """Return all row versions stored before the current batch, ignoring writes from its earlier attempts."""
        slots_per_level = [
            batch_id // self.merge_every**level % self.merge_every
            for level in range(batch_id.bit_length())
        ]
        return self._versions(
            [
                path
                for level, num_slots in enumerate(slots_per_level)
                for path in self._paths(level, num_slots)
            ]
        )

    def before(self, batch_id: int, only: DataFrame | None = None) -> DataFrame:
        """Return the table snapshot from before the current batch, optionally filtered to the keys in `only`."""
        versions_df = self.versions_before(batch_id)
        if only is not None:
            versions_df = versions_df.join(
                only.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        return self._latest(versions_df).drop("batch")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows and compact any full levels. Must be called for every batch, including empty ones."""
        versions_df = df.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        for level in count():
            slot = batch_id // self.merge_every**level % self.merge_every
            self.folder.write_table(f"level-{level}-{slot}", versions_df)
            if slot + 1 < self.merge_every:
                return
            versions_df = self._latest(
                self._versions(self._paths(level, self.merge_every))
            )
