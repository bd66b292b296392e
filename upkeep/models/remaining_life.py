"""A regression tree that predicts a machine's remaining useful life (RUL) in days from its six daily sensors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.models.forest import Forest
from upkeep.models.regression_tree import fit_regression_tree
from upkeep.operators.points import Points
from upkeep.operators.scaling import Scaling, measure
from upkeep.operators.splitting import with_split
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import DAILY_SENSORS, MACHINE_DAY
from upkeep.sources.workspace import materialize

TEST_FRACTION = 0.2


def split_labelled_days(
    histories: DataFrame, columns: Sequence[str] = DAILY_SENSORS
) -> DataFrame:
    """Return distinct machine days with a non-null `rul`, including `columns` and an 80/20 train/test `split`."""
    labelled_df = (
        histories.filter(F.isnotnull("rul"))
        .select(*MACHINE_DAY, "rul", *columns)
        .distinct()
    )
    return with_split(materialize(labelled_df), MACHINE_DAY, TEST_FRACTION)


@dataclass(frozen=True)
class RemainingLifeModel:
    scaling: Scaling
    tree: Forest

    @classmethod
    def fit(cls, labelled_df: DataFrame, folder: OutputFolder) -> RemainingLifeModel:
        """Fit the scaling on all rows and an unpruned tree on the train split, and save both."""
        scaling = Scaling.of(measure(labelled_df, DAILY_SENSORS))
        train_groups = labelled_df.filter(F.col("split") == "train").groupBy(
            scaling.vector().alias("features")
        )
        aggregated_df = train_groups.agg(
            F.min(F.xxhash64(*MACHINE_DAY)).alias("id"),
            F.count("*").alias("weight"),
            F.sum("rul").alias("total"),
        )
        examples = Points.stored(aggregated_df)
        examples.require_rows()
        scaling.save(folder)
        return cls(scaling, fit_regression_tree(examples, folder))

    @classmethod
    def load(cls, folder: OutputFolder) -> RemainingLifeModel:
        return cls(Scaling.load(folder), Forest.load(folder))

    def predict(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` and `predicted_rul`, imputing missing sensor values with the fitted means."""
        features_df = df.select(
            *keep_columns,
            F.xxhash64(*keep_columns).alias("id"),
            self.scaling.vector().alias("features"),
        )
        return self.tree.predict(features_df, "predicted_rul").drop("id")
