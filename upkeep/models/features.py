"""Feature engineering on readings for the failure classifiers and anomaly detectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.numeric import quoted
from upkeep.operators.columns import categorical_columns, numeric_columns
from upkeep.operators.encoding import Vocabulary, with_indicators
from upkeep.operators.points import Points
from upkeep.operators.scaling import Scaling, TableStats, measure
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import SENSORS
from upkeep.sources.tables import SchemaError, create_literal_df
from upkeep.sources.workspace import persist_as_parquet

# Process types to one-hot encode. 'Hours Operated', null and any other value are 0 in both columns.
PROCESS_INDICATORS = {
    "process_type_oil_analysis": "Oil Analysis",
    "process_type_vibrations": "Vibrations",
}
FEATURES = (*SENSORS, *PROCESS_INDICATORS)
# Capped because feature vectors are dense and some models build a features-by-features matrix.
MAX_FEATURES = 1000
# Features don't benefit from dictionary encoding, and small row groups let later scans split evenly.
FEATURE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
}


class Feature(NamedTuple):
    """A numeric column, or the 0/1 indicator for one `category` of a categorical column."""

    name: str
    column: str
    is_indicator: bool = False
    category: str | None = None

    def value(self) -> Column:
        column = F.col(quoted(self.column))
        return (column.eqNullSafe(self.category) if self.is_indicator else column).cast(
            "double"
        )


STANDARD_FEATURES = (
    *(Feature(sensor, sensor) for sensor in SENSORS),
    *(
        Feature(name, "process_type", True, category)
        for name, category in PROCESS_INDICATORS.items()
    ),
)
_ENCODING_SCHEMA = "position int, name string, column string, is_indicator boolean, category string, fitted_rows bigint"


def infer_features(df: DataFrame, exclude_cols: Sequence[str]) -> tuple[Feature, ...]:
    """Return numeric, then one-hot categorical features, skipping `exclude_cols`. Other types raise `SchemaError`."""
    candidates_df = df.drop(*exclude_cols)
    numeric_cols = numeric_columns(candidates_df)
    categorical_cols = categorical_columns(candidates_df)
    if unsupported_cols := [
        name
        for name in candidates_df.columns
        if name not in numeric_cols + categorical_cols
    ]:
        raise SchemaError(
            f"These columns are neither numbers nor text: {', '.join(unsupported_cols)}"
        )
    features = [Feature(name, name) for name in numeric_cols]
    for column in categorical_cols:
        vocab = Vocabulary.learn(df, column, MAX_FEATURES)
        features += [
            Feature(name, column, True, category)
            for name, category in zip(vocab.names, vocab.categories)
        ]
    if not 0 < len(features) <= MAX_FEATURES:
        raise SchemaError(
            f"The table has {len(features)} features, but from 1 to {MAX_FEATURES} are needed"
        )
    return tuple(features)


def encode_process_type(readings: DataFrame) -> DataFrame:
    return with_indicators(readings, "process_type", PROCESS_INDICATORS)


def _alias_by_position(features: Sequence[Feature]) -> dict[str, Column]:
    """Map positional aliases to feature expressions, since Spark column names are case-insensitive."""
    return {
        f"_feature_{position}": feature.value()
        for position, feature in enumerate(features)
    }


@dataclass(frozen=True)
class ReadingFeaturizer:
    """Encodes, imputes and scales raw readings into feature vectors."""

    features: tuple[Feature, ...]
    scaling: Scaling
    fitted_rows: int

    @classmethod
    def fit(
        cls, readings: DataFrame, features: Sequence[Feature] = STANDARD_FEATURES
    ) -> ReadingFeaturizer:
        feature_cols = _alias_by_position(features)
        return cls.of(
            measure(readings.withColumns(feature_cols), list(feature_cols)), features
        )

    @classmethod
    def of(
        cls, stats: TableStats, features: Sequence[Feature] = STANDARD_FEATURES
    ) -> ReadingFeaturizer:
        """Build a featurizer from `stats`, which must cover exactly `features`, in the same order."""
        scaling = replace(
            Scaling.of(stats), features=tuple(feature.name for feature in features)
        )
        return cls(tuple(features), scaling, stats.rows)

    def apply(self, readings: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Transform batch or streaming raw readings into `keep_cols` plus a `features` array column."""
        feature_cols = _alias_by_position(self.features)
        vector = replace(self.scaling, features=tuple(feature_cols)).vector()
        return readings.withColumns(feature_cols).select(
            *keep_cols, vector.alias("features")
        )

    def labelled(self, readings: DataFrame, *keep_cols: str) -> DataFrame:
        """Call `apply`, also selecting `reading_id` as `id` and `failure` as `label`."""
        return self.apply(
            readings,
            F.col("reading_id").alias("id"),
            F.col("failure").alias("label"),
            *keep_cols,
        )

    def save(self, folder: OutputFolder) -> None:
        self.scaling.save(folder)
        rows = [
            (position, *feature, self.fitted_rows)
            for position, feature in enumerate(self.features)
        ]
        folder.write_table(
            "encoding", create_literal_df(folder.spark, rows, _ENCODING_SCHEMA)
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> ReadingFeaturizer:
        rows = sorted(folder.read_table("encoding", _ENCODING_SCHEMA).collect())
        return cls(
            tuple(Feature(*row[1:-1]) for row in rows),
            Scaling.load(folder),
            rows[0].fitted_rows,
        )


@dataclass(frozen=True)
class StandardizedReadings:
    """Raw readings, the featurizer fitted on all of them, and the persisted feature table shared by all models."""

    readings: DataFrame
    features: ReadingFeaturizer
    labelled: DataFrame

    @classmethod
    def of(
        cls, readings: DataFrame, featurizer: ReadingFeaturizer | None = None
    ) -> StandardizedReadings:
        featurizer = featurizer or ReadingFeaturizer.fit(readings)
        return cls(
            readings,
            featurizer,
            persist_as_parquet(
                featurizer.labelled(readings),
                "standardized",
                options=FEATURE_WRITE_OPTIONS,
            ),
        )

    @property
    def points(self) -> Points:
        """The standardized rows without the `label` column."""
        return Points(self.labelled.drop("label"), self.features.fitted_rows)


def labelled_points(readings: DataFrame) -> Points:
    """Standardize readings using full-dataset statistics, with `failure` as the `label`."""
    featurizer = ReadingFeaturizer.fit(readings)
    return Points(featurizer.labelled(readings), featurizer.fitted_rows)


def unlabelled_points(readings: DataFrame) -> Points:
    """Standardize readings using full-dataset statistics, without a label."""
    points = labelled_points(readings)
    return Points(points.frame.drop("label"), points.count)
