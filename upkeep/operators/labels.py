"""Failure and remaining useful life labels derived from sensor readings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.numeric import finite
from upkeep.operators.joins import join_lookup


@dataclass(frozen=True)
class LinearRule:
    """A rule that flags a failure when the weighted sum of sensor values strictly exceeds `limit`."""

    weights: Mapping[str, float]
    limit: float

    def score(self) -> Column:
        return sum(weight * finite(sensor) for sensor, weight in self.weights.items())


# Failure rules by process type.
FAILURE_RULES = {
    "Vibrations": LinearRule(
        {"vibration": 0.3, "temperature": 0.2, "pressure": -0.1}, limit=1
    ),
    "Oil Analysis": LinearRule(
        {"oil_quality": 0.2, "contaminant_level": -0.1, "acidity": 0.05}, limit=5
    ),
    "Hours Operated": LinearRule(
        {"hours_operated": 0.05, "maintenance_history": 0.1, "load": -0.02}, limit=3
    ),
}


def apply_rules(
    df: DataFrame, rule_column: str, rules: Mapping[str, LinearRule]
) -> DataFrame:
    """Add `score` and `rule_failure` using the rule named in `rule_column`.

    Both are null if no rule matches or a required sensor value is missing.
    """
    cases = [(F.col(rule_column) == name, rule) for name, rule in rules.items()]
    score = F.coalesce(*(F.when(condition, rule.score()) for condition, rule in cases))
    limit = F.coalesce(*(F.when(condition, rule.limit) for condition, rule in cases))
    return df.withColumn("score", score).withColumn(
        "rule_failure", (F.col("score") > limit).cast("int")
    )


def with_remaining_life(
    df: DataFrame, machine_column: str, step_column: str
) -> DataFrame:
    """Add `horizon`, the machine's last recorded step, and `rul`, the number of steps remaining until then."""
    horizons = df.groupBy(machine_column).agg(F.max(step_column).alias("horizon"))
    return join_lookup(df, horizons, [machine_column]).withColumn(
        "rul", F.col("horizon").cast("bigint") - F.col(step_column)
    )
