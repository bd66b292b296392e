"""Registry of jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from upkeep.plans import (
    analysis,
    classification,
    detection,
    evaluation,
    exploration,
    ingestion,
    life_histories,
    monitoring,
    preparation,
    profiling,
    sampling,
)
from upkeep.streaming import messages, monitors, readings

JOB_MODULES = (
    analysis,
    ingestion,
    preparation,
    exploration,
    profiling,
    sampling,
    classification,
    evaluation,
    detection,
    life_histories,
    monitoring,
    messages,
    monitors,
    readings,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
