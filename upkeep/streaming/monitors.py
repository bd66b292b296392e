"""Streaming jobs that monitor remaining useful life (RUL) and raise an alert on every third deviation per machine.

All pending files are ingested together, and their rows are processed in `received_at` order in bounded batches,
so alerts do not depend on the order of those files or on batch boundaries. Flag counts are stored in a table
rather than in per-key streaming state, so the rows of a skewed machine key can be counted across many tasks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.models.remaining_life import RemainingLifeModel, split_labelled_days
from upkeep.operators.alerts import (
    alerts_raised,
    count_flags,
    flag_deviations,
    log_entries,
)
from upkeep.operators.charts import panel_series
from upkeep.plans.life_histories import read_machine_days
from upkeep.sources.messages import with_daily_reading
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import DAILY_SENSORS, MACHINE_DAY
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import materialize, tidy
from upkeep.streaming.backlog import process_backlog
from upkeep.streaming.deduplication import deduplicate_batch
from upkeep.streaming.messages import (
    DAILY_READING_SCHEMA,
    MESSAGE_ORDER,
    ingest_message_batch,
)
from upkeep.streaming.runner import (
    AVAILABLE_NOW_NO_FILE_LIMIT,
    AVAILABLE_NOW,
    TriggerConfig,
    fit_once,
    read_stream,
    run_stream,
)
from upkeep.streaming.tables import AppendTable, UpsertTable

log = logging.getLogger(__name__)

__all__ = [
    "monitor_rul_stream",
    "replay_monitor_stream",
    "monitor_messages_stream",
    "maintenance_alerts_stream",
]

DAY_ORDER = ("received_at", "dia")
REPLAY_DELIVERIES = 3

ALERT_SCHEMA = "equipment_id bigint, alert_no int, dia int, received_at timestamp_ntz"
LOG_ENTRY_SCHEMA = "equipment_id bigint, entry_no int, dia int, kind string, message string, logged_at string"
SCORED_DAY_SCHEMA = "equipment_id bigint, dia int, rul int, received_at timestamp_ntz, predicted_rul double, flag int"
OUT_OF_ORDER_SCHEMA = "equipment_id bigint, rows bigint"


@dataclass(frozen=True)
class FlagCounter:
    """Counts each machine's flags across batches and restarts."""

    folder: OutputFolder
    order: Sequence[str]

    def count(self, flagged_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the materialized batch with `flags`, `counter` and `alert`, continuing from the previous totals.

        Alerts cannot be retracted, so out-of-order rows are counted on arrival. The number of such rows per
        machine is recorded in `out_of_order`.
        """
        time_field = flagged_df.schema[self.order[0]]
        schema = f"equipment_id bigint, flags bigint, latest {time_field.dataType.simpleString()}"
        totals_table = UpsertTable(
            self.folder.child("flag_totals"), schema, ["equipment_id"]
        )
        previous_totals_df = totals_table.before(
            batch_id, only=flagged_df
        ).withColumnRenamed("flags", "earlier_flags")
        counted_df = materialize(
            count_flags(flagged_df, self.order, machines=previous_totals_df)
        )
        latest_time = F.max(F.greatest(time_field.name, "latest")).alias("latest")
        totals_table.upsert(
            counted_df.groupBy("equipment_id").agg(
                F.max("flags").alias("flags"), latest_time
            ),
            batch_id,
        )

        late_df = counted_df.filter(F.col(time_field.name) < F.col("latest"))
        if batch_id and (late_count := late_df.count()):
            log.warning(
                "%d rows of batch %d belong before rows that were counted already",
                late_count,
                batch_id,
            )
            late_counts_df = late_df.groupBy("equipment_id").agg(
                F.count("*").alias("rows")
            )
            AppendTable(self.folder.child("out_of_order"), OUT_OF_ORDER_SCHEMA).append(
                late_counts_df, batch_id
            )
        return counted_df


def _select_alerts(counted_df: DataFrame) -> DataFrame:
    return counted_df.filter(F.col("alert") == 1).withColumn(
        "alert_no", alerts_raised(F.col("flags")).cast("int")
    )


def _load_or_fit_rul_model(
    spark: SparkSession, data_dir: str, folder: OutputFolder, trained: str | None
) -> RemainingLifeModel:
    if trained:
        return RemainingLifeModel.load(OutputFolder(spark, trained).child("model"))

    def fit(model_folder: OutputFolder) -> None:
        RemainingLifeModel.fit(
            split_labelled_days(read_table(spark, data_dir, "rul_readings")),
            model_folder,
        )

    return RemainingLifeModel.load(fit_once(folder, fit))


def monitor_days(
    readings_df: DataFrame,
    model: RemainingLifeModel,
    order_by: Sequence[str],
    folder: OutputFolder,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score a stream of daily readings into `scored_days` and `alert_log`, counting flags in `order_by` order."""
    counter = FlagCounter(folder, order_by)
    scored_table = AppendTable(
        folder.child("scored_days"), f"{SCORED_DAY_SCHEMA}, counter int, alert int"
    )
    alert_log_table = AppendTable(folder.child("alert_log"), LOG_ENTRY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = materialize(
            model.predict(
                batch_df, [*MACHINE_DAY, "equipment_name", "rul", "received_at"]
            )
        )
        counted_df = counter.count(
            flag_deviations(predictions_df, "predicted_rul"), batch_id
        )
        scored_table.append(counted_df, batch_id)
        alert_log_table.append(log_entries(counted_df, "predicted_rul"), batch_id)

    def ingest_backlog(backlog_df: DataFrame, backlog_id: int) -> None:
        deduplicated_df = deduplicate_batch(backlog_df, backlog_id, folder, MACHINE_DAY)
        process_backlog(
            deduplicated_df,
            backlog_id,
            [*order_by, "equipment_id"],
            pace.rows_per_batch,
            folder,
            process_batch,
        )

    run_stream(readings_df, folder, ingest_backlog, pace)
    return scored_table.read()


@tidy
def monitor_rul_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    trained: str | None = None,
) -> DataFrame:
    """Predict RUL for each incoming daily reading, warn on large errors and alert on every third warning.

    Loads the regression tree from `trained`, an output folder of `train_rul_model`, if given. Otherwise fits one
    and saves it to `model` before the first run. Appends to `scored_days` and the operator-facing `alert_log`, and
    returns `scored_days`. Readings are deduplicated by machine and day, and late readings are counted on arrival.
    """
    folder = OutputFolder(spark, output_dir)
    readings_df = read_stream(
        spark, data_dir, "rul_readings", AVAILABLE_NOW_NO_FILE_LIMIT
    )
    return monitor_days(
        readings_df,
        _load_or_fit_rul_model(spark, data_dir, folder, trained),
        DAY_ORDER,
        folder,
        pace,
    )


@tidy
def replay_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = REPLAY_DELIVERIES,
    trained: str | None = None,
) -> DataFrame:
    """Replay the stored life histories through the monitor and return its live chart series, including alerts.

    Readings from all machines are processed together in `dia` order, in roughly `deliveries` batches.
    In addition to the monitor's outputs, writes and returns `series`, which holds the six sensor values, actual and
    predicted RUL, and the 0/1 flag and alert for each machine and day.
    """
    folder = OutputFolder(spark, output_dir)
    model = _load_or_fit_rul_model(spark, data_dir, folder, trained)
    row_count = read_table(spark, data_dir, "rul_readings").count()
    pace = TriggerConfig(rows_per_batch=max(math.ceil(row_count / deliveries), 1))
    scored_df = monitor_days(
        read_stream(spark, data_dir, "rul_readings", AVAILABLE_NOW_NO_FILE_LIMIT),
        model,
        ["dia"],
        folder,
        pace,
    )
    chart_df = scored_df.join(
        read_machine_days(spark, data_dir, DAILY_SENSORS), list(MACHINE_DAY)
    )
    panels = {
        "sensors": DAILY_SENSORS,
        "life": ("rul", "predicted_rul"),
        "events": ("flag", "alert"),
    }
    return folder.write_table("series", panel_series(chart_df, MACHINE_DAY, panels))


@tidy
def monitor_messages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    trained: str | None = None,
) -> DataFrame:
    """Decode live messages, predict RUL with the regression tree trained on the life histories, and raise alerts.

    Loads the tree from `trained`, an output folder of `train_rul_model`, if given. Otherwise fits one and saves it
    to `model` before the first run. Appends to `scored_messages`, `alerts` and `rejected_messages`, and returns
    `scored_messages`. Redelivered messages are deduplicated, while corrections count as new messages.
    """
    folder = OutputFolder(spark, output_dir)
    model = _load_or_fit_rul_model(spark, data_dir, folder, trained)
    counter = FlagCounter(folder, MESSAGE_ORDER)
    scored_table = AppendTable(
        folder.child("scored_messages"),
        f"message_id bigint, {SCORED_DAY_SCHEMA}, alert int",
    )
    alerts_table = AppendTable(
        folder.child("alerts"), f"{ALERT_SCHEMA}, message_id bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = materialize(
            model.predict(batch_df, ["message_id", *MACHINE_DAY, "rul", "received_at"])
        )
        counted_df = counter.count(
            flag_deviations(predictions_df, "predicted_rul"), batch_id
        )
        scored_table.append(counted_df, batch_id)
        alerts_table.append(_select_alerts(counted_df), batch_id)

    def ingest_backlog(backlog_df: DataFrame, backlog_id: int) -> None:
        valid_df = ingest_message_batch(
            backlog_df,
            backlog_id,
            folder,
            with_daily_reading,
            f"{DAILY_READING_SCHEMA}, rul int",
        )
        process_backlog(
            valid_df,
            backlog_id,
            MESSAGE_ORDER,
            pace.rows_per_batch,
            folder,
            process_batch,
        )

    run_stream(
        read_stream(spark, data_dir, "sensor_messages", AVAILABLE_NOW_NO_FILE_LIMIT),
        folder,
        ingest_backlog,
        pace,
    )
    return scored_table.read()


@tidy
def maintenance_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise a maintenance alert on every third large error in a machine's own RUL estimates as they arrive.

    Appends to `alerts` and returns it. Duplicate machine days are counted once, and late ones are counted on arrival.
    """
    folder = OutputFolder(spark, output_dir)
    counter = FlagCounter(folder, DAY_ORDER)
    alerts_table = AppendTable(folder.child("alerts"), ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(_select_alerts(counter.count(batch_df, batch_id)), batch_id)

    def ingest_backlog(backlog_df: DataFrame, backlog_id: int) -> None:
        deduplicated_df = deduplicate_batch(backlog_df, backlog_id, folder, MACHINE_DAY)
        process_backlog(
            deduplicated_df,
            backlog_id,
            [*DAY_ORDER, "equipment_id"],
            pace.rows_per_batch,
            folder,
            process_batch,
        )

    # Only flagged rows can raise an alert, so filter early to reduce the shuffle and the deduplication state.
    estimates_df = flag_deviations(
        read_stream(spark, data_dir, "rul_estimates", AVAILABLE_NOW_NO_FILE_LIMIT),
        "estimated_rul",
    )
    run_stream(
        estimates_df.filter(F.col("flag") == 1).select(
            *MACHINE_DAY, "received_at", "flag"
        ),
        folder,
        ingest_backlog,
        pace,
    )
    return alerts_table.read()
