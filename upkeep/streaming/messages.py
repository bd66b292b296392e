"""Streaming jobs for sensor messages. Late messages are never dropped, and malformed messages never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upkeep.detectors.principal_components import ComponentDetector
from upkeep.operators.points import Points
from upkeep.operators.scaling import Scaling, measure
from upkeep.plans.life_histories import read_machine_days
from upkeep.sources.messages import (
    filter_accepted,
    decode_messages,
    allow_duplicate_json_keys,
    filter_rejected,
    with_daily_reading,
    with_envelope,
    with_sensors,
)
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import DAILY_SENSORS, MACHINE_DAY, TABLES, to_ddl
from upkeep.sources.workspace import materialize, tidy
from upkeep.streaming.deduplication import Transform, deduplicate_batch
from upkeep.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    fit_once,
    read_stream,
    run_stream,
)
from upkeep.streaming.sources import kafka_messages
from upkeep.streaming.tables import AppendTable, UpsertTable

__all__ = [
    "subscribe_messages_stream",
    "upsert_message_readings_stream",
    "scale_messages_stream",
    "flag_message_outliers_stream",
]

MESSAGE_ORDER = ("received_at", "message_id")
SENSOR_VALUES_SCHEMA = to_ddl(dict.fromkeys(DAILY_SENSORS, "double"))
ENVELOPE_SCHEMA = "message_id bigint, topic string, received_at timestamp_ntz, timestamp string, data string, raw string"
MEASUREMENT_SCHEMA = (
    f"message_id bigint, received_at timestamp_ntz, {SENSOR_VALUES_SCHEMA}"
)
DAILY_READING_SCHEMA = f"equipment_id bigint, dia int, {MEASUREMENT_SCHEMA}"


def get_quarantine_table(folder: OutputFolder) -> AppendTable:
    return AppendTable(
        folder.child("rejected_messages"),
        f"{to_ddl(TABLES['sensor_messages'])}, reason string",
    )


def ingest_message_batch(
    batch_df: DataFrame,
    number: int,
    folder: OutputFolder,
    extract_fields: Transform,
    schema: str,
) -> DataFrame:
    """Deduplicate a micro-batch, quarantine invalid messages in `rejected_messages` and return the valid ones.

    Each message is decoded once. `extract_fields` extracts the columns of `schema`, which must include
    `message_id` and `received_at`.
    """

    def parse_messages(messages: DataFrame) -> DataFrame:
        output_columns = dict.fromkeys(
            [*StructType.fromDDL(schema).names, "topic", "reason"]
        )
        payload = F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")
        return extract_fields(decode_messages(messages)).select(
            *output_columns, payload
        )

    with allow_duplicate_json_keys(batch_df.sparkSession):
        deduplicated_df = deduplicate_batch(
            batch_df, number, folder, ["message_id"], parse_messages
        )
    get_quarantine_table(folder).append(filter_rejected(deduplicated_df), number)
    return filter_accepted(deduplicated_df)


def subscribe(
    messages: DataFrame, folder: OutputFolder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Decode a message stream, appending valid messages to `envelopes` and invalid ones to `rejected_messages`."""
    envelopes_table = AppendTable(folder.child("envelopes"), ENVELOPE_SCHEMA)

    def process_batch(batch_df: DataFrame, number: int) -> None:
        envelopes_table.append(
            ingest_message_batch(
                batch_df, number, folder, with_envelope, ENVELOPE_SCHEMA
            ),
            number,
        )

    run_stream(messages, folder, process_batch, pace)
    return envelopes_table.read()


@tidy
def subscribe_messages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    kafka: str | None = None,
) -> DataFrame:
    """Subscribe to the sensor messages and decode each into an envelope of timestamp, data and raw text.

    Reads from Kafka if `kafka` is given as SERVERS/TOPIC, otherwise from the `sensor_messages` table. Appends to
    `envelopes` and returns it. Invalid messages go to `rejected_messages` with their original payloads.
    """
    if kafka:
        messages = kafka_messages(spark, *kafka.rsplit("/", 1))
    else:
        messages = read_stream(spark, data_dir, "sensor_messages", pace)
    return subscribe(messages, OutputFolder(spark, output_dir), pace)


@tidy
def upsert_message_readings_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse messages into a typed table keyed by machine and day, where the latest message replaces the entire row.

    Upserts into `daily_readings` and returns it. Invalid messages go to `rejected_messages`.
    """
    folder = OutputFolder(spark, output_dir)
    readings_table = UpsertTable(
        folder.child("daily_readings"),
        DAILY_READING_SCHEMA,
        MACHINE_DAY,
        newest_by=MESSAGE_ORDER,
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        readings_table.upsert(
            ingest_message_batch(
                batch_df, number, folder, with_daily_reading, DAILY_READING_SCHEMA
            ),
            number,
        )

    run_stream(
        read_stream(spark, data_dir, "sensor_messages", pace),
        folder,
        process_batch,
        pace,
    )
    return readings_table.read()


@tidy
def scale_messages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Standardize each message's sensor values using the means and standard deviations of the life histories.

    Saves these statistics to `model` before the first run. Appends to `scaled_messages` and returns it. Invalid
    messages go to `rejected_messages`. Sensor values that are not finite JSON numbers remain null.
    """
    folder = OutputFolder(spark, output_dir)

    def fit(model_folder: OutputFolder) -> None:
        Scaling.of(
            measure(read_machine_days(spark, data_dir, DAILY_SENSORS), DAILY_SENSORS),
            filled=False,
        ).save(model_folder)

    scaling = Scaling.load(fit_once(folder, fit))
    scaled_table = AppendTable(
        folder.child("scaled_messages"), f"message_id bigint, {SENSOR_VALUES_SCHEMA}"
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        sensors_df = ingest_message_batch(
            batch_df, number, folder, with_sensors, MEASUREMENT_SCHEMA
        )
        scaled_table.append(sensors_df.withColumns(scaling.scaled()), number)

    run_stream(
        read_stream(spark, data_dir, "sensor_messages", pace),
        folder,
        process_batch,
        pace,
    )
    return scaled_table.read()


@tidy
def flag_message_outliers_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag anomalous messages with a PCA outlier detector fitted on the life histories.

    Saves the scaling, components and threshold to `model` before the first run. Appends to `scored_messages` and
    returns it. Invalid messages go to `rejected_messages`. Missing sensor values are imputed with the fitted means.
    """
    folder = OutputFolder(spark, output_dir)

    def fit(model_folder: OutputFolder) -> None:
        history_df = materialize(read_machine_days(spark, data_dir, DAILY_SENSORS))
        stats = measure(history_df, DAILY_SENSORS)
        Scaling.of(stats).save(model_folder)
        features_df = history_df.select(
            F.xxhash64(*MACHINE_DAY).alias("id"),
            Scaling.of(stats).vector().alias("features"),
        )
        detector, _ = ComponentDetector.fit(
            Points(features_df, stats.rows), len(DAILY_SENSORS)
        )
        detector.save(model_folder)

    model_folder = fit_once(folder, fit)
    scaling = Scaling.load(model_folder)
    detector = ComponentDetector.load(model_folder)
    scored_table = AppendTable(
        folder.child("scored_messages"), "message_id bigint, distance double, flag int"
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        sensors_df = ingest_message_batch(
            batch_df, number, folder, with_sensors, MEASUREMENT_SCHEMA
        )
        scored_table.append(
            detector.apply(
                sensors_df.select("message_id", scaling.vector().alias("features"))
            ),
            number,
        )

    run_stream(
        read_stream(spark, data_dir, "sensor_messages", pace),
        folder,
        process_batch,
        pace,
    )
    return scored_table.read()
