"""Jobs that ingest uploaded CSV files and sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.sources.csv_lines import (
    parse_records,
    parse_and_persist,
    read_upload_folder,
    filter_record_lines,
    rejected_lines,
    select_valid_records,
)
from upkeep.sources.messages import (
    decode_messages,
    field_inventory,
    allow_duplicate_json_keys,
    filter_rejected,
)
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.tables import read_table
from upkeep.sources.workspace import tidy

__all__ = [
    "ingest_reading_csv",
    "reading_csv_rejects",
    "message_rejects",
    "message_field_inventory",
]


def ingest_lines(lines: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write and return the valid records in `lines` (file_name, line), and quarantine the invalid lines."""
    parsed = parse_and_persist(lines)
    tables = {
        "rejected_lines": lambda: rejected_lines(parsed),
        "uploaded_readings": lambda: select_valid_records(parsed),
    }
    return folder.write_tables(tables)["uploaded_readings"]


def ingest_uploads(
    spark: SparkSession, data_dir: str, folder: OutputFolder
) -> DataFrame:
    """Return valid uploaded records with their file_name and line_no, and write invalid lines to `rejected_lines`."""
    parsed = parse_and_persist(
        filter_record_lines(read_table(spark, data_dir, "reading_csv_lines"))
    )
    folder.write_table("rejected_lines", rejected_lines(parsed))
    return select_valid_records(parsed, "file_name", "line_no")


def _read_uploaded_lines(
    spark: SparkSession, data_dir: str, uploads: str | None
) -> DataFrame:
    if uploads:
        return read_upload_folder(spark.read, uploads)
    return filter_record_lines(read_table(spark, data_dir, "reading_csv_lines"))


@tidy
def ingest_reading_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    uploads: str | None = None,
) -> DataFrame:
    """Validate uploaded CSV readings, write the valid records and quarantine the invalid lines.

    Reads CSV files from the `uploads` directory if given, otherwise the `reading_csv_lines` table. Writes
    `uploaded_readings` (also returned) and `rejected_lines`. Duplicates are kept, and a rerun overwrites both tables.
    """
    return ingest_lines(
        _read_uploaded_lines(spark, data_dir, uploads), OutputFolder(spark, output_dir)
    )


@tidy
def reading_csv_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    uploads: str | None = None,
) -> DataFrame:
    """List each file's invalid CSV lines with the rejection reason, so they can be fixed at the source.

    Reads CSV files from the `uploads` directory if given, otherwise the `reading_csv_lines` table. The reason is
    the first of 'shape', 'key', 'sensor' and 'label' that applies. Writes `rejected_lines`.
    """
    parsed = parse_records(_read_uploaded_lines(spark, data_dir, uploads))
    return OutputFolder(spark, output_dir).write_table(
        "rejected_lines", rejected_lines(parsed)
    )


@tidy
def message_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the messages that cannot be decoded, with their rejection reason and delivery count.

    The reason is the first of 'empty', 'encoding', 'syntax', 'not_object' and 'no_timestamp' that applies.
    Writes `rejected_messages`, which also includes the payloads.
    """
    with allow_duplicate_json_keys(spark):
        rejected = filter_rejected(
            decode_messages(read_table(spark, data_dir, "sensor_messages"))
        )
        delivery_counts = rejected.groupBy(*rejected.columns).agg(
            F.count("*").alias("deliveries")
        )
        stored = OutputFolder(spark, output_dir).write_table(
            "rejected_messages", delivery_counts
        )
    payload_bytes = F.zeroifnull(F.length("payload"))
    return stored.select(
        "message_id",
        "topic",
        "reason",
        payload_bytes.alias("payload_bytes"),
        "deliveries",
    )


@tidy
def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types found in the schemaless messages, with a message count for each."""
    messages = (
        read_table(spark, data_dir, "sensor_messages")
        .select("message_id", "payload")
        .distinct()
    )
    with allow_duplicate_json_keys(spark):
        return field_inventory(decode_messages(messages))
