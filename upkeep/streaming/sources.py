"""Sources for the streaming jobs: a Kafka topic, or a stored table replayed in chronological order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.streaming.backlog import split_evenly

# A message ID packs the Kafka partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48


def as_sensor_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records from a single topic to the `sensor_messages` schema, with timestamps in UTC."""
    received_at = F.convert_timezone(None, F.lit("UTC"), "timestamp")
    return records_df.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        "topic",
        received_at.alias("received_at"),
        F.col("value").alias("payload"),
    )


def kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Read a Kafka topic as a stream of sensor messages. Requires the Spark Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return as_sensor_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def replay(
    df: DataFrame, order_by: Sequence[str], path: str, deliveries: int
) -> Iterator[int]:
    """Append rows to the table at `path` in ascending `order_by` order, one equal-sized batch per iteration.

    This simulates live input for a streaming job that reads the table. The relative order of rows that tie on
    `order_by` is undefined.
    """
    for batch_id, batch_df in enumerate(split_evenly(df, order_by, deliveries)):
        batch_df.write.mode("append").parquet(path)
        yield batch_id
