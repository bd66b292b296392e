"""Decoding sensor messages: binary payloads expected to contain a JSON object with a `timestamp`."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from upkeep.functions.numeric import finite
from upkeep.session import session_setting
from upkeep.sources.json_outline import OUTLINE_TYPE, parse_outline
from upkeep.sources.schemas import DAILY_SENSORS
from upkeep.sources.workspace import materialize

# The JVM parser's limit on nesting depth and digits per number. Shorter payloads cannot hit any parser limit.
_PARSER_LIMIT = 1000
# Matches numbers that the JVM parser stores as doubles, which may lose precision.
_FLOATING_NUMBER = "[0-9](?:[eE][+-]?[0-9]|[0-9.]{38})"


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate JSON keys while decoding. Spark only exposes this as a session setting."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def get_field(name: str, data_type: str = "variant") -> Column:
    """Extract a top-level field from a decoded message's `body`; null if missing or not castable to `data_type`."""
    return F.try_variant_get("body", f"$.{name}", data_type)


def _object_entries(value: Column) -> Column:
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def _json_type(value: Column) -> Column:
    scalar_types = F.create_map(
        *map(F.lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    return (
        F.when(_object_entries(value).isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number"))
        )
    )


def _parse_payloads(messages: DataFrame) -> DataFrame:
    text = F.col("payload").cast("string")
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an
    # array that ends with the payload's checksum: the checksum is the second element only if the
    # text is exactly one value.
    wrapped_json = F.concat(F.lit("["), "raw", F.lit(',"'), "seal", F.lit('"]'))
    is_single_value = F.try_variant_get("sealed", "$[1]", "string") == F.col("seal")
    return (
        messages.withColumns(
            {"raw": F.when(F.is_valid_utf8(text), text), "seal": F.md5("payload")}
        )
        # The generator blocks predicate pushdown, which would parse the text again.
        .withColumn("sealed", F.explode(F.array(F.try_parse_json(wrapped_json))))
        .withColumn(
            "body",
            F.when(is_single_value, F.try_variant_get("sealed", "$[0]", "variant")),
        )
        .drop("seal", "sealed")
    )


def _with_fallback_outline(parsed_df: DataFrame) -> DataFrame:
    """Add a fallback `outline` for payloads that the JVM parser rejected or whose timestamp it may have rounded."""
    outline_type = to_arrow_type(DataType.fromDDL(OUTLINE_TYPE))

    @F.arrow_udf(OUTLINE_TYPE)
    def parse_outlines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else parse_outline(text)
                for text in texts.to_pylist()
            ],
            outline_type,
        )

    needs_fallback = F.isnull("body") | (_json_type(get_field("timestamp")) != "string")
    outline_df = parsed_df.withColumn(
        "outline",
        F.explode(F.array(parse_outlines(F.when(needs_fallback, F.col("raw"))))),
    )
    return outline_df.withColumn(
        "body", F.coalesce("body", F.try_parse_json("outline.body"))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the payload's text (`raw`), its parsed value (`body`) and the rejection `reason`, if any.

    Build and evaluate the result inside `allow_duplicate_json_keys`. Typical messages are parsed entirely in the
    JVM; only long ones and those with floating-point numbers can get an `outline` from the Python fallback parser.
    """
    may_need_fallback = (F.length("payload") >= _PARSER_LIMIT) | F.col("payload").cast(
        "string"
    ).rlike(_FLOATING_NUMBER)
    fast_path_df = _parse_payloads(messages.where(~may_need_fallback.eqNullSafe(True)))
    parsed_df = fast_path_df.unionByName(
        _with_fallback_outline(_parse_payloads(messages.where(may_need_fallback))),
        allowMissingColumns=True,
    )
    reason = (
        F.when(F.isnull("payload") | (F.length("payload") == 0), "empty")
        .when(F.isnull("raw"), "encoding")
        .when(F.isnull("body"), "syntax")
        .when(~F.col("raw").rlike(r"\A\s*+\{"), "not_object")
        .when(get_field("timestamp").isNull(), "no_timestamp")
    )
    return parsed_df.withColumn("reason", reason)


def get_numeric_field(name: str) -> Column:
    """Extract a field if it is a finite JSON number; null for anything else, including numeric strings."""
    is_number = F.substring(F.schema_of_variant(get_field(name)), 1, 7).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, finite(get_field(name, "double")))


def with_sensors(decoded: DataFrame) -> DataFrame:
    """Add the six daily sensor columns to decoded messages."""
    return decoded.withColumns(
        {name: get_numeric_field(name) for name in DAILY_SENSORS}
    )


def with_daily_reading(decoded: DataFrame) -> DataFrame:
    """Add machine, day, remaining useful life and sensor columns. Set `reason` if the machine or day is missing."""

    def get_integer_field(name: str, data_type: str) -> Column:
        return F.when(
            F.schema_of_variant(get_field(name)) == "BIGINT", get_field(name, data_type)
        )

    column_types = {"equipment_id": "bigint", "dia": "int", "rul": "int"}
    typed_df = with_sensors(decoded).withColumns(
        {name: get_integer_field(name, dtype) for name, dtype in column_types.items()}
    )
    missing_key_reason = F.when(
        F.isnull("equipment_id") | F.isnull("dia"), "no_machine_day"
    )
    return typed_df.withColumn("reason", F.coalesce("reason", missing_key_reason))


def filter_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.isnull("reason"))


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their original metadata, raw payload and rejection reason."""
    columns = ("message_id", "topic", "received_at", "payload", "reason")
    return decoded.where(F.isnotnull("reason")).select(*columns)


def with_envelope(decoded: DataFrame) -> DataFrame:
    """Add the sender's `timestamp` as an unparsed string, and the whole object as JSON text (`data`).

    `data` is not reserialized from the parsed value, which would alter numbers that a double cannot represent.
    """
    timestamp = F.coalesce("outline.timestamp", get_field("timestamp", "string"))
    return decoded.withColumns(
        {"timestamp": timestamp, "data": F.btrim("raw", F.lit(" \t\r\n"))}
    )


def _fields() -> Column:
    """Return the `path` and `json_type` of every field in `body`, traversing nested objects breadth-first."""

    def get_child_fields(prefix: Column, value: Column) -> Column:
        def to_field_struct(entry: Column) -> Column:
            path = F.concat(prefix, entry["key"]).alias("path")
            return F.struct(
                path,
                _json_type(entry["value"]).alias("json_type"),
                entry["value"].alias("value"),
            )

        return F.transform(_object_entries(value), to_field_struct)

    def append_next_level(levels: Column, _: Column) -> Column:
        objects = F.filter(
            F.element_at(levels, -1), lambda field: field.json_type == "object"
        )
        next_level = F.flatten(
            F.transform(
                objects,
                lambda field: get_child_fields(
                    F.concat(field.path, F.lit(".")), field.value
                ),
            )
        )
        return F.when(
            F.size(objects) > 0, F.concat(levels, F.array(next_level))
        ).otherwise(levels)

    open_brace_count = F.octet_length("raw") - F.octet_length(
        F.replace("raw", F.lit("{"))
    )
    iterations = F.array_repeat(
        F.lit(0), F.least(open_brace_count - 1, F.lit(_PARSER_LIMIT))
    )
    all_fields = F.flatten(
        F.aggregate(
            iterations,
            F.array(get_child_fields(F.lit(""), F.col("body"))),
            append_next_level,
        )
    )
    return F.transform(all_fields, lambda field: field.dropFields("value"))


def field_inventory(decoded: DataFrame) -> DataFrame:
    """Count accepted messages by field path and JSON type, at any nesting depth."""
    # Encode fields as strings: Spark deduplicates strings by hashing, but compares structs pairwise.
    field_keys = F.transform(
        F.coalesce("outline.fields", _fields()),
        lambda field: F.concat_ws(" ", field.json_type, field.path),
    )
    counts_df = (
        filter_accepted(decoded)
        .select(F.explode_outer(F.array_distinct(field_keys)).alias("field"))
        .groupBy("field")
        .count()
    )
    json_type, path = (F.split("field", " ", 2)[index] for index in (0, 1))
    fields_df = materialize(
        counts_df.select(path, json_type, "count").toDF("path", "json_type", "messages")
    )
    # Every accepted message has exactly one timestamp, so that path gives the total message count.
    total_messages = (
        fields_df.where(F.col("path") == "timestamp").agg(F.sum("messages")).scalar()
    )
    return fields_df.withColumn("share", F.col("messages") / total_messages)
