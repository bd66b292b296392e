"""Strict, line-by-line validation of uploaded CSV readings.

Spark's CSV parser repairs stray quotes, trims numbers and accepts literals such as `1d`. These must be rejected
with a reason instead, so each line is also matched against the grammar of its fields.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from upkeep.functions.numeric import finite
from upkeep.sources.schemas import LABELS, SENSORS, UPLOADED_READING, to_ddl
from upkeep.sources.workspace import persist_as_parquet

KEYS = ("equipment_id", "time_step")
# Tokens that data loggers write for a missing sensor value.
MISSING_VALUE_TOKENS = ("", "NaN", "inf", "-inf")

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Fields that cannot be parsed as their type become null, as do the infinity tokens, which differ from Spark's.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "mode": "PERMISSIVE",
}


def filter_record_lines(numbered_lines: DataFrame) -> DataFrame:
    """Drop header and empty lines."""
    return numbered_lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))


def read_upload_folder(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each non-empty `line` and its `file_name` from a folder of CSV files, as a batch or a stream.

    Files are read in splits, so line numbers are unavailable. Headers are read like any other line and tagged
    with their file path in `header_of`, which `rejected_lines` uses to exclude one header per file.
    """
    is_header = F.col("value") == ",".join(UPLOADED_READING)
    header_path = F.when(is_header, F.col("_metadata.file_path")).alias("header_of")
    return (
        reader.text(path)
        .filter("value != ''")
        .select("_metadata.file_name", F.col("value").alias("line"), header_path)
    )


def _violates_grammar(pattern: str = "", columns: Sequence[str] = ()) -> Column:
    """Check whether a line is malformed or any field in `columns`, quoted or not, fails to match `pattern`."""
    field_patterns = [
        f'(?:{pattern}|"(?:{pattern})")' if name in columns else _ANY_FIELD
        for name in UPLOADED_READING
    ]
    return ~F.col("line").rlike(rf"\A{','.join(field_patterns)}\z")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add `reason`: the first failed check, or null if the line is valid."""
    record = F.from_csv(
        F.when(~F.col("misshapen"), F.col("line")),
        to_ddl(UPLOADED_READING),
        _CSV_OPTIONS,
    )
    has_overflow = _any(F.abs(name) == math.inf for name in SENSORS)
    reason = (
        F.when(F.col("misshapen"), "shape")
        .when(_violates_grammar(_INTEGER, KEYS) | _any(map(F.isnull, KEYS)), "key")
        .when(
            _violates_grammar("|".join([_DECIMAL, *MISSING_VALUE_TOKENS]), SENSORS)
            | has_overflow,
            "sensor",
        )
        .when(_violates_grammar("[01]", LABELS) | _any(map(F.isnull, LABELS)), "label")
    )
    # The generators block predicate pushdown, which would parse and match each line again.
    parsed_df = lines.withColumn("misshapen", _violates_grammar()).select(
        "*", F.inline(F.array(record))
    )
    validated_df = parsed_df.withColumn("reason", F.explode(F.array(reason))).drop(
        "misshapen"
    )
    return validated_df.withColumns({name: finite(name) for name in SENSORS})


def select_valid_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    return parsed_df.filter(F.isnull("reason")).select(
        *extra_columns, *UPLOADED_READING
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file and distinct rejected line, with its reason and occurrence count."""
    line_count = F.count("*") - (
        F.count_distinct("header_of") if "header_of" in parsed_df.columns else 0
    )
    rejected_groups = parsed_df.filter(F.isnotnull("reason")).groupBy(
        "file_name", "line", "reason"
    )
    return rejected_groups.agg(line_count.alias("copies")).filter(F.col("copies") > 0)


def parse_and_persist(lines: DataFrame) -> DataFrame:
    """Persist the output of `parse_records` as an intermediate table, keeping raw text only for rejected lines."""
    return persist_as_parquet(
        parse_records(lines).withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        ),
        "lines",
    )
