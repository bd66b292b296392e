import random
from collections import Counter

import pytest

from tests import brute_force
from tests.awkward import VALID_CSV_LINE
from tests.support import assert_same_rows, collect_rows, read_table_rows
from upkeep.plans import ingestion
from upkeep.sources.csv_lines import parse_records
from upkeep.sources.schemas import UPLOADED_READING
from upkeep.sources.tables import create_literal_df, read_table


def test_csv_lines_are_split_into_records_and_rejects(spark, data_dir, output):
    parsed_lines = brute_force.load_csv_records(data_dir)
    records = [result for *_, result in parsed_lines if isinstance(result, dict)]
    rejects = Counter(entry for entry in parsed_lines if isinstance(entry[-1], str))
    rejects = [
        dict(file_name=name, line=line, reason=reason, copies=n)
        for (name, line, reason), n in rejects.items()
    ]

    for _ in range(2):
        assert_same_rows(
            ingestion.ingest_reading_csv(spark, data_dir, output.root),
            records,
            tolerance=0,
        )
        assert_same_rows(output.read_table("rejected_lines"), rejects)
    assert_same_rows(ingestion.reading_csv_rejects(spark, data_dir), rejects)


def test_fuzzed_csv_lines_match_reference_parser(spark):
    rng = random.Random(5)
    # Synthetic fragments that exercise edge cases in CSV and number parsers.
    fragments = [
        '"',
        '"',
        '""',
        ",",
        " ",
        "\t",
        "\r",
        "\0",
        "\\",
        "#",
        "'",
        "e",
        "E9",
        "-",
        "+",
        ".",
        "0",
        "inf",
        "é",
        "",
    ]

    def fuzz_field(field):
        pos = rng.randint(0, len(field))
        text = (
            field[:pos]
            + "".join(rng.choices(fragments, k=rng.randrange(4)))
            + field[pos:] * rng.randrange(2)
        )
        return rng.choice([text, f'"{text}"', '"' + text.replace('"', '""') + '"'])

    def generate_line():
        fields = VALID_CSV_LINE.split(",")
        return ",".join(
            (
                fuzz_field(text)
                if rng.random() < (0.7 if text.isalpha() else 0.05)
                else text
            )
            for text in fields
        )

    lines_df = create_literal_df(
        spark, [(generate_line(),) for _ in range(20_000)], "line string"
    )
    for row in collect_rows(parse_records(lines_df)):
        text, reason = row.pop("line"), row.pop("reason")
        assert (reason or row) == brute_force.parse_csv_record(text), repr(text)


def test_ingests_directory_of_csv_files(spark, tmp_path, output):
    (uploads_dir := tmp_path / "uploads").mkdir()
    header = ",".join(UPLOADED_READING)
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (uploads_dir / name).write_bytes(
            line_ending.join([header, '"open', VALID_CSV_LINE, "", ""]).encode()
        )
    (uploads_dir / "joined.csv").write_text(f"{header}\n{header}\n{header}")
    ingested_df = ingestion.ingest_reading_csv(
        spark, str(tmp_path), output.root, uploads=str(uploads_dir)
    )
    assert_same_rows(ingested_df, [brute_force.parse_csv_record(VALID_CSV_LINE)] * 2)
    assert sorted(output.read_table("rejected_lines").collect()) == [
        ("joined.csv", header, "key", 2),
        ("unix.csv", '"open', "shape", 1),
        ("windows.csv", '"open', "shape", 1),
    ]


def test_rejected_messages_report_first_validation_failure(spark, data_dir, output):
    deliveries = Counter(
        tuple(row.values()) for row in read_table_rows(data_dir, "sensor_messages")
    )
    expected = [
        dict(
            message_id=message_id,
            topic=topic,
            reason=reason,
            payload_bytes=len(payload or b""),
            deliveries=count,
        )
        for (message_id, topic, _, payload), count in deliveries.items()
        if isinstance(reason := brute_force.parse_message_body(payload), str)
    ]
    assert_same_rows(ingestion.message_rejects(spark, data_dir, output.root), expected)
    assert all(
        tuple(row.values())[:4] in deliveries
        for row in collect_rows(output.read_table("rejected_messages"))
    )


def test_field_inventory_counts_each_message_once(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }

    def iter_fields(obj, path=()):
        for name, value in obj.items():
            yield ".".join([*path, name]), json_types.get(type(value), "null")
            if isinstance(value, dict):
                yield from iter_fields(value, [*path, name])

    messages = brute_force.load_messages(data_dir)
    counts = Counter(
        field for message in messages for field in set(iter_fields(message["body"]))
    )
    expected = [
        dict(path=path, json_type=json_type, messages=n, share=n / len(messages))
        for (path, json_type), n in counts.items()
    ]
    assert_same_rows(ingestion.message_field_inventory(spark, data_dir), expected)


def test_csv_export_round_trips_strings_and_doubles(spark, output):
    texts = [
        "a\r\nb",
        "a\rb",
        "\r",
        '"',
        '""',
        "\\",
        '\\"',
        "\t x \t",
        "#a",
        "null",
        "﻿a",
        "x" * 100_000,
    ]
    numbers = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e-7]
    df = spark.createDataFrame(
        [(text, number) for text in texts for number in numbers],
        "text string, x double",
    )
    assert_same_rows(output.write_csv("export", df), df, tolerance=0)
