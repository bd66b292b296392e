"""Test valid messages that exceed the JVM JSON parser's limits. All payloads are synthetic."""

import json
import random
from datetime import datetime

import pytest

from tests import brute_force
from tests.support import write_table
from upkeep.plans import ingestion
from upkeep.sources.json_outline import parse_outline
from upkeep.streaming import messages

LONG_NAME = "n" * 60_000
PAYLOADS = [
    '{"timestamp": "deep", "equipment_id": 4, "dia": 2, "rpm": 7.5, "a": '
    + "[" * 20_000
    + "]" * 20_000
    + "}",
    '{"timestamp": '
    + "9" * 1200
    + ', "equipment_id": 5, "dia": 1, "rpm": 0.5'
    + "0" * 1200
    + "}",
    '{"timestamp": null, "' + LONG_NAME + '": {"b": true}}',
    '{"timestamp": 1e400}',
    '{"timestamp": 1, "timestamp": [' + "123456789" * 5 + "]}",
    '{"timestamp": "nested", ' + '"o": {' * 300 + "}" * 301,
    '{"timestamp": 1, "a": ' + "[" * 1200 + "]" * 1199 + "}",
    "[" * 1200 + "]" * 1200,
    '{"a": ' + "1" * 1200 + "}",
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    rows = [
        dict(
            message_id=message_id,
            topic="t",
            received_at=datetime(2024, 1, 1),
            payload=text.encode(),
        )
        for message_id, text in enumerate(PAYLOADS)
    ]
    return write_table(tmp_path_factory.mktemp("extreme"), "sensor_messages", rows)


def test_rejects_only_invalid_messages_and_preserves_session_config(spark, inbox):
    rejects_df = ingestion.message_rejects(spark, inbox).select("message_id", "reason")
    assert dict(rejects_df.collect()) == {
        6: "syntax",
        7: "not_object",
        8: "no_timestamp",
    }
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_preserves_raw_timestamp_text(spark, inbox):
    rows = messages.subscribe_messages_stream(spark, inbox).sort("message_id").collect()
    assert [row.timestamp for row in rows] == [
        "deep",
        "9" * 1200,
        None,
        "1e400",
        f"[{'123456789' * 5}]",
        "nested",
    ]


def test_upserts_readings_from_messages_exceeding_parser_limits(spark, inbox):
    readings_df = messages.upsert_message_readings_stream(spark, inbox).select(
        "equipment_id", "dia", "rpm"
    )
    assert sorted(readings_df.collect()) == [(4, 2, 7.5), (5, 1, 0.5)]


def test_field_inventory_includes_deeply_nested_fields(spark, inbox):
    counts = {
        row[:2]: row.messages
        for row in ingestion.message_field_inventory(spark, inbox).collect()
    }
    assert (
        counts[f"{LONG_NAME}.b", "boolean"]
        == counts[".".join("o" * 300), "object"]
        == counts["a", "array"]
        == 1
    )
    assert (
        counts["rpm", "number"] == counts["timestamp", "number"] == 2
        and len(counts) == 310
    )


def test_fallback_parser_accepts_valid_and_rejects_invalid_json():
    rng, valid_count = random.Random(3), 0
    fragments = [*'{}[]:, \n"\\-.e01x', '"timestamp"', "true", "null", "", ""]
    for _ in range(30_000):
        text = rng.choice(
            [
                '{"timestamp": [1, {}], "a": {"b": [], "c": "d"}}',
                '[-1.5e3, "\\u00e9"]',
                "{}",
                "0",
            ]
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]
        expected = brute_force.parse_message_body(text.encode())
        actual = parse_outline(text)
        assert (actual is None) == (expected in ("empty", "syntax")), text
        if isinstance(expected, dict) and not isinstance(
            expected["timestamp"], str | None
        ):
            valid_count += 1
            assert json.loads(actual["timestamp"]) == expected["timestamp"]
    assert valid_count > 1000
