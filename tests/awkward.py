"""Small tables covering the edge cases the schemas allow: skewed keys, duplicates, gaps, constants and malformed input.

All rows are synthetic, including the deliberately corrupted lines and payloads.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from tests.support import write_table
from upkeep.sources.schemas import DAILY_SENSORS, UPLOADED_READING

EDGE_CASE_NUMBERS = (None, nan, inf, -inf, 0.0, -0.0)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "vibrations",
    "Oil Analysis ",
    'a "b", c',
    "two\nlines",
    "a\\",
    "Ｖ",
    "🔧",
    "100%s",
    "#",
)
# Daylight saving time starts on this date in parts of America, skipping 02:00 to 03:00.
START_TIME = datetime(2024, 3, 10, 1, 30, 0, 250)

VALID_CSV_LINE = "7,3,Vibrations,0.5,20.25,-3,,,,,,,0,1"
CSV_LINES = (
    *(
        VALID_CSV_LINE,
        VALID_CSV_LINE,
        "",
        " ",
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE[:-2],
        VALID_CSV_LINE + "\n",
        ",".join(UPLOADED_READING),
    ),
    ",".join(f'"{field}"' for field in VALID_CSV_LINE.split(",")),
    *(
        VALID_CSV_LINE.replace("Vibrations", text)
        for text in (
            "",
            '""',
            '""""',
            ' "a"',
            '"a" ',
            'a"b',
            '"a',
            '"a,""b"""',
            " ñ🔧 ",
            '"' + 'x""' * 20_000 + '"',
        )
    ),
    *(
        VALID_CSV_LINE.replace("0.5", text)
        for text in (
            "NaN",
            "inf",
            "-inf",
            "nan",
            "+inf",
            "1e999",
            "1E-3",
            "+.5",
            "5.",
            ".",
            "1d",
            " 1",
            '"1,5"',
            "٣",
        )
    ),
    *(
        key + VALID_CSV_LINE[3:]
        for key in (
            "-7,+3",
            "9223372036854775807,3",
            "9223372036854775808,3",
            "7,2147483648",
        )
    ),
    *(key + VALID_CSV_LINE[3:] for key in ("7.0,3", "7, 3", ",3", "007,3")),
    *(VALID_CSV_LINE[:-1] + label for label in ("", "2", "1.0", "01", "yes")),
    "x,3,Vibrations,oops,,,,,,,,,9,9",
)

PAYLOADS = (
    *(
        None,
        b"",
        b" ",
        b"\xff{}",
        b'{"timestamp": "\xed\xa0\x80"}',
        b'\xef\xbb\xbf{"timestamp": 1}',
    ),
    *(
        b'{"timestamp": 1',
        b'{"timestamp": 1} x',
        b'{"timestamp": 1}]',
        b'{"timestamp": 1}, 2',
        b"{'timestamp': 1}",
    ),
    *(
        b'{"timestamp": NaN}',
        b'{"timestamp": 01}',
        b'{"timestamp": 1,}',
        b'{"timestamp": "a\tb"}',
    ),
    *(
        b"null",
        b"18",
        b'"{"',
        b'[{"timestamp": 1}]',
        b"{}",
        b'{"Timestamp": 1}',
        b'{"a": {"timestamp": 1}}',
    ),
    b' \n{"timestamp": null}\r\n',
    b'{"time\\u0073tamp": "a\\"\\u00e9\\n", "": {"": true}, "a.b": 1, "a": {"b": 2, "c": {"d": [{"e": 1}]}}}',
    b'{"timestamp": 1, "timestamp": {"at": [1, true]}, "rpm": 1, "rpm": "2", "a": {"gone": 1}, "a": null}',
    b'{"timestamp": false, "equipment_id": 1, "dia": 2.0, "rpm": 1e999, "flujo": 1e2, "presion": true}',
    b'{"timestamp": 17, "equipment_id": 9223372036854775808, "dia": 1, "rpm": 99999999999999999999}',
    b'{"timestamp": 1.5, "equipment_id": 1, "dia": 2147483648}',
    b'{"timestamp": "", "equipment_id": "1", "dia": 1}',
    b'{"timestamp": "", "equipment_id": -9223372036854775808, "dia": -0, "rul": 1e1, "rpm": null}',
)


def _random_number(rng, mean, stddev):
    return (
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else rng.gauss(mean, stddev)
    )


def _with_duplicates(rng, rows):
    """Add duplicates and shuffle the rows. Copies of the first row make up about a third of the result."""
    all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _generate_readings(rng):
    def make_reading(step):
        wear = rng.gauss(0, 1)
        return {
            "equipment_id": rng.choice([1, 1, 2, 3, -4, 2**40]),
            "time_step": rng.choice([step, step, 5, -7]),
            "process_type": rng.choice(
                [
                    "Vibrations",
                    "Oil Analysis",
                    "Hours Operated",
                    rng.choice(EDGE_CASE_TEXTS),
                ]
            ),
            "vibration": _random_number(rng, wear, 0.3),
            "temperature": rng.choice([0.1, 0.1, None]),
            "pressure": rng.choice([None, nan, inf]),
            "oil_quality": _random_number(rng, 40, 9),
            "contaminant_level": 3.5 if step == 9 else None,
            "acidity": 1e7 if step == 11 else _random_number(rng, 0, 1e-3),
            "hours_operated": _random_number(rng, 50 + 10 * wear, 20),
            "maintenance_history": rng.choice([0.0, -0.0, 1.0, 2.0, None]),
            "load": _random_number(rng, -90, 5),
            "failure": int(wear > 0.8),
            "anomaly": 0,
        }

    rows = _with_duplicates(rng, [make_reading(step) for step in range(500)])
    return [{**row, "reading_id": index**3 - 1000} for index, row in enumerate(rows)]


def _generate_machine_days(rng):
    days_by_equipment = {
        1: range(-20, 30_000, 150),
        2: range(1, 61),
        3: range(30, 31),
        -5: range(20, 90),
        2**40: range(1, 70),
    }
    for equipment_id, days in days_by_equipment.items():
        for index, day in enumerate(days):
            rul = len(days) - index
            yield {
                "equipment_id": equipment_id,
                "equipment_name": rng.choice(EDGE_CASE_TEXTS),
                "dia": day,
                **{name: _random_number(rng, rul, 15) for name in DAILY_SENSORS},
                "presion": rng.choice([0.7] * 9 + [None]),
                "rul": None if rng.random() < 0.05 else rul,
                "estimated_rul": rng.choice(
                    [rul + 10.0, rul - 10.004, _random_number(rng, rul, 15)]
                ),
                "anomaly": rng.randrange(2),
                "received_at": START_TIME
                + timedelta(minutes=rng.choice([index, index, 45, rng.randrange(300)])),
            }


def _generate_messages(rng, days):
    def encode_payload(day):
        fields = {
            name: day[name] for name in ("equipment_id", "dia", "rul", *DAILY_SENSORS)
        }
        valid_fields = {
            name: value
            for name, value in fields.items()
            if value is None or abs(value) < inf
        }
        return json.dumps(
            {"timestamp": day["received_at"].isoformat(), **valid_fields}
        ).encode()

    corrections = [{**day, "rpm": None, "flujo": 1.0} for day in rng.sample(days, 30)]
    messages = [
        (encode_payload(day), day["received_at"]) for day in days + corrections
    ] + [(payload, START_TIME) for payload in PAYLOADS]
    return [
        {
            "message_id": message_id,
            "topic": f"plant/{message_id % 3}",
            "received_at": received_at,
            "payload": payload,
        }
        for message_id, (payload, received_at) in enumerate(messages, start=-3)
    ]


def _generate_model_scores(rng):
    scorers = {
        (1, "a"): lambda: rng.random(),
        (1, "A"): lambda: rng.choice([0.0, -0.0, 0.25, 0.5]),
        (1, ""): lambda: 0.5,
        (2, "a"): lambda: 0.5 + rng.random() * 1e-9,
        (2, "x/../y=z%" + "é" * 300): lambda: _random_number(rng, 0, 1e6),
        (-1, "A"): lambda: rng.random(),
    }
    rows = [
        {"run_no": run_no, "model": model, "reading_id": reading_id, "score": scorer()}
        | {
            name: rng.choice([0, 0, 0, 1, 1, 2, None])
            for name in ("label", "prediction")
        }
        for (run_no, model), scorer in scorers.items()
        for reading_id in range(150)
    ]
    single_row_groups = [
        (3, "a", 0, 0, 0.1),
        (3, "ones", 1, 0, 0.9),
        (4, "A", 1, 1, nan),
    ]
    columns = ("run_no", "model", "label", "prediction", "score")
    return rows + [
        {"reading_id": 1, **dict(zip(columns, row, strict=True))}
        for row in single_row_groups
    ]


def _generate_detector_scores(rng, readings):
    scorers = {
        "wide": (400, lambda: _random_number(rng, -5, 100)),
        "Wide": (101, lambda: rng.random()),
        "": (300, lambda: 0.1),
        "🔧": (200, lambda: float(rng.randrange(3))),
        "Ｖ": (1, lambda: 2.0),
        "silent": (5, lambda: nan),
    }
    reading_ids = [row["reading_id"] for row in readings] + [10**12, 10**12 + 1]
    return [
        {"detector": name, "reading_id": reading_id, "score": scorer()}
        for name, (count, scorer) in scorers.items()
        for reading_id in rng.sample(reading_ids, count)
    ]


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    readings = _generate_readings(rng)
    days = list(_generate_machine_days(rng))
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name in ("a.csv", "../b c.csv")
        for line_no, line in enumerate(
            [VALID_CSV_LINE, *CSV_LINES, *CSV_LINES[3:6]], start=1
        )
    ]
    unmatched_estimates = [{**day, "equipment_id": 77} for day in days[:20]]
    tables = {
        "readings": readings,
        "reading_csv_lines": lines,
        "rul_readings": _with_duplicates(rng, days),
        "rul_estimates": _with_duplicates(rng, days[10:] + unmatched_estimates),
        "sensor_messages": _with_duplicates(rng, _generate_messages(rng, days)),
        "model_scores": _with_duplicates(rng, _generate_model_scores(rng)),
        "detector_scores": _with_duplicates(
            rng, _generate_detector_scores(rng, readings)
        ),
    }
    for name, rows in tables.items():
        for part in range(3):
            write_table(data_dir, name, rows[part::3])
