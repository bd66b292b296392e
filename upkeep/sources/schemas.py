"""Input table schemas and the column groups used by jobs."""

SENSORS = (
    "vibration",
    "temperature",
    "pressure",
    "oil_quality",
    "contaminant_level",
    "acidity",
    "hours_operated",
    "maintenance_history",
    "load",
)
LABELS = ("failure", "anomaly")
READING_KEYS = ("reading_id", "equipment_id", "time_step")
READING_NUMBERS = ("equipment_id", "time_step", *SENSORS, *LABELS)

# Sensor columns in the daily lifetime histories: temperature, vibration, pressure, flow, oil level and speed.
DAILY_SENSORS = ("temperatura", "vibracion", "presion", "flujo", "nivel_aceite", "rpm")
MACHINE_DAY = ("equipment_id", "dia")

# Schema of an uploaded reading, before a reading_id is assigned.
UPLOADED_READING = {
    "equipment_id": "bigint",
    "time_step": "int",
    "process_type": "string",
    **dict.fromkeys(SENSORS, "double"),
    **dict.fromkeys(LABELS, "int"),
}

TABLES = {
    "readings": {"reading_id": "bigint", **UPLOADED_READING},
    "reading_csv_lines": {"file_name": "string", "line_no": "int", "line": "string"},
    "rul_readings": {
        "equipment_id": "bigint",
        "equipment_name": "string",
        "dia": "int",
        **dict.fromkeys(DAILY_SENSORS, "double"),
        "rul": "int",
        "anomaly": "int",
        "received_at": "timestamp_ntz",
    },
    "rul_estimates": {
        "equipment_id": "bigint",
        "dia": "int",
        "rul": "int",
        "estimated_rul": "double",
        "received_at": "timestamp_ntz",
    },
    "sensor_messages": {
        "message_id": "bigint",
        "topic": "string",
        "received_at": "timestamp_ntz",
        "payload": "binary",
    },
    "model_scores": {
        "reading_id": "bigint",
        "run_no": "int",
        "model": "string",
        "label": "int",
        "prediction": "int",
        "score": "double",
    },
    "detector_scores": {
        "reading_id": "bigint",
        "detector": "string",
        "score": "double",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
