"""Brute-force reference implementations of the library's computations, for small inputs."""

import json
import math
import re

import numpy as np
import pandas as pd

from tests.support import read_table_rows
from upkeep.sources.schemas import DAILY_SENSORS, SENSORS, UPLOADED_READING


def finite_columns(pdf, columns):
    return pdf[list(columns)].astype(float).replace([np.inf, -np.inf], np.nan)


def load_readings(data_dir):
    return pd.DataFrame(read_table_rows(data_dir, "readings")).sort_values(
        "reading_id", ignore_index=True
    )


def load_days(data_dir):
    days = pd.DataFrame(read_table_rows(data_dir, "rul_readings")).drop_duplicates(
        ["equipment_id", "dia"]
    )
    return days.sort_values(["equipment_id", "dia"], ignore_index=True)


def standardize(values, fit_data=None):
    fit_data = values if fit_data is None else fit_data
    means = fit_data.mean().clip(fit_data.min(), fit_data.max())
    scales = (
        fit_data.fillna(means).std(ddof=0).where(fit_data.min() < fit_data.max(), 1)
    )
    return ((values - means) / scales).fillna(0).to_numpy()


def raw_features(readings):
    one_hot = {
        name: (readings.process_type == name).astype(float)
        for name in ("Oil Analysis", "Vibrations")
    }
    return finite_columns(readings, SENSORS).assign(**one_hot)


def distances_from(points, point):
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def neighbours(points, k):
    """Return indices and distances of each point's k nearest neighbours, excluding itself. Ties break by index."""
    indices, distances = [], []
    for index, point in enumerate(points):
        point_distances = distances_from(points, point)
        order = np.argsort(point_distances.round(11), kind="stable")
        indices.append(order[order != index][:k])
        distances.append(point_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def local_outlier_factors(points, k=20):
    indices, distances = neighbours(points, k)
    density = 1 / (
        1e-10 + np.maximum(distances, distances[:, -1][indices]).mean(axis=1)
    )
    return density[indices].mean(axis=1) / density


def dbscan(points, radius, min_points):
    """Return the core-point mask and cluster labels (index of the cluster's first core point, or -1 for noise)."""
    adjacency = np.array([distances_from(points, point) <= radius for point in points])
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = (np.arange(len(points)) == start) & (labels < 0)
        while frontier.any():
            labels[frontier] = start
            frontier = adjacency[frontier & is_core].any(axis=0) & (labels < 0)
    return is_core, labels


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def r_squared(predictions):
    labelled = predictions.dropna(subset=["rul"])
    return 1 - ((labelled.rul - labelled.predicted_rul) ** 2).mean() / labelled.rul.var(
        ddof=0
    )


def logistic_weights(features, labels, c=1.0):
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = penalty + c * (design_matrix.T * probs * (1 - probs)) @ design_matrix
        weights -= np.linalg.solve(
            hessian, penalty @ weights + c * design_matrix.T @ (probs - labels)
        )
    return weights


def principal_components(points):
    return np.linalg.svd(points, full_matrices=False)[2][:2]


def add_counters_and_alerts(rows):
    """Yield rows with a running `counter` of `flag` per machine. Every third flag sets `alert` and resets the count."""
    counters = {}
    for row in rows:
        count = counters.get(row["equipment_id"], 0) + row["flag"]
        counters[row["equipment_id"]] = 0 if count == 3 else count
        yield {
            **row,
            "counter": counters[row["equipment_id"]],
            "alert": int(count == 3),
        }


def parse_csv_fields(line):
    """Parse a CSV line into fields character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "bare":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "bare", fields[-1] + char
    return None if state == "quoted" else fields


def parse_csv_record(line):
    """Return the parsed record, or the rejection reason if the line is invalid."""
    fields = parse_csv_fields(line)
    if fields is None or len(fields) != 14:
        return "shape"
    for text, bits in zip(fields, (63, 31)):
        if (
            not re.fullmatch(r"[+-]?[0-9]+", text)
            or not -(2**bits) <= int(text) < 2**bits
        ):
            return "key"
    sensor_fields = [
        None if text in ("", "NaN", "inf", "-inf") else text for text in fields[3:12]
    ]
    for text in filter(None, sensor_fields):
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
        ) or math.isinf(float(text)):
            return "sensor"
    if not set(fields[12:]) <= {"0", "1"}:
        return "label"
    sensor_values = [text and float(text) for text in sensor_fields]
    return dict(
        zip(
            UPLOADED_READING,
            [
                *map(int, fields[:2]),
                fields[2] or None,
                *sensor_values,
                *map(int, fields[12:]),
            ],
        )
    )


def load_csv_records(data_dir):
    """Return the file name, raw line and `parse_csv_record` result for each non-empty, non-header line."""
    lines = [
        row
        for row in read_table_rows(data_dir, "reading_csv_lines")
        if row["line_no"] != 1 and row["line"]
    ]
    return [
        (row["file_name"], row["line"], parse_csv_record(row["line"])) for row in lines
    ]


def parse_message_body(payload):
    """Return the parsed JSON object, or the rejection reason if the payload is invalid."""
    if not payload:
        return "empty"
    try:
        body = json.loads(payload.decode(), parse_constant=int)
    except UnicodeDecodeError:
        return "encoding"
    except ValueError:
        return "syntax"
    if not isinstance(body, dict):
        return "not_object"
    return body if "timestamp" in body else "no_timestamp"


def load_messages(data_dir):
    """Return valid, deduplicated messages in arrival order, with the parsed `body` and typed daily reading fields."""

    def to_int(value, bits):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    def to_float(value):
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    messages = []
    for row in {
        row["message_id"]: row for row in read_table_rows(data_dir, "sensor_messages")
    }.values():
        if isinstance(body := parse_message_body(row["payload"]), dict):
            int_fields = {
                name: to_int(body.get(name), bits)
                for name, bits in dict(equipment_id=63, dia=31, rul=31).items()
            }
            messages.append(
                {
                    **row,
                    "body": body,
                    **int_fields,
                    **{name: to_float(body.get(name)) for name in DAILY_SENSORS},
                }
            )
    return sorted(messages, key=lambda row: (row["received_at"], row["message_id"]))
