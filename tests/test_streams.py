"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward import VALID_CSV_LINE
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    select_columns,
    collect_rows,
    run_sql,
    read_table_rows,
    write_table,
)
from upkeep.plans.life_histories import read_machine_days, train_rul_model
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.schemas import DAILY_SENSORS, MACHINE_DAY, UPLOADED_READING
from upkeep.sources.tables import create_literal_df, read_table
from upkeep.streaming import messages, monitors, readings, results_sql
from upkeep.streaming.runner import TriggerConfig, fit_once, read_stream, run_stream
from upkeep.streaming.sources import as_sensor_messages, replay
from upkeep.streaming.tables import AppendTable, UpsertTable

ARRIVAL_ORDER_COLUMNS = {
    "sensor_messages": ("received_at", "message_id"),
    "rul_readings": ("received_at", "dia"),
    "rul_estimates": ("received_at", "dia"),
    "readings": ("reading_id",),
    "reading_csv_lines": ("file_name", "line_no"),
}


@pytest.fixture
def run_in_stages(spark, awkward_dir, tmp_path, output, monkeypatch):
    """Run a job on a table in three increments, stopping after each and failing just before committing the second."""

    def run_stream_with_failure(stream, folder, handle, pace):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("power cut")

        run_stream(stream, folder, handle_then_fail, pace)

    def run(job, stream_table, *static_tables):
        input_dir = tmp_path / "inbox"
        for name in static_tables:
            write_table(input_dir, name, read_table_rows(awkward_dir, name))
        rows = sorted(
            read_table_rows(awkward_dir, stream_table),
            key=lambda row: [row[name] for name in ARRIVAL_ORDER_COLUMNS[stream_table]],
        )
        chunk_size = len(rows) // 3
        redelivered = (
            rows[:40] if "received_at" in ARRIVAL_ORDER_COLUMNS[stream_table] else []
        )

        job(spark, write_table(input_dir, stream_table, rows[:chunk_size]), output.root)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(f"{job.__module__}.run_stream", run_stream_with_failure)
            job(
                spark,
                write_table(input_dir, stream_table, rows[chunk_size : 2 * chunk_size]),
                output.root,
            )
        return job(
            spark,
            write_table(input_dir, stream_table, rows[2 * chunk_size :] + redelivered),
            output.root,
        )

    return run


def load_keyed_messages(input_dir):
    return [
        row
        for row in brute_force.load_messages(input_dir)
        if None not in (row["equipment_id"], row["dia"])
    ]


def assert_unused_messages_quarantined(output, input_dir, valid_messages):
    payloads = {
        row["message_id"]: row["payload"]
        for row in read_table_rows(input_dir, "sensor_messages")
    }
    rejected_ids = set(payloads) - {row["message_id"] for row in valid_messages}
    quarantined_df = (
        messages.get_quarantine_table(output).read().select("message_id", "payload")
    )
    assert_same_rows(
        quarantined_df,
        [
            {"message_id": message_id, "payload": payloads[message_id]}
            for message_id in rejected_ids
        ],
    )


def with_flags(rows):
    for row in rows:
        yield {
            **row,
            "flag": int(
                row["rul"] is not None and abs(row["predicted_rul"] - row["rul"]) > 10
            ),
        }


def test_messages_are_wrapped_in_envelopes(run_in_stages, awkward_dir, output):
    envelopes = collect_rows(
        run_in_stages(messages.subscribe_messages_stream, "sensor_messages").sort(
            *messages.MESSAGE_ORDER
        )
    )
    input_messages = brute_force.load_messages(awkward_dir)
    assert select_columns(
        envelopes, "message_id", "topic", "received_at"
    ) == select_columns(input_messages, "message_id", "topic", "received_at")
    for envelope, message in zip(envelopes, input_messages, strict=True):
        timestamp = message["body"]["timestamp"]
        expected_timestamp = (
            timestamp
            if isinstance(timestamp, str | None)
            else json.dumps(timestamp, separators=(",", ":"))
        )
        assert (
            envelope["timestamp"] == expected_timestamp
            and envelope["raw"] == message["payload"].decode()
        )
        assert (
            brute_force.parse_message_body(envelope["data"].encode()) == message["body"]
        )
    assert_unused_messages_quarantined(output, awkward_dir, input_messages)


def test_upsert_keeps_latest_message_per_machine_day(
    run_in_stages, awkward_dir, output
):
    actual = run_in_stages(messages.upsert_message_readings_stream, "sensor_messages")
    latest_by_key = {
        (row["equipment_id"], row["dia"]): row
        for row in load_keyed_messages(awkward_dir)
    }
    assert_same_rows(
        actual, select_columns(latest_by_key.values(), *actual.columns), tolerance=0
    )
    assert_unused_messages_quarantined(
        output, awkward_dir, load_keyed_messages(awkward_dir)
    )


def test_messages_are_scaled_with_historical_statistics(
    run_in_stages, awkward_dir, output
):
    actual = run_in_stages(
        messages.scale_messages_stream, "sensor_messages", "rul_readings"
    )
    history = brute_force.finite_columns(
        brute_force.load_days(awkward_dir), DAILY_SENSORS
    )
    input_messages = brute_force.finite_columns(
        pd.DataFrame(brute_force.load_messages(awkward_dir)), ["message_id", *history]
    )
    expected = (
        input_messages.sort_values("message_id") - history.mean()
    ) / history.std(ddof=0).where(history.nunique() > 1, 1)
    np.testing.assert_allclose(
        to_sorted_pandas(actual, "message_id")[history.columns],
        expected[history.columns],
        atol=1e-9,
    )
    assert_unused_messages_quarantined(
        output, awkward_dir, brute_force.load_messages(awkward_dir)
    )


def test_message_outlier_flags_match_brute_force(run_in_stages, awkward_dir):
    actual = run_in_stages(
        messages.flag_message_outliers_stream, "sensor_messages", "rul_readings"
    )
    history = brute_force.finite_columns(
        brute_force.load_days(awkward_dir), DAILY_SENSORS
    )
    input_messages = pd.DataFrame(brute_force.load_messages(awkward_dir)).sort_values(
        "message_id"
    )
    components = brute_force.principal_components(brute_force.standardize(history)).T
    baseline_distances, message_distances = (
        np.linalg.norm(
            brute_force.standardize(brute_force.finite_columns(rows, history), history)
            @ components,
            axis=1,
        )
        for rows in (history, input_messages)
    )
    actual = to_sorted_pandas(actual, "message_id")
    np.testing.assert_allclose(actual.distance, message_distances, rtol=1e-9, atol=1e-9)
    assert (
        actual.flag.tolist()
        == (message_distances > np.percentile(baseline_distances, 98)).tolist()
    )


def test_maintenance_alerts_match_reference_sql(run_in_stages, awkward_dir):
    actual = run_in_stages(monitors.maintenance_alerts_stream, "rul_estimates")
    assert_same_rows(actual, run_sql(results_sql.MAINTENANCE_ALERTS, awkward_dir))


def test_alerts_are_unaffected_by_interleaved_files_small_batches_and_restart(
    spark, small_dir, tmp_path, output, monkeypatch
):
    rows = read_table_rows(small_dir, "rul_estimates")
    attempted_batches = []
    for file_rows in (rows[::2], rows[1::2]):
        input_dir = write_table(tmp_path, "rul_estimates", file_rows)
    expected = run_sql(results_sql.MAINTENANCE_ALERTS, small_dir)
    trigger = TriggerConfig(files_per_batch=1, rows_per_batch=3 * len(expected) // 2)
    original_count = monitors.FlagCounter.count

    def count_and_fail_once(counter, flagged_df, batch_id):
        attempted_batches.append(batch_id)
        result = original_count(counter, flagged_df, batch_id)
        if attempted_batches == [0, 1]:
            raise RuntimeError("power cut")
        return result

    monkeypatch.setattr(monitors.FlagCounter, "count", count_and_fail_once)
    with pytest.raises(StreamingQueryException, match="power cut"):
        monitors.maintenance_alerts_stream(spark, input_dir, output.root, pace=trigger)
    assert_same_rows(
        monitors.maintenance_alerts_stream(spark, input_dir, output.root), expected
    )
    assert (
        attempted_batches == [0, 1, 1, 2]
        and not Path(output.path("out_of_order")).exists()
    )


def test_late_data_is_counted_on_arrival_and_reported(spark, tmp_path, output):
    def ingest_days(*days):
        rows = [
            dict(
                equipment_id=1,
                dia=d,
                rul=0,
                estimated_rul=11.0,
                received_at=datetime(2024, 1, d),
            )
            for d in days
        ]
        return monitors.maintenance_alerts_stream(
            spark, write_table(tmp_path, "rul_estimates", rows), output.root
        )

    ingest_days(5, 6)
    assert ingest_days(7, 2, 5).collect() == [(1, 1, 2, datetime(2024, 1, 2))]
    assert AppendTable(
        output.child("out_of_order"), monitors.OUT_OF_ORDER_SCHEMA
    ).read().collect() == [(1, 1)]


def test_running_profiles_match_reference_sql(run_in_stages, awkward_dir):
    actual = run_in_stages(readings.running_sensor_profile_stream, "readings")
    assert_same_rows(actual, run_sql(results_sql.SENSOR_PROFILES, awkward_dir))


def test_message_monitor_matches_brute_force(run_in_stages, awkward_dir, output):
    actual = run_in_stages(
        monitors.monitor_messages_stream, "sensor_messages", "rul_readings"
    )
    rows = collect_rows(actual.sort(*messages.MESSAGE_ORDER))
    input_messages = load_keyed_messages(awkward_dir)
    assert select_columns(rows, *actual.columns[:5]) == select_columns(
        input_messages, *actual.columns[:5]
    )
    assert rows == select_columns(
        brute_force.add_counters_and_alerts(with_flags(rows)), *actual.columns
    )
    assert output.read_table("alerts").count() == sum(row["alert"] for row in rows) > 0
    assert_unused_messages_quarantined(output, awkward_dir, input_messages)


def test_monitor_generalizes_to_unseen_machines(spark, fleet_dir):
    assert (
        brute_force.r_squared(
            to_sorted_pandas(monitors.monitor_messages_stream(spark, fleet_dir))
        )
        >= 0.7
    )


def test_monitor_can_use_pretrained_model(spark, small_dir, tmp_path, output):
    batch_predictions = to_sorted_pandas(train_rul_model(spark, small_dir, output.root))
    input_dir = write_table(
        tmp_path, "rul_readings", read_table_rows(small_dir, "rul_readings")[:200]
    )
    joined = to_sorted_pandas(
        monitors.monitor_rul_stream(spark, input_dir, trained=output.root)
    ).merge(batch_predictions, on=list(MACHINE_DAY))
    assert (joined.split == "test").any() and joined.predicted_rul_x.equals(
        joined.predicted_rul_y
    )


def test_upload_scores_match_brute_force(run_in_stages, awkward_dir, output):
    actual = run_in_stages(
        readings.score_failures_stream, "reading_csv_lines", "readings"
    )
    train_readings = brute_force.load_readings(awkward_dir)
    parse_results = brute_force.load_csv_records(awkward_dir)
    valid_records = [record for *_, record in parse_results if isinstance(record, dict)]
    train_features = brute_force.raw_features(train_readings)
    weights = brute_force.logistic_weights(
        brute_force.standardize(train_features), train_readings.failure
    )
    margins = (
        brute_force.standardize(
            brute_force.raw_features(pd.DataFrame(valid_records)), train_features
        )
        @ weights[:-1]
    )
    expected = [
        {
            **keys,
            "probability": 1 / (1 + np.exp(-margin)),
            "prediction": int(margin > 0),
        }
        for keys, margin in zip(
            select_columns(valid_records, *actual.columns[:3]),
            margins + weights[-1],
            strict=True,
        )
    ]
    assert_same_rows(actual, expected, tolerance=1e-4)
    assert to_sorted_pandas(output.read_table("rejected_lines")).copies.sum() == len(
        parse_results
    ) - len(valid_records)


def test_upsert_is_idempotent_across_compactions_and_batch_retries(spark, output):
    table = UpsertTable(output, "key int, value int", ["key"], merge_every=2)
    expected = {}
    for batch_id in range(7):
        updates = {key: batch_id for key in range(batch_id, 9, batch_id + 1)}
        for _ in range(2):
            assert dict(table.before(batch_id).collect()) == expected
            table.upsert(
                create_literal_df(spark, updates.items(), table.schema), batch_id
            )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    level_dirs = sorted(
        path.name.removeprefix("level-") for path in Path(output.root).iterdir()
    )
    assert level_dirs == ["0-0", "0-1", "1-0", "1-1", "2-0"]


def test_upsert_ignores_stale_updates(spark, output):
    table = UpsertTable(
        output, "key int, sent int", ["key"], newest_by=["sent"], merge_every=2
    )
    for batch_id, sent_at in enumerate([5, 9, 7]):
        table.upsert(
            create_literal_df(spark, [(1, sent_at), (1, 0)], table.schema), batch_id
        )
    assert table.read().collect() == [(1, 9)]


def test_model_is_refitted_only_after_incomplete_fit(output):
    calls = Counter()

    def fit(model_folder: OutputFolder):
        calls["fit"] += 1
        if calls["fit"] == 1:
            raise RuntimeError("power cut")

    with pytest.raises(RuntimeError):
        fit_once(output, fit)
    assert (
        fit_once(output, fit).root == fit_once(output, fit).root and calls["fit"] == 2
    )


def test_stream_restarts_until_retries_are_exhausted(spark, awkward_dir, output):
    attempted_batches = []

    def process_batch(batch_df, batch_id):
        attempted_batches.append(batch_id)
        if len(attempted_batches) == 1 or batch_id == 2:
            raise RuntimeError("connection lost")

    trigger = TriggerConfig(
        interval="0 seconds", files_per_batch=1, restarts=2, first_wait_seconds=0.01
    )
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_stream(
            read_stream(spark, awkward_dir, "readings", trigger),
            output,
            process_batch,
            trigger,
        )
    assert attempted_batches == [0, 0, 1, 2, 2, 2]


def test_replayed_history_produces_same_alerts(spark, small_dir, tmp_path, output):
    estimates_df = read_table(spark, small_dir, "rul_estimates")
    alert_counts = []
    for _ in replay(
        estimates_df,
        monitors.DAY_ORDER,
        str(tmp_path / "rul_estimates.parquet"),
        deliveries=3,
    ):
        alerts = collect_rows(
            monitors.maintenance_alerts_stream(spark, str(tmp_path), output.root)
        )
        alert_counts.append(len(alerts))
    assert alert_counts == sorted(alert_counts) and alert_counts[0] < alert_counts[-1]
    assert_same_rows(alerts, run_sql(results_sql.MAINTENANCE_ALERTS, small_dir))


def test_replay_monitor_processes_days_in_order_per_machine(spark, awkward_dir, output):
    series = to_sorted_pandas(
        monitors.replay_monitor_stream(spark, awkward_dir, output.root, deliveries=2)
    )
    pivoted = series.pivot(
        index=["equipment_id", "dia"], columns="series", values="value"
    ).reset_index()
    value_columns = [*DAILY_SENSORS, "rul"]
    np.testing.assert_array_equal(
        pivoted[value_columns],
        brute_force.finite_columns(brute_force.load_days(awkward_dir), value_columns),
    )
    expected = pd.DataFrame(
        brute_force.add_counters_and_alerts(with_flags(pivoted.to_dict("records")))
    )
    assert pivoted.flag.tolist() == expected.flag.tolist()
    assert pivoted.alert.tolist() == expected.alert.tolist() and pivoted.alert.any()
    assert len(list(Path(output.path("scored_days")).iterdir())) == 2


def test_csv_files_are_scored_as_they_are_uploaded(spark, small_dir, tmp_path, output):
    (uploads_dir := tmp_path / "uploads").mkdir()
    for file_number in (1, 2):
        (uploads_dir / f"{file_number}.csv").write_text(
            "\n".join([",".join(UPLOADED_READING), VALID_CSV_LINE, "too,short"])
        )
        assert (
            readings.score_failures_stream(
                spark, small_dir, output.root, uploads=str(uploads_dir)
            ).count()
            == file_number
        )
    assert sorted(to_sorted_pandas(output.read_table("rejected_lines")).file_name) == [
        "1.csv",
        "2.csv",
    ]


def test_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sensor_messages"):
        messages.subscribe_messages_stream(spark, str(tmp_path))


def test_broker_records_are_converted_to_sensor_messages(spark):
    records_df = spark.sql(
        "SELECT 'plant' AS topic, 1 AS partition, 5L AS offset, timestamp'2024-05-01 12:00:00+02:00' AS timestamp, "
        "binary('{}') AS value"
    )
    assert as_sensor_messages(records_df).collect() == [
        (2**48 + 5, "plant", datetime(2024, 5, 1, 10), b"{}")
    ]
