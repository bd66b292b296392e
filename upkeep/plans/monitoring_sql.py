"""DuckDB reference queries for the monitoring jobs."""

from upkeep.plans.life_histories import SENSORS_AND_RUL
from upkeep.plans.shared_sql import finite_or_null_sql, unpivot_sql
from upkeep.sources.schemas import SENSORS

ESTIMATE_ERRORS = f"""
SELECT DISTINCT *, abs({finite_or_null_sql("estimated_rul")} - rul) AS error, coalesce(error > 10, false)::INT AS flag
FROM rul_estimates"""

ERROR_METRICS = f"""
SELECT count(*) AS n, avg(error) AS mae, avg(error * error) AS mse,
       CASE WHEN n < 2 THEN NULL WHEN min(rul) = max(rul) THEN (mse = 0)::INT ELSE 1 - mse / var_pop(rul) END AS r2
FROM ({ESTIMATE_ERRORS}) WHERE error IS NOT NULL"""

DEVIATION_COUNTERS = f"""
SELECT equipment_id, dia, error, flag, (sum(flag) OVER (PARTITION BY equipment_id ORDER BY dia) % 3)::INT AS counter,
       (flag = 1 AND counter = 0)::INT AS alert
FROM ({ESTIMATE_ERRORS})"""

MONITOR_SERIES = f"""
WITH days AS (
    SELECT DISTINCT r.*, estimated_rul FROM rul_readings r LEFT JOIN rul_estimates USING (equipment_id, dia))
SELECT equipment_id, dia, column_name AS series, if(place < 6, 'sensors', 'life') AS panel, value
FROM ({unpivot_sql("days", [*SENSORS_AND_RUL, "estimated_rul"], "equipment_id, dia")})"""

EQUIPMENT_HISTORY = f"""
SELECT reading_id, row_number() OVER (ORDER BY time_step, reading_id) - 1 AS position, time_step,
       {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in SENSORS)}, failure, anomaly
FROM readings WHERE equipment_id = 1"""

EQUIPMENT_HEALTH = f"""
WITH events AS (
    SELECT equipment_id, count(*) AS n, sum(failure) AS failed, sum(anomaly) AS abnormal FROM readings GROUP BY ALL),
outlook AS (
    SELECT equipment_id, max(dia) AS last_dia, arg_max(estimated_rul, dia) AS last_estimate, avg(error) AS mae,
           sum(flag) AS flagged
    FROM ({ESTIMATE_ERRORS}) WHERE isfinite(estimated_rul) GROUP BY ALL)
SELECT equipment_id, coalesce(n, 0) AS n_readings, coalesce(failed, 0)::BIGINT AS failures,
       coalesce(abnormal, 0)::BIGINT AS anomalies, last_dia, last_estimate, mae,
       coalesce(flagged, 0)::BIGINT AS flags, flags // 3 AS alerts
FROM events FULL JOIN outlook USING (equipment_id)"""
