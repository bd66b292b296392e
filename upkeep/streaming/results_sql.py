"""DuckDB SQL for the expected results of streaming jobs once all input has been processed."""

from upkeep.plans.monitoring_sql import ESTIMATE_ERRORS
from upkeep.plans.shared_sql import unpivot_sql
from upkeep.sources.schemas import SENSORS

MAINTENANCE_ALERTS = f"""
WITH flagged AS (
    SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY received_at, dia) AS flag_no
    FROM ({ESTIMATE_ERRORS}) WHERE flag = 1)
SELECT equipment_id, (flag_no // 3)::INT AS alert_no, dia, received_at FROM flagged WHERE flag_no % 3 = 0"""

SENSOR_PROFILES = f"""
SELECT equipment_id, column_name AS sensor, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS minimum, max(value) AS maximum
FROM ({unpivot_sql("readings", SENSORS, "equipment_id")}) WHERE value IS NOT NULL GROUP BY ALL"""
