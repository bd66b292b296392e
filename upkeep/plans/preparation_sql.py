"""DuckDB reference queries for the preparation jobs."""

from upkeep.models.features import FEATURES
from upkeep.plans.shared_sql import PREPARED_READINGS, finite_or_null_sql, unpivot_sql
from upkeep.sources.schemas import SENSORS

IMPUTED_READINGS = f"""
SELECT reading_id, r.equipment_id, r.time_step, nullif(r.process_type, '') AS process_type,
       {", ".join(f"p.{name}" for name in SENSORS)}, r.failure, r.anomaly
FROM readings r JOIN ({PREPARED_READINGS}) p USING (reading_id)"""

PROCESS_TYPE_INDICATORS = """
WITH categories AS (
    SELECT process_type, row_number() OVER (ORDER BY process_type NULLS LAST) - 1 AS place, count(*) OVER () AS size
    FROM (SELECT DISTINCT process_type FROM readings))
SELECT reading_id, [(i = place)::DOUBLE FOR i IN range(1, size)] AS indicators,
       CASE WHEN place > 0 THEN 'process_type_' || coalesce(c.process_type, 'nan') END AS hot_column
FROM readings r JOIN categories c ON r.process_type IS NOT DISTINCT FROM c.process_type"""

FEATURE_SCALING = f"""
WITH prepared AS ({PREPARED_READINGS})
SELECT column_name AS feature, place AS position, avg(value) AS mean,
       CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale
FROM ({unpivot_sql("prepared", FEATURES)}) GROUP BY ALL"""

_Z_SCORE_TEMPLATE = (
    "CASE WHEN min({0}) OVER () < max({0}) OVER () THEN ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () "
    "ELSE 0 END AS {0}"
)
STANDARDIZED_READINGS = f"""
SELECT reading_id, {", ".join(map(_Z_SCORE_TEMPLATE.format, FEATURES))} FROM ({PREPARED_READINGS})"""

RULE_FAILURE_LABELS = f"""
WITH measured AS (
    SELECT reading_id, process_type, {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in SENSORS)} FROM readings)
SELECT reading_id,
       CASE process_type
           WHEN 'Vibrations' THEN 0.3 * vibration + 0.2 * temperature - 0.1 * pressure
           WHEN 'Oil Analysis' THEN 0.2 * oil_quality - 0.1 * contaminant_level + 0.05 * acidity
           WHEN 'Hours Operated' THEN 0.05 * hours_operated + 0.1 * maintenance_history - 0.02 * load
       END AS score,
       (score > CASE process_type WHEN 'Vibrations' THEN 1 WHEN 'Oil Analysis' THEN 5 ELSE 3 END)::INT AS rule_failure
FROM measured"""

REMAINING_LIFE_LABELS = """
SELECT reading_id, equipment_id, time_step, max(time_step) OVER (PARTITION BY equipment_id) AS horizon,
       horizon::BIGINT - time_step AS rul
FROM readings"""
