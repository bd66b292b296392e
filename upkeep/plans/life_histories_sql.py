"""DuckDB reference queries for the life history jobs."""

from upkeep.plans.life_histories import SENSORS_AND_RUL
from upkeep.plans.shared_sql import (
    correlations_sql,
    describe_sql,
    finite_or_null_sql,
    unpivot_sql,
)
from upkeep.sources.schemas import DAILY_SENSORS

_DISTINCT_DAYS = "(SELECT DISTINCT * FROM rul_readings)"
_MACHINE_DAY_KEY = "equipment_id, dia"

DAILY_STATISTICS = describe_sql(
    unpivot_sql(_DISTINCT_DAYS, ["equipment_id", "dia", *SENSORS_AND_RUL, "anomaly"])
)

FIRST_DAYS = f"""
SELECT row_number() OVER (ORDER BY {_MACHINE_DAY_KEY}) - 1 AS position, equipment_id, equipment_name, dia,
       {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in DAILY_SENSORS)}, rul, anomaly
FROM {_DISTINCT_DAYS} QUALIFY position < 5"""

FIRST_NAMES = """
SELECT DISTINCT ON (equipment_id) equipment_id, dia AS first_dia, equipment_name
FROM rul_readings ORDER BY equipment_id, dia"""

FLEET_SNAPSHOT = f"""
SELECT equipment_id, log10(rpm) AS log_x, temperatura AS y, flujo AS bubble_size, anomaly AS colour,
       equipment_name AS label
FROM {_DISTINCT_DAYS}
WHERE dia = 30 AND isfinite(rpm) AND isfinite(temperatura) AND isfinite(flujo) AND rpm > 0 AND flujo >= 0"""

DAILY_CORRELATIONS = correlations_sql(
    unpivot_sql(_DISTINCT_DAYS, SENSORS_AND_RUL, _MACHINE_DAY_KEY), _MACHINE_DAY_KEY
)

DAILY_RANK_CORRELATIONS = f"""
WITH complete AS (FROM {_DISTINCT_DAYS} WHERE {" AND ".join(f"isfinite({name})" for name in SENSORS_AND_RUL)}),
ranks AS (
    SELECT {_MACHINE_DAY_KEY}, column_name,
           rank() OVER (PARTITION BY column_name ORDER BY raw)
               + (count(*) OVER (PARTITION BY column_name, raw) - 1) / 2 AS value
    FROM ({unpivot_sql("complete", SENSORS_AND_RUL, _MACHINE_DAY_KEY)}))
SELECT column_a, column_b, n, r AS rho FROM ({correlations_sql("FROM ranks", _MACHINE_DAY_KEY)})"""
