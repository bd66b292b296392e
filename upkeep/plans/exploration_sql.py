"""DuckDB reference queries for the exploration jobs."""

from upkeep.plans.exploration import PAIRED_COLUMNS, PREPARED_COLUMNS
from upkeep.plans.shared_sql import (
    PREPARED_READINGS,
    correlations_sql,
    describe_sql,
    unpivot_sql,
)
from upkeep.sources.schemas import SENSORS

_PREPARED_VALUES_CTE = f"""
prepared AS ({PREPARED_READINGS}),
cells AS ({unpivot_sql("prepared", PREPARED_COLUMNS, "reading_id, failure")})"""

_SENSOR_VALUES_CTE = (
    f"cells AS ({unpivot_sql('readings', SENSORS, 'reading_id, equipment_id')})"
)

_IQR_BOUNDS_CTE = f"""
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells JOIN ({describe_sql("FROM cells")}) USING (column_name))"""

_BINNED_CTE = """
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM cells WHERE value IS NOT NULL GROUP BY column_name),
binned AS (
    SELECT *, least(floor(30 * (value - lo) / (hi - lo)), 29)::INT AS bin FROM cells JOIN ranges USING (column_name))"""

PREPARED_COLUMN_SUMMARY = f"""
WITH {_PREPARED_VALUES_CTE}, {_IQR_BOUNDS_CTE}
SELECT column_name, n, mean, std, minimum, q1, median, q3, maximum,
       count(*) FILTER (value < low - 1e-12 OR value > high + 1e-12) AS outliers,
       CASE WHEN minimum < maximum AND min(failure) < max(failure) THEN corr(value, failure) END AS r_failure
FROM fenced GROUP BY column_name, n, mean, std, minimum, q1, median, q3, maximum"""

FAILURE_CLASS_COUNTS = """
SELECT failure, count(*) AS n, count(*) / (SELECT count(*) FROM readings) AS share FROM readings GROUP BY failure"""

PREPARED_CORRELATIONS = f"""
WITH {_PREPARED_VALUES_CTE} SELECT column_a, column_b, r FROM ({correlations_sql("FROM cells", "reading_id")})"""

PREPARED_HISTOGRAMS = f"""
WITH {_PREPARED_VALUES_CTE}, {_BINNED_CTE},
bins AS (SELECT *, unnest(range(30))::INT AS bin FROM ranges),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT column_name, bin, lo + (hi - lo) * bin / 30 AS lower_edge, lo + (hi - lo) * (bin + 1) / 30 AS upper_edge,
       coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (column_name, bin)"""

BOX_STATISTICS = f"""
WITH {_SENSOR_VALUES_CTE}, {_IQR_BOUNDS_CTE}
SELECT column_name AS sensor, n, q1, median, q3,
       least(min(value) FILTER (value >= low), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
       count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM fenced GROUP BY column_name, n, q1, median, q3"""

BOX_OUTLIERS = f"""
WITH {_SENSOR_VALUES_CTE}, {_IQR_BOUNDS_CTE}
SELECT reading_id, column_name AS sensor, equipment_id, value,
       if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
FROM fenced WHERE value < low OR value > high"""

PAIR_GRID_COUNTS = f"""
WITH prepared AS ({PREPARED_READINGS}),
cells AS ({unpivot_sql("prepared", PAIRED_COLUMNS, "reading_id, failure")}), {_BINNED_CTE}
SELECT a.column_name AS column_a, b.column_name AS column_b, a.failure::INT AS failure,
       a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM binned a JOIN binned b USING (reading_id) WHERE a.place < b.place GROUP BY ALL"""
