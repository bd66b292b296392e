"""DuckDB reference queries for the exact profiling jobs."""

from upkeep.plans.shared_sql import correlations_sql, describe_sql, unpivot_sql
from upkeep.sources.schemas import READING_NUMBERS, SENSORS, TABLES

_NUMERIC_VALUES = unpivot_sql("readings", READING_NUMBERS, "reading_id")


def _is_missing_sql(name: str) -> str:
    return (
        f"({name} IS NULL OR isnan({name}))" if name in SENSORS else f"({name} IS NULL)"
    )


COLUMN_INFO = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           if(data_type = 'string', 'categorical', 'numeric') AS kind, count(*) AS total_rows,
           count(*) FILTER (NOT {_is_missing_sql(name)}) AS present
    FROM readings"""
    for position, (name, data_type) in enumerate(TABLES["readings"].items())
)

DESCRIPTIVE_STATISTICS = describe_sql(_NUMERIC_VALUES)

NUMERIC_PROFILE = f"""
WITH centred AS (
    SELECT *, value - quantile_cont(value, 0.5) OVER (PARTITION BY column_name) AS from_median FROM ({_NUMERIC_VALUES}))
SELECT column_name, count(value) AS n, count(*) FILTER (raw IS NULL OR isnan(raw)) AS n_missing,
       count(*) FILTER (isinf(raw)) AS n_infinite, count(DISTINCT value) AS n_distinct,
       count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value < 0) AS n_negative,
       sum(value) AS total, avg(value) AS mean, var_samp(value) AS variance, stddev_samp(value) AS std,
       std / nullif(mean, 0) AS cv, min(value) AS minimum, quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.95) AS p95, max(value) AS maximum,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, quantile_cont(abs(from_median), 0.5) AS mad,
       CASE WHEN n >= 3 THEN if(minimum < maximum, skewness(from_median), 0) END AS skewness,
       CASE WHEN n >= 4 THEN if(minimum < maximum, kurtosis(from_median), 0) END AS kurtosis
FROM centred GROUP BY column_name"""

FREQUENT_VALUES = f"""
WITH counts AS (
    SELECT column_name, value AS number_value, NULL AS text_value, count(*) AS n
    FROM ({_NUMERIC_VALUES}) WHERE value IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'process_type', NULL, process_type, count(*) FROM readings WHERE process_type IS NOT NULL GROUP BY ALL)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, number_value, text_value) AS place,
       number_value, text_value, n, n / sum(n) OVER (PARTITION BY column_name) AS share
FROM counts QUALIFY place <= 10"""

EXTREME_VALUES = f"""
WITH counts AS (
    SELECT column_name AS sensor, value, count(*) AS n, min(reading_id) AS first_reading_id
    FROM ({unpivot_sql("readings", SENSORS, "reading_id")}) WHERE value IS NOT NULL GROUP BY ALL)
SELECT sensor, side, row_number() OVER (PARTITION BY sensor, side ORDER BY if(side = 'low', value, -value)) AS place,
       value, n, first_reading_id
FROM (SELECT *, unnest(['low', 'high']) AS side FROM counts) QUALIFY place <= 10"""

DUPLICATE_READINGS = f"""
SELECT min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id, equipment_id, time_step,
       count(*) AS copies
FROM readings
GROUP BY equipment_id, time_step, process_type, failure, anomaly,
         {", ".join(f"coalesce({name}, 'NaN')" for name in SENSORS)}
HAVING copies > 1"""

MISSING_PATTERNS = f"""
SELECT concat({", ".join(f"{_is_missing_sql(name)}::INT" for name in SENSORS)}) AS pattern, count(*) AS n,
       count(DISTINCT equipment_id) AS machines, count(*) / (SELECT count(*) FROM readings) AS share
FROM readings GROUP BY pattern"""

_MISSING_INDICATORS = " UNION ALL ".join(
    f"SELECT reading_id, '{name}' AS column_name, {_is_missing_sql(name)}::INT AS mark FROM readings"
    for name in ("process_type", *SENSORS)
)
NULLITY_CORRELATIONS = f"""
WITH marks AS (FROM ({_MISSING_INDICATORS}) QUALIFY count(DISTINCT mark) OVER (PARTITION BY column_name) = 2)
SELECT a.column_name AS column_a, b.column_name AS column_b, sum(a.mark * b.mark)::BIGINT AS both_missing,
       corr(a.mark, b.mark) AS r
FROM marks a JOIN marks b USING (reading_id) GROUP BY ALL"""

PROFILE_ALERTS = f"""
WITH figures AS (SELECT *, n + n_missing + n_infinite AS all_rows FROM ({NUMERIC_PROFILE})),
measures AS (
    SELECT column_name, 'missing' AS alert, (all_rows - n) / all_rows AS measure, 0.01 AS bound FROM figures
    UNION ALL SELECT column_name, 'zeros', n_zero / all_rows, 0.01 FROM figures
    UNION ALL SELECT column_name, 'constant', 1, 0 FROM figures WHERE n_distinct = 1
    UNION ALL SELECT column_name, 'unique', n, 1 FROM figures WHERE n_distinct = n
    UNION ALL SELECT column_name, 'skewed', abs(skewness), 20 FROM figures
    UNION ALL SELECT 'failure', 'imbalance', 1 - nullif(entropy(failure), 0), 0.5 FROM readings
    UNION ALL SELECT 'anomaly', 'imbalance', 1 - nullif(entropy(anomaly), 0), 0.5 FROM readings
    UNION ALL SELECT column_a, 'high_correlation', max(abs(r)), 0.5
    FROM ({correlations_sql(_NUMERIC_VALUES, "reading_id")}) WHERE column_a <> column_b GROUP BY column_a)
SELECT column_name, alert, measure FROM measures WHERE measure > bound"""
