"""DuckDB SQL fragments shared by the `*_sql` modules."""

from collections.abc import Sequence

from upkeep.sources.schemas import SENSORS


def finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def unpivot_sql(table: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Build SQL that unpivots `columns` to long format, with each number as `raw` and, if finite, as `value`."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {position} AS place, {name}::DOUBLE AS raw, "
        f"{finite_or_null_sql(name)}::DOUBLE AS value, {id_columns} FROM {table}"
        for position, name in enumerate(columns)
    )


def describe_sql(unpivoted_sql: str) -> str:
    return f"""
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS maximum
    FROM ({unpivoted_sql}) GROUP BY column_name"""


def correlations_sql(unpivoted_sql: str, join_keys: str) -> str:
    """Build SQL for the Pearson correlation of each pair of unpivoted columns, over rows where both are non-null."""
    non_null_filter = "FILTER (a.value IS NOT NULL AND b.value IS NOT NULL)"
    return f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) {non_null_filter} AS n,
           CASE WHEN min(a.value) {non_null_filter} < max(a.value) {non_null_filter} AND min(b.value) {non_null_filter} < max(b.value) {non_null_filter}
                THEN corr(a.value, b.value) END AS r
    FROM ({unpivoted_sql}) a JOIN ({unpivoted_sql}) b USING ({join_keys}) GROUP BY 1, 2"""


def _impute_mean_sql(name: str) -> str:
    mean = f"least(greatest(avg({finite_or_null_sql(name)}), min({finite_or_null_sql(name)})), max({finite_or_null_sql(name)}))"
    return (
        f"coalesce({finite_or_null_sql(name)}, (SELECT {mean} FROM readings)) AS {name}"
    )


PREPARED_READINGS = f"""
SELECT reading_id, equipment_id, time_step, {", ".join(map(_impute_mean_sql, SENSORS))},
       failure::DOUBLE AS failure, anomaly::DOUBLE AS anomaly,
       (process_type IS NOT DISTINCT FROM 'Oil Analysis')::DOUBLE AS process_type_oil_analysis,
       (process_type IS NOT DISTINCT FROM 'Vibrations')::DOUBLE AS process_type_vibrations
FROM readings"""
