"""Automated data profiling for a table's numeric and text columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.functions.numeric import ratio
from upkeep.operators import frequencies, summaries
from upkeep.operators.columns import (
    categorical_columns,
    add_missing_column_stats,
    numeric_columns,
    value_counts,
)
from upkeep.operators.correlation import cramers_v, pairwise_correlations
from upkeep.operators.distributions import equal_width_bins, histograms, pair_counts
from upkeep.operators.scaling import TableStats, measure
from upkeep.session import run_once
from upkeep.sources.outputs import OutputFolder
from upkeep.sources.tables import create_literal_df, union_all
from upkeep.sources.workspace import materialize

# Numeric columns with at most this many distinct values are treated as categorical.
CATEGORY_VALUES = 5
GRID_BINS = 10

LONG_FORM_SCHEMA = "section string, subject string, item string, statistic string, number_value double, text_value string"

# Key columns of each section. In long format, the first becomes `subject` and the rest are concatenated into `item`.
SECTION_KEYS = {
    "overview": [],
    "types": ["column_name"],
    "numeric_variables": ["column_name"],
    "text_variables": ["column_name"],
    "frequent_values": ["column_name", "place"],
    "extreme_values": ["column_name", "side", "place"],
    "histograms": ["column_name", "bin"],
    "interactions": ["column_a", "column_b", "bin_a", "bin_b"],
    "correlations": ["column_a", "column_b"],
    "associations": ["column_a", "column_b"],
    "missing_patterns": ["pattern"],
    "missing_correlations": ["column_a", "column_b"],
    "duplicates": ["first_key"],
    "warnings": ["column_name", "alert"],
}


def text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile nulls, cardinality, lengths and imbalance of text columns. An `imbalance` of 0 means equal frequencies."""
    entries = F.create_map(
        *(part for name in columns for part in (F.lit(name), name))
    ).cast("map<string, string>")
    counts_df = (
        df.select(F.explode(entries).alias("column_name", "text"))
        .groupBy("column_name", "text")
        .count()
    )
    text = F.col("text")
    count = F.when(F.isnotnull("text"), F.col("count"))
    n, length = F.sum(count), F.length(text)
    entropy = F.log2(n) - F.sum(count * F.log2(count)) / n
    count_exprs = {
        "n": n,
        "n_missing": F.sum("count") - F.zeroifnull(n),
        "n_distinct": F.count(text),
        "n_empty": F.sum(F.when(text == "", count)),
        "n_padded": F.sum(F.when(text != F.trim(text), count)),
        "n_non_ascii": F.sum(F.when(F.octet_length(text) > length, count)),
    }
    stats_df = counts_df.groupBy("column_name").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(length).alias("min_length"),
        (F.sum(count * length) / n).alias("mean_length"),
        F.max(length).alias("max_length"),
        (1 - F.try_divide(entropy, F.log2(F.count(text)))).alias("imbalance"),
    )
    return add_missing_column_stats(stats_df, columns, list(count_exprs))


def _grid_bins(
    stats: TableStats, text_cols: list[str], frequent_df: DataFrame
) -> dict[str, Column]:
    """Build equal-width bins for numeric columns. Frequent text values are binned by rank, with 0 for the rest."""
    bins = equal_width_bins(stats, GRID_BINS)
    ranked_rows = sorted(frequent_df.collect(), key=lambda row: row.place)
    for name in text_cols:
        values = F.lit(
            [row.text_value for row in ranked_rows if row.column_name == name]
        ).cast("array<string>")
        bins[name] = F.array_position(values, F.col(name))
    return bins


def _infer_types(df: DataFrame, column_stats_df: DataFrame) -> DataFrame:
    n_distinct = F.col("n_distinct")
    is_text = F.col("data_type") == "string"
    inferred_type = (
        F.when(n_distinct == 0, "empty")
        .when(
            (n_distinct == 2) & (F.col("minimum") == 0) & (F.col("maximum") == 1),
            "boolean",
        )
        .when(
            (n_distinct <= CATEGORY_VALUES)
            | (is_text & (2 * n_distinct <= F.col("n"))),
            "categorical",
        )
        .when(is_text, "text")
        .otherwise("numeric")
    )
    dtypes_df = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return summaries.side_by_side(column_stats_df, dtypes_df).select(
        "column_name", "data_type", inferred_type.alias("inferred_type")
    )


def _build_overview(
    row_count: int, column_stats_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    duplicate_count = duplicates_df.agg(
        F.zeroifnull(F.sum(F.col("copies") - 1))
    ).scalar()
    counts_df = column_stats_df.agg(
        F.lit(row_count).cast("bigint").alias("n_rows"),
        F.count("*").alias("n_variables"),
        F.sum("n_missing").alias("missing_cells"),
    )
    ratio_exprs = {
        "missing_share": ratio(
            F.col("missing_cells"), F.col("n_rows") * F.col("n_variables")
        ),
        "duplicate_share": ratio(F.col("duplicate_rows"), F.col("n_rows")),
    }
    return counts_df.withColumn("duplicate_rows", duplicate_count).withColumns(
        ratio_exprs
    )


def write_profile(
    df: DataFrame, key_col: str, entity_col: str, folder: OutputFolder
) -> dict[str, DataFrame]:
    """Profile all columns except the unique `key_col`, writing and returning one table per section.

    Each missing-value pattern includes a distinct count of `entity_col`. Later sections are derived from earlier ones.
    """
    numeric_cols = numeric_columns(df.drop(key_col))
    text_cols = categorical_columns(df.drop(key_col))
    columns = [name for name in df.columns if name in numeric_cols + text_cols]
    stats = measure(df, numeric_cols)
    get_value_counts = run_once(lambda: materialize(value_counts(df, numeric_cols)))
    section_builders: dict[str, Callable[[], DataFrame]] = {
        "numeric_variables": lambda: summaries.profile(
            df, numeric_cols, get_value_counts()
        ),
        "text_variables": lambda: text_profile(df, text_cols),
        "frequent_values": lambda: frequencies.most_frequent(
            df, columns, number_counts=get_value_counts()
        ),
        "extreme_values": lambda: frequencies.extremes(df, key_col, numeric_cols),
        "histograms": lambda: histograms(df, stats),
        "correlations": lambda: pairwise_correlations(df, numeric_cols),
        "missing_patterns": lambda: frequencies.gap_patterns(df, columns, entity_col),
        "missing_correlations": lambda: frequencies.gap_correlations(df, columns),
        "duplicates": lambda: frequencies.duplicates(df, key_col).selectExpr(
            f"first_{key_col} AS first_key", "copies"
        ),
    }
    tables = folder.write_tables(section_builders)
    column_stats_df = tables["numeric_variables"].unionByName(
        tables["text_variables"], allowMissingColumns=True
    )
    tables |= folder.write_tables(
        {
            "overview": lambda: _build_overview(
                stats.rows, column_stats_df, tables["duplicates"]
            ),
            "types": lambda: _infer_types(df, column_stats_df),
            "warnings": lambda: summaries.alerts_from(
                column_stats_df, tables["correlations"], numeric_cols
            ),
            "interactions": lambda: pair_counts(
                df, _grid_bins(stats, text_cols, tables["frequent_values"])
            ),
        }
    )
    return {
        **tables,
        "associations": folder.write_table(
            "associations", cramers_v(tables["interactions"])
        ),
    }


def _unpivot_section(section: str, df: DataFrame) -> DataFrame:
    key_cols = SECTION_KEYS[section]
    text_cols = categorical_columns(df)
    stack_rows = [
        (
            f"'{name}', double(null), {name}"
            if name in text_cols
            else f"'{name}', double({name}), string(null)"
        )
        for name in df.columns
        if name not in key_cols
    ]
    return df.select(
        F.lit(section).alias("section"),
        F.concat_ws("", *key_cols[:1]).alias("subject"),
        F.concat_ws(" ", *key_cols[1:]).alias("item"),
        F.expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").alias(
            "statistic", "number_value", "text_value"
        ),
    )


def unpivot_profile(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all profile sections into one long-format table with a row per statistic."""
    spark = sections["overview"].sparkSession
    return union_all(
        spark,
        (_unpivot_section(name, sections[name]) for name in SECTION_KEYS),
        LONG_FORM_SCHEMA,
    )
