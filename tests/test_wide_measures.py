"""Tests for computing column statistics on wide tables."""

import pytest

from upkeep.operators.scaling import ColumnStats, measure


def test_wide_table_statistics_use_whole_stage_codegen(spark, monkeypatch):
    df = spark.range(11).selectExpr(
        *(f"id * {factor} AS x{factor}" for factor in range(13)), "double(NULL) AS none"
    )
    queries, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda query: queries.append(query) or original_collect(query),
    )
    stats = measure(df, df.columns)
    assert stats.rows == 11 and stats.columns.pop("none") == ColumnStats()
    for factor, column_stats in enumerate(stats.columns.values()):
        assert list(vars(column_stats).values()) == pytest.approx(
            [11, 5 * factor, 10 * factor**2, 0, 10 * factor]
        )
    (query,) = queries
    plan = (
        query._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    aggregates = [line for line in plan.splitlines() if "HashAggregate" in line]
    assert aggregates and all("*(" in line for line in aggregates)
    assert measure(df, []).rows == 11
