from collections import Counter

import pytest
from pyspark.sql import functions as F

from upkeep.llm.exact_duplicates import drop_exact_duplicates
from upkeep.llm.flags import flag_documents
from upkeep.session import session_setting
from upkeep.sources.workspace import tidy

SCHEMA = "doc_id bigint, text string, key string, flag int, block int, document string, _metadata string"
ROWS = [
    (
        i % 150 if i % 31 else None,
        f"text {i % 50}" if i % 17 else None,
        "k",
        1,
        2,
        "d",
        "m",
    )
    for i in range(400)
]
FLAGS = {doc_id: doc_id % 2 == 0 for doc_id in range(0, 300, 3)}


@pytest.fixture
def stored(spark, tmp_path):
    """Three Parquet files with nulls, duplicate rows and column names that collide with internal ones."""
    path = str(tmp_path / "with space")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@tidy
def flagged(docs, flags=FLAGS):
    flags_df = docs.sparkSession.createDataFrame(
        list(flags.items()), "key bigint, flag boolean"
    )
    return flag_documents(docs, F.col("doc_id"), flags_df)


def count_actual_rows(result):
    return Counter((tuple(row.document), row.flag) for row in result.collect())


def count_expected_rows(rows, flags=FLAGS):
    return Counter((row, flags.get(row[0])) for row in rows)


def has_hash_shuffle(df):
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_small_flag_table_is_broadcast(stored):
    result = flagged(stored)
    assert count_actual_rows(result) == count_expected_rows(
        ROWS
    ) and not has_hash_shuffle(result)


def test_shuffle_join_is_independent_of_file_splits(spark, stored, no_broadcasts):
    result = flagged(stored.filter("text is not null"))
    with session_setting(spark, "spark.sql.files.maxPartitionNum", "1"):
        assert count_actual_rows(result) == count_expected_rows(
            row for row in ROWS if row[1]
        )
    assert (
        has_hash_shuffle(result)
        and "EvalPython" not in result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("flags", [{}, {7: True}])
def test_unmatched_documents_get_null_flags(stored, no_broadcasts, flags):
    assert count_actual_rows(flagged(stored, flags)) == count_expected_rows(ROWS, flags)


def test_joins_rows_without_stable_file_positions(stored, no_broadcasts):
    assert count_actual_rows(flagged(stored.distinct())) == count_expected_rows(
        set(ROWS)
    )


def test_deduplication_with_shuffled_flags_keeps_one_row_per_text(
    stored, no_broadcasts
):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]), reverse=True)
    expected_by_text = {row[1]: row for row in sorted_rows}
    assert Counter(
        map(tuple, tidy(drop_exact_duplicates)(stored).collect())
    ) == Counter(expected_by_text.values())
