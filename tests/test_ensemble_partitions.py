"""Test how training data is partitioned for MLlib ensembles."""

from pyspark.sql import functions as F

from upkeep.operators.points import Points


def test_large_single_partition_input_is_split_into_small_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("upkeep.operators.points.TASK_ROWS", 1000)
    monkeypatch.setattr("upkeep.operators.points.ENSEMBLE_TASK_ROWS", 400)
    num_rows = 2000 * spark.sparkContext.defaultParallelism
    repartitioned_df = Points(
        spark.range(num_rows, numPartitions=1), num_rows
    ).dealt_for_ensembles()
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) <= 440
