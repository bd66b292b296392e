"""Test how per-cell work is partitioned across tasks."""

from pyspark.sql import functions as F

from upkeep.operators.cells import apply_per_cell
from upkeep.operators.points import Points


def test_large_input_partition_count_is_multiple_of_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(10).withColumn("cell", F.col("id"))
    result_df = apply_per_cell(
        Points(df, 1_400_000 * cores), lambda cell: cell.select(["id"]), "id bigint"
    )
    tasks_per_core, remainder = divmod(result_df.rdd.getNumPartitions(), cores)
    assert tasks_per_core >= 10 and remainder == 0
