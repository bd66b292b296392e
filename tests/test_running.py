"""Tests for the CLI and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from upkeep import cli
from upkeep.jobs import JOBS
from upkeep.session import run_concurrently
from upkeep.sources.workspace import (
    materialize,
    materialize_with_aggregates,
    get_shared_folder,
    persist_as_parquet,
    tidy,
)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_stream_uses_trigger_options_from_cli(awkward_dir, output):
    cli.main(
        [
            "subscribe_messages_stream",
            "--input",
            awkward_dir,
            "--output",
            output.root,
            "--files-per-batch=2",
        ]
    )
    assert sorted(path.name for path in Path(output.path("envelopes")).iterdir()) == [
        "batch=0",
        "batch=1",
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    df, aggregates = materialize_with_aggregates(
        spark.range(53, numPartitions=53), F.count("*"), F.max("id")
    )
    assert list(checkpoint_dir.glob("*/rdd-*/part-00052"))
    assert aggregates == [df.count(), 52]


def test_cleanup_keeps_only_intermediate_tables_used_by_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_table_paths():
        return {*checkpoint_dir.glob("*/rdd-*"), *checkpoint_dir.glob("upkeep-*/*")}

    @tidy
    def job(df):
        steps = {
            "stored": lambda: persist_as_parquet(df, "unread"),
            "checkpointed": lambda: materialize(df),
        }
        parquet_df, checkpointed_df = run_concurrently(spark, steps).values()
        return persist_as_parquet(checkpointed_df, "read").withColumn(
            "largest", materialize(parquet_df).agg(F.max("id")).scalar()
        )

    input_df = persist_as_parquet(spark.range(3), "given")
    paths_before = list_table_paths()
    result_df = job(input_df)
    assert sorted(
        path.name.split("-")[0] for path in list_table_paths() - paths_before
    ) == ["rdd", "read"]
    assert (
        sorted(result_df.collect()) == [(0, 2), (1, 2), (2, 2)]
        and input_df.count() == 3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [(None, 1), ("file:/tmp/old/1", 1), ("hdfs://head:8020/scratch/1", 0)],
)
def test_configured_checkpoint_dir_overrides_current_dir(in_use, changes):
    set_dir_calls = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: in_use,
        setCheckpointDir=set_dir_calls.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///scratch"
    assert set_dir_calls == ["hdfs:///scratch/"] * changes
