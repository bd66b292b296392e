"""The text jobs when tasks are lost after they have done their work, and are run again."""

import uuid
from functools import partial

from pyspark import TaskContext

from tests.llm.corpus import collect_sorted_tuples
from upkeep.llm import jobs
from upkeep.session import run_concurrently

JOBS_WITH_PYTHON_TASKS = (
    jobs.n_best_segmentations,
    jobs.token_length_histogram,
    jobs.packed_pieces,
    jobs.quality_verdicts,
    jobs.near_duplicate_components,
    jobs.language_predictions,
    jobs.token_file_contents,
    jobs.exact_duplicate_groups,
)


def fail_first_attempts(map_in_arrow, losses):
    """`mapInArrow` whose tasks first fail once all their rows and files are out. Each loss leaves a file."""

    def patched(df, work, schema):
        def doomed(batches):
            yield from work(batches)
            if TaskContext.get().attemptNumber() == 0:
                (losses / uuid.uuid4().hex).touch()
                raise ConnectionError("The executor is lost")

        return map_in_arrow(df, doomed, schema)

    return patched


def test_tasks_that_are_run_again_change_no_result(
    spark, small_dir, tmp_path, monkeypatch
):
    def rows(job):
        return collect_sorted_tuples(job(spark, small_dir))

    steps = {job.__name__: partial(rows, job) for job in JOBS_WITH_PYTHON_TASKS}
    undisturbed = run_concurrently(spark, steps)
    frame = type(spark.range(0))
    monkeypatch.setattr(
        frame, "mapInArrow", fail_first_attempts(frame.mapInArrow, tmp_path)
    )
    disturbed = run_concurrently(spark, steps)

    assert len(list(tmp_path.iterdir())) >= len(steps) and all(undisturbed.values())
    assert [name for name in steps if disturbed[name] != undisturbed[name]] == []
