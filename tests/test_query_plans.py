"""Tests for predicate pushdown and shuffle counts in the jobs' physical plans."""

import re

import pytest

from tests.support import write_table
from upkeep.jobs import JOBS


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job):
        JOBS[job](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("fleet_snapshot_points", "EqualTo(dia,30)"),
        ("first_rul_rows", "LessThanOrEqual(equipment_id,"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, condition):
    assert re.search(f"PushedFilters: .*{re.escape(condition)}", plan_of(job))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("stratified_folds", 0),
        ("duplicate_readings", 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles
