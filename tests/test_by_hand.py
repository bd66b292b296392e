"""Test jobs on small inputs against manually calculated results."""

from datetime import datetime

import pytest

from tests.support import write_table
from upkeep.plans import evaluation


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    readings = (
        dict(
            reading_id=step,
            equipment_id=1,
            time_step=step,
            load=load,
            failure=int(step > 3),
            anomaly=0,
        )
        for step, load in enumerate([1.0, 2.0, 3.0, 4.0, 40.0, None])
    )
    scores = (
        dict(
            reading_id=reading_id,
            run_no=1,
            model="m",
            label=label,
            prediction=int(score > 0.5),
            score=score,
        )
        for reading_id, (label, score) in enumerate(
            [(1, 0.9), (0, 0.7), (1, 0.7), (0, 0.2), (1, 0.1)]
        )
    )
    estimates = (
        dict(
            equipment_id=1,
            dia=day,
            rul=50,
            estimated_rul=50.0 + error,
            received_at=datetime(2024, 1, day),
        )
        for day, error in enumerate([11, 10, -12, 0, 13, 20], 1)
    )
    write_table(data_dir, "readings", readings)
    write_table(data_dir, "model_scores", scores)
    return write_table(data_dir, "rul_estimates", estimates)


def test_score_summary_gives_ties_half_credit_in_roc_auc(spark, folder):
    summary = evaluation.model_score_summary(spark, folder).first()
    assert (summary.accuracy, summary.precision, summary.recall) == pytest.approx(
        (3 / 5, 2 / 3, 2 / 3)
    )
    assert (summary.roc_auc, summary.pr_auc) == pytest.approx(
        (3.5 / 6, (1 + 2 / 3 + 3 / 5) / 3)
    )
