import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from upkeep.session import build_session
from upkeep.sources.outputs import OutputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir():
    """Dataset large enough to evaluate model and detector quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Regular and edge-case datasets, both small enough for brute-force comparison."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_cells(monkeypatch):
    """Shrink cells to about 100 rows so that small inputs cross many cell boundaries."""
    monkeypatch.setattr("upkeep.operators.cells.MIN_CELL_ROWS", 100)
    monkeypatch.setattr("upkeep.operators.cells.CELL_ROWS_PER_ROOT", 1)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("upkeep.operators.joins.BROADCAST_BYTES", -1)
