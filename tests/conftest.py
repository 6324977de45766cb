import os
from itertools import count

import pytest

from ledgerlens.operators import baskets, replay, timelines
from ledgerlens.session import build_session
from ledgerlens.sources import scratch
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Run against both the standard generated tables and the edge-case tables with hot-key splitting."""
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew thresholds so that a key with a few dozen rows counts as hot."""
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(replay, "MIN_REPLAY_SLICE_ROWS", 30)
    monkeypatch.setattr(scratch, "SINGLE_TASK_ROWS", 4)
    monkeypatch.setattr(baskets, "TILE_SIZE", 4)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes the given rows as input tables in a new directory."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"input{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
