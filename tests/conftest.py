import os
from pathlib import Path

import pytest

from loadcast.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose DST transitions differ from the market's, to expose reliance on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Tests run many short queries, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def sample_times():
    """Pin the current time and the last refresh time to match the sample tables."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("LOADCAST_NOW", "2025-04-08T12:00Z")
        monkeypatch.setenv("LOADCAST_LAST_REFRESH", "2025-04-06T00:00Z")
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(Landing(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the realistic sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(tmp_path):
    return Landing(tmp_path / "landed")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
