import os
import sys
from pathlib import Path

import pytest

from tablewright.session import build_session
from tablewright.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.support import write_table

# The suite involves thousands of tiny jobs and files, so tune the JVM for fast JIT compilation and process spawning.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


def pytest_generate_tests(metafunc):
    """Parametrize ``data_dir`` over the provided and synthetic datasets. Set ``TEST_DATA_SETS`` to override."""
    if "data_dir" in metafunc.fixturenames:
        dataset_names = os.environ.get("TEST_DATA_SETS", "sf0.01,awkward").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    """Local session that retries failed tasks once and uses a DST time zone to expose time zone dependencies."""
    os.environ.setdefault("JAVA_TOOL_OPTIONS", FAST_STARTUP_JVM_OPTIONS)
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Oslo",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.generate_tables(
        int(os.environ.get("TEST_SEED", "1"))
    ).items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def given_dir():
    """Path to the provided dataset, for jobs whose input tables have no synthetic equivalent."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
