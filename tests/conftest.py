import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.session import build_session, settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide the shared SparkSession.

    Its time zone has a 45-minute offset and DST, neither of which should affect any result.
    """
    session = build_session(
        "footfall-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward tables"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_fits(spark):
    """Disable broadcasts and partition coalescing to force the plans used for large inputs."""
    with settings(
        spark,
        {
            "spark.footfall.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_cases() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run ``check(name)`` concurrently for a test's selected cases and return this case's result.

    A single small job leaves most cores idle, so the first case of a test parametrized by ``name``
    runs all the checks in a thread pool. Each case then returns its own result or raises its own
    exception.
    """

    def run(check):
        if request.node.nodeid not in finished_cases:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    finished_cases[case.nodeid] = pool.submit(
                        check, case.callspec.params["name"]
                    )
        return finished_cases.pop(request.node.nodeid).result()

    return run
