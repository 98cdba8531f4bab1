from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from functools import cache
from inspect import signature
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from chartveil.jobs import JOBS
from chartveil.release.pipeline import full_release
from chartveil.session import build_session, restoring_settings
from chartveil.sources.locations import ScratchSpace
from tests.support.extracts import make_edge_case_tables, write_extract

pytest.register_assert_rewrite("tests.support.releases", "tests.support.results")

MAX_CONCURRENT_JOBS = 6


class JobRun(NamedTuple):
    rows: list[dict]
    workspace: Path


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "job(name): the job whose outcome the fixture `run` gives"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST, which must not shift the source's wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data: Path) -> Path:
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_extract(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def source(request: pytest.FixtureRequest) -> Path:
    """Parametrize tests over three extracts: realistic, edge-case and empty."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    source: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[str, Future[JobRun]]:
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    job_names = {
        mark.args[0]
        for test in request.session.items
        for mark in test.iter_markers("job")
    }
    workspace_root = tmp_path_factory.mktemp("workspaces")

    def run_job(name: str) -> JobRun:
        job, workspace = JOBS[name], workspace_root / name
        options = (
            {"workspace": workspace} if "workspace" in signature(job).parameters else {}
        )
        return JobRun(job(spark, source, **options).toArrow().to_pylist(), workspace)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


@pytest.fixture
def run(request: pytest.FixtureRequest, runs: dict[str, Future[JobRun]]) -> JobRun:
    """Return the result of running the job named in the test's ``job`` marker on ``source``."""
    return runs[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture(scope="session")
def released(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a factory for completed release workspaces, cached per extract. Do not modify them."""

    @cache
    def get_release_workspace(extract: Path) -> Path:
        workspace = tmp_path_factory.mktemp("released")
        full_release(spark, extract, workspace)
        return workspace

    return get_release_workspace


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    with ExitStack() as stack:

        def override_settings(overrides: Mapping[str, str]) -> None:
            stack.enter_context(restoring_settings(spark, overrides))
            for name, value in overrides.items():
                spark.conf.set(name, value)

        yield override_settings
