"""Shared fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbside.session import build_session
from kerbside.storage.tables import Store
from tests.samples import SourceTableWriter


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with a half-hour offset and DST, to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def feed(tmp_path) -> SourceTableWriter:
    """A writer for adding test rows to initially empty source tables."""
    return SourceTableWriter(tmp_path / "data")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def work(spark):
    """A context manager that counts the Spark stages run within a block and the input rows they read."""
    context = spark.sparkContext._jsc.sc()

    @contextmanager
    def collect_metrics():
        metrics = SimpleNamespace()
        first_job_id = context.dagScheduler().numTotalJobs()
        yield metrics
        context.listenerBus().waitUntilEmpty()
        jobs = map(
            spark.sparkContext.statusTracker().getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        )
        stages = map(
            context.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        row_counts = [
            stage.inputRecords() for stage in stages if stage.numCompleteTasks()
        ]
        metrics.stages, metrics.rows_read = len(row_counts), sum(row_counts)

    return collect_metrics


@pytest.fixture(scope="session")
def started_checks():
    """A thread pool and the futures of its submitted checks, keyed by test node ID."""
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_siblings(request, started_checks):
    """Run a check concurrently for all selected values of this test's `name` parameter, and wait for the current one.

    Spark jobs on small inputs are mostly idle, so running several concurrently takes little longer than running one.
    """
    pool, futures = started_checks

    def run_check(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, item.callspec.params["name"])
        futures[request.node.nodeid].result()

    return run_check
