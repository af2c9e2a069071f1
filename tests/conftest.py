"""Shared pytest fixtures, including a session-scoped SparkSession."""

import os
from contextlib import contextmanager

import pytest

from tastemill.operators import joins
from tastemill.session import build_session
from tastemill.sources.store import TableStore

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tastemill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory containing the sample tables at each scale."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(joins.BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(joins.BROADCAST_LIMIT_SETTING)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Treat every join key with more than a few rows as a hot key."""
    monkeypatch.setattr(joins, "TILE_ROWS", 5)


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test against the code paths for both small data and large, skewed data."""
    if request.param == "at_scale":
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("tiny_tiles")


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that simulates a crash between a store's writes and its commit."""

    @contextmanager
    def inject_commit_failure(after=0):
        original_commit = TableStore.commit
        allowed_commits = iter(range(after))

        def commit_or_fail(self, **metadata):
            if next(allowed_commits, None) is None:
                raise InterruptedError("stopped before the commit")
            original_commit(self, **metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(TableStore, "commit", commit_or_fail)
            yield

    return inject_commit_failure
