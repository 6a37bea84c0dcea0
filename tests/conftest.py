import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from wiresift.session import HUGE_METHOD_LIMIT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many short jobs, so the JVM's C1 JIT compiler is sufficient.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark session config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def method_limit_within(spark, setting, monkeypatch):
    """Return a helper that aborts a job at a given step and reports the codegen huge method limit in effect.

    The job starts with the limit unset in the session.
    """

    def abort_with_limit(*args, **kwargs):
        raise InterruptedError(spark.conf.get(HUGE_METHOD_LIMIT_CONF))

    def capture_limit(step_name: str, job, *args) -> int:
        monkeypatch.setattr(f"{job.__module__}.{step_name}", abort_with_limit)
        with setting(HUGE_METHOD_LIMIT_CONF, "1"):
            spark.conf.unset(HUGE_METHOD_LIMIT_CONF)
            with pytest.raises(InterruptedError) as exc_info:
                job(spark, *args)
            assert spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None
        return int(exc_info.value.args[0])

    return capture_limit


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request, setting):
    """Run a test twice: with automatic broadcast joins enabled, then disabled to exercise shuffle joins."""
    with setting("spark.sql.autoBroadcastJoinThreshold", request.param):
        yield
