import json
import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from marketlake.session import build_session
from marketlake.storage.lake import Lake
from marketlake.storage.mirror import Mirror
from marketlake.streaming import runner

# Pickle by value: exchange stubs run in Spark tasks, which cannot import the tests package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def mirror(spark, tmp_path):
    return Mirror(spark, tmp_path / "mirror")


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that writes messages to the landing directory and runs a streaming job.

    The job resumes from its checkpoint and stops once all available data is processed.
    """
    landing_dir = tmp_path / "landed"
    file_ids = count()
    landing_dir.mkdir()

    def run_job(job, *messages):
        if messages:
            (landing_dir / f"{next(file_ids)}.json").write_text(
                "\n".join(map(json.dumps, messages))
            )
        job(
            runner.read_messages(spark, str(landing_dir), "json"), lake
        ).awaitTermination()

    return run_job


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects a crash at the named function and expects it to fire."""

    def raise_interrupted(*_, **__):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure(target, attr_name):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, attr_name, raise_interrupted)
            yield

    return inject_failure
