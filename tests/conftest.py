"""Shared fixtures: a session-scoped local SparkSession, sample datasets, and a fresh namespace per test."""

import itertools
import os
import uuid

import pytest

from tests.builders import generate_edge_case_trips, write_dataset
from tripmill.session import build_session
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sinks.tables import ensure_namespace

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so run the tests in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("tripmill-tests", spark_conf)


def get_sample_dir(name):
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not os.path.isdir(sample_dir):
        pytest.skip("TEST_DATA_DIR has no odd sample")
    return sample_dir


@pytest.fixture
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    """The medium sample, and the optional `odd` sample with many more nulls and duplicates."""
    return get_sample_dir(request.param)


@pytest.fixture(scope="session")
def built_data(tmp_path_factory):
    """A small dataset of synthetic trips, including edge cases."""
    tables = ("yellow_tripdata", "green_tripdata", "fhv_tripdata")
    return write_dataset(
        tmp_path_factory.mktemp("built"),
        **{name: generate_edge_case_trips(1200, seed=name) for name in tables},
    )


@pytest.fixture(params=["built", "sf0.01", "odd"])
def built_or_sample(request, built_data):
    """The `data_dir` and `built_data` directories, for jobs whose expected output cannot be expressed in SQL."""
    return built_data if request.param == "built" else get_sample_dir(request.param)


@pytest.fixture(params=["built", "sf0.001", "sf0.01", "sf0.1", "odd"])
def any_sample(request, built_data):
    """Every dataset, for accuracy checks that must hold on both sparse and dense data."""
    return built_data if request.param == "built" else get_sample_dir(request.param)


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    ensure_namespace(spark, name, str(tmp_path / "tables"))
    return name


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@pytest.fixture
def stop_at_alteration(monkeypatch):
    """Inject a one-time failure into the n-th subsequent ALTER TABLE (zero-based) on any incremental table."""
    original_alter = IncrementalTable._alter

    def inject_failure(fail_at):
        call_counter = itertools.count()

        def alter_or_fail(table, clause):
            if next(call_counter) == fail_at:
                raise SimulatedCrash
            original_alter(table, clause)

        monkeypatch.setattr(IncrementalTable, "_alter", alter_or_fail)
        return SimulatedCrash

    return inject_failure
