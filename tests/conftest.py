import os
import random
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from types import SimpleNamespace

import pytest

from tablegate.queries import catalog
from tablegate.rulebook import Rulebook
from tablegate.session import get_session
from tests import odd_tables
from tests.support import DATA_TABLES, records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def usual_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def many_names() -> list[str]:
    """Return over 40,000 distinct facility names, shuffled with a fixed seed."""
    rows = records(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "facilities")
    names = sorted({row["unit_name"] for row in rows if row["unit_name"]})
    return random.Random(1).sample(names, len(names))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), like=small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), like=small_dir, empty=True
    )


@pytest.fixture(scope="session", params=["usual", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over the standard dataset and the generated edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def rulebook(spark, small_dir) -> Rulebook:
    return Rulebook.from_tables(spark, small_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> SimpleNamespace:
    """Return the edge-case tables as DataFrames, along with their rulebook."""
    tables = {
        name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in DATA_TABLES
    }
    return SimpleNamespace(**tables, rulebook=Rulebook.from_tables(spark, odd_dir))


@pytest.fixture
def shuffles_only(spark):
    """Disable auto-broadcast joins and AQE partition coalescing to mimic large-table plans."""
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in config.items():
        spark.conf.set(key, value)
    yield
    for key in config:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def outcome_of(request, spark):
    """Provide a lookup of a job's DataFrame and rows, for modules parametrized by job ``name``.

    On small tables, query planning dominates the run time, so the first lookup submits the jobs of
    all selected tests to a small thread pool.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = list(
        dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    )
    pool, queries = ThreadPoolExecutor(4), catalog()

    def run_job(name, data_dir):
        result_df = queries[name](spark, data_dir)
        return result_df, result_df.collect()

    @cache
    def submit_jobs(data_dir):
        return {name: pool.submit(run_job, name, data_dir) for name in job_names}

    yield lambda name, data_dir: submit_jobs(data_dir)[name].result()
    pool.shutdown(cancel_futures=True)
