import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_tables
from tests.support import DATASET_CONFS, append_rows
from topicloom.runtime import SESSION_SETTINGS, checkpoint
from topicloom.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("topicloom-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn400m")
        .config("spark.buffer.pageSize", "1m")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small tables with nulls, duplicates, skewed keys and edge-case text, two files per table."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in build_edge_case_tables().items():
        append_rows(dataset_dir, table_name, rows[::2])
        append_rows(dataset_dir, table_name, rows[1::2])
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write an empty table for every schema."""
    dataset_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_rows(dataset_dir, table_name, [])
    return str(dataset_dir)


@pytest.fixture(scope="session")
def folders(data_dir, awkward_dir, empty_dir):
    """Map each dataset name to its directory."""
    small_sample_dir = str(Path(data_dir).with_name("sf0.001"))
    return {
        "sample": data_dir,
        "small sample": small_sample_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(params=DATASET_CONFS)
def tables(request, folders, configure):
    """Parametrize over datasets, applying each one's Spark config and returning its directory."""
    for key, value in DATASET_CONFS.get(request.param, {}).items():
        configure(key, value)
    return folders[request.param]


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the plans for a module's selected tests concurrently, since each spends most of its time waiting."""

    def run_plan(plan, tables):
        session = spark.newSession()
        for key, value in DATASET_CONFS.get(tables, {}).items():
            session.conf.set(key, value)
        return checkpoint(plan(session, folders[tables]))

    cases = [item for item in request.session.items if item.module is request.module]
    cases = [case for case in cases if "result" in case.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        return {
            case.name: pool.submit(run_plan, **case.callspec.params) for case in cases
        }


@pytest.fixture
def result(request, outcomes, plan, tables):
    """Return the output of the current test's ``plan`` on its ``tables``."""
    return outcomes[request.node.name].result()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
