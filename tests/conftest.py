"""Shared SparkSession and test data fixtures."""

import pytest
from pyspark.sql import SparkSession

from tests import chains
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession tuned for many small queries, where compilation time exceeds execution time."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.default.parallelism", 2)
        .config("spark.sql.shuffle.partitions", 2)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans on large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def small_splits(spark):
    """Create a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    return session


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("small"), **chains.make_four_store_chain()
    )


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **chains.make_edge_case_chain()
    )


@pytest.fixture(scope="session")
def shuffled_folder(tmp_path_factory):
    """Write the same tables as `odd_folder` with the row order reversed."""
    reversed_tables = {
        name: rows[::-1] for name, rows in chains.make_edge_case_chain().items()
    }
    return write_data_folder(tmp_path_factory.mktemp("shuffled"), **reversed_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
