"""Shared fixtures. All tests use one Spark session and write under pytest's temp directory."""

import os
from functools import cache, partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry import Table
from tableferry.session import small_frame
from tableferry.workspace import new_database
from tests.awkward import write_awkward, write_empty

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose zone-dependent stored timestamps.

    Failed tasks are retried, as on a cluster. ``TEST_CATALOG=hive`` runs the tests against an
    embedded Hive metastore. The JVM's C2 compiler is disabled, as it never pays off on small tables.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={base_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.catalogImplementation": os.environ.get("TEST_CATALOG", "in-memory"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()


@pytest.fixture(scope="session")
def tables_at(tmp_path_factory):
    """Return a function that resolves a warehouse name to its directory.

    Samples are read from ``TEST_DATA_DIR``; ``awkward`` and ``empty`` are generated on first use.
    """
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    builders = {"awkward": write_awkward, "empty": write_empty}

    @cache
    def get_warehouse_dir(name: str) -> str:
        if name not in builders:
            return str(samples_dir / name)
        output_dir = tmp_path_factory.mktemp(name)
        builders[name](output_dir, like=str(samples_dir / "sf0.001"))
        return str(output_dir)

    return get_warehouse_dir


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, tables_at):
    return tables_at(request.param)


@pytest.fixture
def small_dir(tables_at):
    return tables_at("sf0.001")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def database(spark):
    return new_database(spark)


@pytest.fixture
def table(spark, database):
    """A table that doesn't exist yet, in a database of its own."""
    return Table(spark, database, "target")
