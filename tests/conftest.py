"""Shared fixtures for the Spark session and source tables."""

import os

import pytest

from repcadence.model import LiveModel
from repcadence.plans.refresh import refresh, refresh_weekly
from repcadence.session import BATCH_JVM_OPTIONS, build_session
from repcadence.sources.tables import ParquetFolder
from repcadence.sources.warehouse import Warehouse
from tests import sample_tables

# One session compiles code for thousands of plans, which would fill the JVM's default code cache.
LARGE_CODE_CACHE = "-XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.repcadence.buckets": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{BATCH_JVM_OPTIONS} {LARGE_CODE_CACHE}",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Checksum and _SUCCESS files would triple the file count of each small write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the generated tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def generated(spark, data_root):
    return ParquetFolder(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def tables_of(spark, tmp_path_factory):
    """Return a factory that writes source tables from rows; unspecified tables are empty."""

    def build_tables(rows_by_table):
        data_dir = tmp_path_factory.mktemp("tables")
        sample_tables.write_all_tables(data_dir, rows_by_table)
        return ParquetFolder(spark, str(data_dir))

    return build_tables


@pytest.fixture(scope="session")
def worked_example(tables_of):
    return tables_of(sample_tables.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward(tables_of):
    return tables_of(sample_tables.generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tables_of):
    return tables_of({})


@pytest.fixture(scope="session")
def example_model(worked_example):
    return LiveModel(worked_example)


@pytest.fixture(scope="session")
def rebuilt(spark, awkward, tmp_path_factory):
    """Build a warehouse with all three facts from the edge-case tables. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("rebuilt")))
    refresh(awkward, warehouse)
    refresh_weekly(warehouse)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def at_scale(set_conf, monkeypatch):
    """Force large-table code paths on small tables: no broadcasts, many partitions, salted keys."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("repcadence.operators.joins.ROWS_PER_TASK", 5)
    monkeypatch.setattr("repcadence.operators.joins.MOST_LISTED_IDS", 0)
    monkeypatch.setattr("repcadence.sources.warehouse.SMALL_CHANGE_ROWS", 0)
