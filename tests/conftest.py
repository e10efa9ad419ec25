from __future__ import annotations

import os
from functools import partial

import pytest

from quadrangle.session import session_builder
from quadrangle.sources.table import Table
from quadrangle.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import Stopped, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("quadrangle-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes tables to a data directory and returns its path."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    empty_warehouse = Warehouse(spark, tmp_path / "warehouse")
    empty_warehouse.create()
    return empty_warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins; in production the directory table is too large for them."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a crash by failing a table's nth upcoming commit after its files are written."""
    commits_until_failure = {}
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args) -> None:
        name = table.path.name
        commits_until_failure[name] = commits_until_failure.get(name, 0) - 1
        if commits_until_failure[name] == 0:
            raise Stopped(name)
        original_commit(table, *args)

    monkeypatch.setattr(Table, "_commit", commit_or_fail)
    return lambda name, nth=1: commits_until_failure.update({name: nth})
