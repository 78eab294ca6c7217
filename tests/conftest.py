"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from table_checks import data_dir, duck_for, odd_dir

from martforge.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[*]").appName("martforge-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("martforge.storage.dir", os.path.join(scratch, "store")))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def duck():
    return duck_for(data_dir("0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(odd_dir())
