"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with NULLs, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dirs() -> list[str]:
    root = data_root()
    names = ["sf0.01", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


def store_in_folders(data_dir: str, target: str | os.PathLike, names: list[str]) -> None:
    """Copy tables into ``target``, each as a folder of three files."""
    for name in names:
        table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
        os.makedirs(os.path.join(target, f"{name}.parquet"))
        step = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), os.path.join(target, f"{name}.parquet", f"part-{i}.parquet"))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("gridcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()  # the folder can only be set when a session is built
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="gridcast-tests-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_dir() -> str:
    return data_root()
