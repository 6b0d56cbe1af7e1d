from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pacekit.operators import lookup


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pacekit-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pacekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pacekit-case-")


@pytest.fixture()
def dealt_by(monkeypatch):
    """The lines of plans that say by which columns the rows of intermediate tables were dealt out, as they are written."""
    lines, write = [], lookup._write

    def watched(df, name):
        plan = df._jdf.queryExecution().executedPlan().toString()
        lines.extend(line for line in plan.splitlines() if "hashpartitioning(" in line)
        return write(df, name)

    monkeypatch.setattr(lookup, "_write", watched)
    return lines
