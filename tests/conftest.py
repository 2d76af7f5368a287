import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a non-UTC time zone with daylight saving, to catch jobs that depend on the session time zone."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()


@pytest.fixture(scope="session")
def shop() -> str:
    """The sample shop tables, at a scale factor large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Small edge-case tables with many ties, duplicates, boundary values and malformed strings."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hot_groups(monkeypatch):
    """Lower the hot-key threshold so that the larger groups in small tables exercise the skew-handling path."""
    monkeypatch.setattr("shoptrail.operators.skew.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("shoptrail.operators.skew.MIN_HOT_ROWS", 1)


@pytest.fixture
def small_tasks(monkeypatch):
    """Target about 100 rows per grouping task, so small tables need more tasks than there are shuffle partitions."""
    monkeypatch.setattr("shoptrail.operators.skew.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("shoptrail.operators.skew.ROWS_PER_TASK", 100)
