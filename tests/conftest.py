from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from petrilake.operators.joins import BROADCAST_BYTES_CONF
from petrilake.session import start_session
from tests import awkward_tables
from tests.support import INPUT_TABLES, plan_of, settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            # Allow one retry per task, as on a cluster that loses executors.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # The jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to input directories of standard data, edge cases or empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(edge_case_dir, table, awkward_tables.ROWS[table])
        write_table(empty_dir, table, [])
    data_dirs = {
        "tiny": data_root / "sf0.001",
        "usual": data_root / "sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }
    return {name: str(data_dir) for name, data_dir in data_dirs.items()}


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins and adaptive coalescing of shuffle partitions."""
    conf_overrides = {
        BROADCAST_BYTES_CONF: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame the test checkpoints or writes as Parquet."""
    plans = []

    def capture_plans(cls: type, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(plan_of(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans
