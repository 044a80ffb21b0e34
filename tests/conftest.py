"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import hypothesis
import pytest

from tests.awkward_data import make_edge_case_tables
from tests.support import write_dataset
from vidlake.session import build_session

# Every example runs Spark jobs, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "vidlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory):
    """Return the raw table directories for the standard, edge-case and empty datasets."""
    return {
        "ordinary": str(data_root / "sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record an (input, checkpointed) DataFrame pair for each ``checkpoint`` call."""
    dataframe_cls, calls = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        calls.append((df, checkpointed_df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return calls
