"""Shared fixtures for the Spark session and trained models."""

import pytest
from siftworks.plans.toxicity.ensemble import toxic_ensemble
from siftworks.session import build_session
from tests.support import records, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def toxicity_training(spark, tmp_path_factory):
    """Train the toxicity ensemble and return its output directory and corpus scores."""
    output_dir = tmp_path_factory.mktemp("toxicity-training")
    return output_dir, records(
        toxic_ensemble(spark, sample_dir("sf0.1"), str(output_dir))
    )
