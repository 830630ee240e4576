import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from plumbline import cli
from plumbline.session import build_session
from plumbline.sinks.lake import Lake

# Each example covers a whole list of values and triggers a Spark job, so keep the example count low.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    # Results must not depend on the time zone, so test in one with a half-hour offset and daylight saving time.
    # Failed tasks are retried, as on a cluster.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def raw(tmp_path) -> Path:
    """Create an empty input directory."""
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw"


@pytest.fixture
def run(spark, raw, lake, monkeypatch):
    """Return a CLI runner that reads from ``raw`` and writes to ``lake`` unless its arguments override them."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command, *args: cli.main(
        [command, "--input", str(raw), "--output", lake.root, *map(str, args)]
    )
