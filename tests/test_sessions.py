"""Tests for isolation between jobs that share a SparkSession."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

import plumbline
from plumbline.session import build_session, rebind_to_session, session_with_settings
from plumbline.sinks.lake import Lake
from tests.support import get_parquet_mtimes, scoped_setting
from tests.test_classifiers import assert_at_optimum, fit

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


@pytest.fixture
def plain(spark) -> Iterator[SparkSession]:
    """Yield the session configured to sort before partitioned writes, like a session created outside this library."""
    with scoped_setting(spark, MAX_CONCURRENT_WRITERS_KEY, "0"):
        yield spark


def test_write_succeeds_when_concurrent_write_finishes_between_planning_and_execution(
    plain, tmp_path, monkeypatch
):
    planned_marker = tmp_path / "planned"
    other_done_marker = tmp_path / "ended"
    other_write_started = threading.Event()
    original_parquet = DataFrameWriter.parquet
    lake = Lake(plain, str(tmp_path / "lake"))

    def wait_for(marker: Path) -> None:
        for _ in range(3000):
            if marker.exists():
                return
            threading.Event().wait(0.02)
        raise TimeoutError(marker)

    def write_parquet_blocking(writer, path, *args, **kwargs):
        if path == lake.path("other"):
            other_write_started.set()
            wait_for(planned_marker)
        return original_parquet(writer, path, *args, **kwargs)

    def run_other_write() -> None:
        lake.partitioned("other", "id").write(plain.range(2))
        other_done_marker.touch()

    def yield_after_other_write(batches):
        planned_marker.touch()
        wait_for(other_done_marker)
        yield from batches

    monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet_blocking)
    df = (
        plain.range(0, 100, 1, 1)
        .mapInArrow(yield_after_other_write, "id long")
        .withColumn("key", F.col("id") % 3)
    )
    with ThreadPoolExecutor(1) as pool:
        other_future = pool.submit(run_other_write)
        assert other_write_started.wait(60)
        df.repartition(1).write.partitionBy("key").parquet(str(tmp_path / "own"))
        other_future.result()
    assert plain.read.parquet(str(tmp_path / "own")).count() == 100


def test_model_fit_converges_during_concurrent_writes(plain, tmp_path):
    lake = Lake(plain, str(tmp_path))
    conf_before = plain.conf.getAll
    write_count = 0
    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(fit, lake)
        while not fit_future.done():
            write_count += lake.partitioned("other", "id").write(plain.range(1)).rows
            assert plain.conf.getAll == conf_before
        fit_future.result()
    assert write_count > 3
    assert_at_optimum(lake)


def test_no_module_mutates_session_config():
    source_files = Path(plumbline.__file__).parent.rglob("*.py")
    lines = [
        line.strip() for path in source_files for line in path.read_text().splitlines()
    ]
    assert [
        line for line in lines if "conf.set(" in line or "conf.unset(" in line
    ] == []


def test_isolated_session_does_not_affect_shared_session(plain, tmp_path):
    isolated_session = session_with_settings(plain, {MAX_RECORDS_PER_FILE_KEY: "2"})
    df = plain.range(0, 6, 1, 1)
    rebind_to_session(isolated_session, df).filter("id >= 0").write.parquet(
        str(tmp_path / "own")
    )
    df.write.parquet(str(tmp_path / "shared"))
    assert [len(get_parquet_mtimes(tmp_path / name)) for name in ("own", "shared")] == [
        3,
        1,
    ]
    assert [
        isolated_session.conf.get(key)
        for key in (MAX_CONCURRENT_WRITERS_KEY, "spark.sql.session.timeZone")
    ] == ["0", "America/St_Johns"]
    assert (
        session_with_settings(isolated_session, {MAX_RECORDS_PER_FILE_KEY: "2"})
        is isolated_session
        and SparkSession.active() is plain
    )


def test_isolated_session_inherits_builder_only_settings(spark):
    parent_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {"spark.checkpoint.dir": "/shared"},
    )
    assert (
        session_with_settings(parent_session, {MAX_RECORDS_PER_FILE_KEY: "2"}).conf.get(
            "spark.checkpoint.dir"
        )
        == "/shared"
    )


def test_build_session_does_not_modify_active_session(spark):
    conf_before = spark.conf.getAll
    assert (
        build_session(settings={MAX_RECORDS_PER_FILE_KEY: "2"}).conf.get(
            MAX_RECORDS_PER_FILE_KEY
        )
        == "2"
    )
    assert spark.conf.getAll == conf_before
