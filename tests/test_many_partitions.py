"""Tests for per-partition overhead and for parity between the many-partition and few-partition code paths."""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from plumbline.session import session_with_settings
from plumbline.sinks import small_partitions, tables
from plumbline.sinks.lake import Lake
from tests.folders import put
from tests.support import (
    make_df,
    get_parquet_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    scoped_setting,
    spark_jobs,
)

SCHEMA = "key string, n int"


@pytest.fixture
def one_is_many(monkeypatch):
    monkeypatch.setattr(tables, "MANY_PARTITIONS", 1)


def test_many_partitions_are_listed_by_few_tasks_and_read_once_with_default_config(
    spark, tmp_path
):
    default_session = session_with_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"}
    )
    df = default_session.range(210).selectExpr("string(id) AS key", "int(id) AS n")
    table = Lake(default_session, str(tmp_path)).partitioned("t", "key")
    tracker = spark.sparkContext.statusTracker()
    table.write(df, replacing=df)
    with spark_jobs(spark) as job_ids:
        assert table.read().sparkSession is default_session
    assert (
        sum(
            tracker.getStageInfo(stage_id).numTasks
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        <= 32
    )

    cached_df = tables.ScanCache(table).read_partitions(df)
    for path in get_parquet_mtimes(table.path):
        path.write_bytes(b"damage made up for the test")
    assert collect_sorted_rows(cached_df) == collect_sorted_rows(df)


@pytest.fixture
def scanned(monkeypatch) -> list[str]:
    """Record the partition directories that the driver looks up for a scan."""

    def spy_read_folders(table, folders, *args):
        scanned_folders.extend(f"{table.name}/{folder}" for folder in folders)
        return original_read_folders(table, folders, *args)

    scanned_folders = []
    original_read_folders = tables.PartitionedTable.read_folders
    monkeypatch.setattr(tables.PartitionedTable, "read_folders", spy_read_folders)
    return scanned_folders


@pytest.mark.parametrize("small_file_bytes", [1 << 20, 5000, 0])
def test_tasks_load_partitions_from_either_writer_and_fall_back_to_scan_for_large_files(
    lake, monkeypatch, one_is_many, scanned, small_file_bytes
):
    monkeypatch.setattr(small_partitions, "SMALL_FILE_BYTES", small_file_bytes)
    schema = f"{SCHEMA}, cells map<string,string>"
    table = lake.partitioned("a table", "key")
    table.write(
        make_df(
            schema,
            [("by spark", 1, {"a": None}), ("emptied", 2, {}), ("other", 3, None)],
        )
    )
    edge_case_rows = [
        (key, 4, {"a": key}) for key in (None, "", " ", "a=b;c/d", "é", "%2F")
    ]
    added_df = make_df(
        schema, edge_case_rows + [("large", n, None) for n in range(3000)]
    )
    table.write(
        added_df,
        replacing=added_df.select("key").union(make_df("key string", [("emptied",)])),
    )
    expected_df = table.read().filter("key IS DISTINCT FROM 'other'")
    requested_keys_df = expected_df.select("key").union(
        make_df("key string", [("emptied",), ("absent",)])
    )

    loaded_df = tables.ScanCache(table).read_partitions(requested_keys_df)
    assert scanned == ["a table/key_dir=emptied"]
    assert loaded_df.schema == expected_df.schema and collect_sorted_rows(
        loaded_df
    ) == collect_sorted_rows(expected_df)
    assert any("key_dir=large" in path for path in loaded_df.inputFiles()) == (
        small_file_bytes < 1 << 20
    )
    assert collect_sorted_rows(table.snapshot()) == collect_sorted_rows(table.read())


def test_new_partition_requires_one_driver_rename_and_no_scan(
    lake, monkeypatch, one_is_many, scanned
):
    def spy_rename(*paths):
        rename_calls.append(paths)
        original_rename(*paths)

    rename_calls = []
    original_rename = os.rename
    table = lake.partitioned("t", "key")
    table.write(make_df(SCHEMA, [("earlier", 0)]))
    monkeypatch.setattr(os, "rename", spy_rename)
    df = make_df(SCHEMA, [(f"k{n}", n) for n in range(5)])
    table.write(df, replacing=df)
    assert (len(rename_calls), scanned, table.read().count()) == (5, [], 6)


def test_single_write_adds_overwrites_and_truncates_partitions_with_arbitrary_keys(
    lake, one_is_many
):
    schema = f"{SCHEMA}, cells map<string,string>"
    table = lake.partitioned("a table", "key")
    table.write(
        make_df(schema, [("kept", 1, {}), ("replaced", 2, {}), ("emptied", 3, {})])
    )
    initial_mtimes = get_parquet_mtimes(f"{table.path}/key_dir=kept")
    keys = [
        "replaced",
        None,
        "",
        " ",
        "..",
        "../../x",
        "a=b;c/d",
        "é",
        "100%",
        "%2F",
        "x" * 400,
    ]
    df = make_df(
        schema, [(key, n, {"a": key} if n else None) for key in keys for n in range(3)]
    )
    with scoped_setting(
        lake.spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"
    ):
        write_result = table.write(
            df, replacing=make_df("key string", [(key,) for key in [*keys, "emptied"]])
        )
    assert write_result.rows == 3 * len(keys) == table.read().count() - 1
    assert collect_sorted_rows(table.read_partitions(df)) == collect_sorted_rows(df)
    assert get_parquet_mtimes(f"{table.path}/key_dir=kept") == initial_mtimes
    assert list(Path(table.path, "_staging").iterdir()) == []


def test_task_retries_and_failed_writes_add_no_extra_rows(spark, lake, one_is_many):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    df = spark.range(0, 90, 1, 3).selectExpr("string(id % 2) AS key", "int(id) AS n")
    table = lake.partitioned("t", "key")
    failing_df = df.withColumn(
        "n", F.when(F.col("n") == 89, F.raise_error("stopped")).otherwise(F.col("n"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df, clustered=True, replacing=df)
    assert table.read().count() == 0
    assert (
        table.write(
            df.mapInArrow(fail_first_attempt, SCHEMA), clustered=True, replacing=df
        ).rows
        == 90
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_added_partitions_match_spark_bucket_assignment(lake, one_is_many):
    table = lake.bucketed("t", "key", block=F.col("n").cast("bigint"))
    table.write(
        make_df(SCHEMA, [(key, n) for key in ("kept", "replaced") for n in range(12)])
    )
    df = make_df(SCHEMA, [(key, n) for key in ("added", "replaced") for n in range(12)])
    table.write(df, replacing=df)
    block_counts_df = table.read_in_buckets().groupBy("block").count()
    assert "Exchange" not in get_physical_plan(block_counts_df) and collect_sorted_rows(
        block_counts_df
    ) == [(n, 3) for n in range(12)]
