"""Tests for sinks and the shared checkpoint directory."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plumbline import scratch
from plumbline.session import run_concurrently
from plumbline.sinks.tables import ChangeCursor, MergedTable, last_write_wins
from tests.support import make_df, get_parquet_mtimes, collect_sorted_rows

SCHEMA = "key string, n int"


def test_write_overwrites_only_partitions_present_in_input(lake):
    table = lake.partitioned("t", "key")
    table.write(make_df(SCHEMA, [("a", 1), ("a", 2), ("b", 3)]))
    mtimes_before = get_parquet_mtimes(f"{table.path}/key_dir=b")
    assert table.write(make_df(SCHEMA, [("a", 4), ("c", 5)])).rows == 2
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 3), ("c", 5)]
    assert get_parquet_mtimes(f"{table.path}/key_dir=b") == mtimes_before


def test_empty_write_overwrites_nothing_and_is_logged(lake, caplog):
    table = lake.partitioned("t", "key")
    table.write(make_df(SCHEMA, [("a", 1)]))
    table.write(make_df(SCHEMA, []))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert "replaces nothing" in caplog.text


def test_arbitrary_string_partition_keys_round_trip(lake):
    keys = [
        None,
        "",
        " ",
        "007",
        "7",
        "..",
        "../../x",
        "a=b;c/d",
        "é",
        "100%",
        "%2F",
        "/" * 100,
        "x" * 400,
        "~null",
    ]
    keys.append("__HIVE_DEFAULT_PARTITION__")
    table = lake.partitioned("t", "key")
    df = make_df(SCHEMA, [(key, n) for n, key in enumerate(keys)])
    table.write(df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_partitions(df))
        == collect_sorted_rows(df)
    )
    partition_paths = {
        Path(path) for path, in df.select(table.partition_path()).collect()
    }
    assert partition_paths == {
        path for path in Path(table.path).iterdir() if path.is_dir()
    } and len(partition_paths) == len(keys)


def test_reads_prune_unrequested_partitions(lake):
    table = lake.partitioned("t", "key")
    table.write(make_df(SCHEMA, [("a", 1), ("b", 2)]))
    for path in get_parquet_mtimes(f"{table.path}/key_dir=b"):
        path.write_bytes(b"damage made up for the test")
    assert (
        collect_sorted_rows(table.read_partitions(make_df("key string", [("a",)])))
        == collect_sorted_rows(table.read_where(key="a"))
        == [("a", 1)]
    )


def test_write_clears_replaced_partitions_with_no_new_rows(lake):
    table = lake.partitioned("t", "key")
    table.write(make_df(SCHEMA, [("/a b=c", 1), ("b", 2), ("c", 3)]))
    table.write(
        make_df(SCHEMA, [("b", 4)]),
        replacing=make_df("key string", [("/a b=c",), ("b",), ("absent",)]),
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(lake.spark.read.parquet(table.path), "key", "n")
        == [("b", 4), ("c", 3)]
    )


def test_scratch_cleanup_deletes_only_results_materialized_in_scope(spark):
    before_df = scratch.materialize(spark.range(3))
    with scratch.released_afterwards(spark):
        scoped_dfs = [
            scratch.materialize(spark.range(3)),
            *run_concurrently(spark, lambda: scratch.materialize(before_df)),
        ]
    after_df = scratch.materialize(before_df)
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (before_df, *scoped_dfs, after_df)
    ]
    assert files_exist == [True, False, False, True]


def test_table_enforces_schema(lake):
    table = lake.partitioned("t", "key")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(SCHEMA).dtypes == [("key", "string"), ("n", "int")]
    table.write(make_df(SCHEMA, []))
    with pytest.raises(ValueError, match="n:int"):
        table.write(make_df("key string, n string", [("a", "1")]))


def test_merge_upserts_rows_and_compacts_increments(spark, tmp_path):
    table = MergedTable(
        spark,
        "t",
        str(tmp_path),
        lambda write_result: None,
        last_write_wins("key"),
        max_increments=2,
    )
    for n in range(5):
        table.merge(
            make_df(SCHEMA, [("same", n), (f"own {n}", n)]),
            make_df("file string", [(f"file {n}",)]),
        )
        assert len(table.live_folders()) <= 3
    assert collect_sorted_rows(table.read()) == [
        *[(f"own {n}", n) for n in range(5)],
        ("same", 4),
    ]
    assert collect_sorted_rows(table.merged_sources()) == [
        (f"file {n}",) for n in range(5)
    ]


def test_cursor_returns_pending_changes_until_advanced_across_compactions(
    spark, tmp_path
):
    table = MergedTable(
        spark,
        "t",
        str(tmp_path),
        lambda write_result: None,
        last_write_wins("key"),
        max_increments=2,
    )
    assert not ChangeCursor(table, "prompt").is_behind
    for n in range(5):
        table.merge(make_df(SCHEMA, [("same", n), (f"own {n}", n)]))
        assert ChangeCursor(table, "prompt").is_behind
        cursor = ChangeCursor(table, "prompt")
        assert collect_sorted_rows(cursor.changes()) == [
            (f"own {n}", n),
            ("same", n),
        ] and cursor.starts_over == (n == 0)
        cursor.advance()
        if n == 0:
            ChangeCursor(table, "late").advance()
    table.merge(make_df(SCHEMA, []))
    assert not ChangeCursor(table, "prompt").is_behind

    new_stamp_cursor = ChangeCursor(table, "prompt", "another stamp")
    (tmp_path / "_cursors/prompt").write_text("damage made up for the test")
    for cursor in (
        ChangeCursor(table, "late"),
        new_stamp_cursor,
        ChangeCursor(table, "prompt"),
    ):
        assert cursor.starts_over and collect_sorted_rows(
            cursor.changes()
        ) == collect_sorted_rows(table.read())


def test_failed_merge_leaves_table_unchanged(spark, lake):
    table = lake.merged("t")
    table.replace(make_df(SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    failing_col = (
        F.when(F.col("id") == 7, F.raise_error("stopped"))
        .otherwise(F.col("id"))
        .cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(0, 8, 1, 8).select(
                F.lit("b").alias("key"), failing_col.alias("n")
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(make_df(SCHEMA, [("c", 2)]))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 1), ("c", 2)],
    )


def test_lake_prevents_path_traversal_in_table_names(lake):
    assert Path(lake.path("../x")).parent == Path(lake.root)
    with pytest.raises(ValueError):
        lake.path("..")


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_session(settings):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.get_checkpoint_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_fake_session({}))


def test_local_mode_creates_and_reuses_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_checkpoint_folder(session)
        == scratch.get_checkpoint_folder(session)
        == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()
