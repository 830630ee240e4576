"""Tests that skew-handling operators return exact results and produce the expected physical plans."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from plumbline.operators import comparison, deliveries, joins, survey
from plumbline.operators.joins import (
    Lookup,
    collect_if_small,
    join_null_safe,
    filter_by_keys,
)
from plumbline.operators.ordering import (
    with_range_bucket,
    with_file_row_number,
    with_lag,
)
from plumbline.queries.catalogue import all_queries
from plumbline.scratch import materialize
from tests.support import (
    make_df,
    get_physical_plan,
    make_survey_release,
    make_survey_line,
    collect_sorted_rows,
    scoped_setting,
)


def test_file_row_numbers_are_exact_for_skewed_ids():
    rng = random.Random(1)
    ids = {
        *range(65_000, 66_000),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
        -(2**63),
        2**63 - 1,
    }
    records = [(rng.choice("aaaabc"), record_id) for record_id in sorted(ids)]
    ids_by_file = defaultdict(list)
    for file_name, record_id in records:
        ids_by_file[file_name].append(record_id)
    expected = sorted(
        (file_name, record_id, n)
        for file_name in ids_by_file
        for n, record_id in enumerate(ids_by_file[file_name])
    )
    rng.shuffle(records)
    assert (
        collect_sorted_rows(
            with_file_row_number(
                make_df("source_file string, record_id bigint", records).repartition(5),
                "n",
            )
        )
        == expected
    )


def test_lag_crosses_bucket_boundaries():
    times_by_key = {"a": [1, 2, 15, 40, 41], "b": [17]}
    df = make_df(
        "key string, time int",
        [(key, time) for key in times_by_key for time in times_by_key[key]],
    )
    lagged_df = with_lag(
        df, ["key"], ["time"], F.floor(F.col("time") / 10), "time", "before"
    )
    assert collect_sorted_rows(lagged_df) == [
        (key, *pair)
        for key in times_by_key
        for pair in zip(times_by_key[key], [None, *times_by_key[key]])
    ]


def test_poll_assignment_splits_same_timestamp_backfill_across_tasks(spark):
    files_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id < 27000, 'backfilled', 'other') AS folder",
        "timestamp_ntz'2021-03-01' AS modified_at",
        "id AS file_id",
    )
    # AQE would otherwise coalesce range partitions this small.
    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        bucket_counts_df = (
            with_range_bucket(files_df, *files_df.columns).groupBy("range_no").count()
        )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 6000
    assert collect_sorted_rows(
        deliveries.assign_polls(files_df), "file_id", "poll_no"
    ) == [(n, n % 27_000 // 4 + 1) for n in range(30_000)]


@pytest.mark.parametrize("hinted_keys", [100, 1])
def test_filter_by_keys_returns_same_rows_with_and_without_pushdown(
    monkeypatch, hinted_keys
):
    monkeypatch.setattr(joins, "HINTED_KEYS", hinted_keys)
    df = make_df("key string", [("a",), ("a",), ("it's é",), ("c",), (None,)])
    keys_df = make_df("key string", [("a",), ("a",), ("it's é",), ("absent",), (None,)])
    prefiltered_df = df.filter(joins.build_pushdown_filter(keys_df, "key"))
    assert collect_sorted_rows(filter_by_keys(prefiltered_df, keys_df, "key")) == [
        ("a",),
        ("a",),
        ("it's é",),
    ]
    assert prefiltered_df.count() == (3 if hinted_keys == 100 else 5)


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


def test_null_safe_join_matches_null_keys():
    joined_df = join_null_safe(
        make_df("k string, a int", [(None, 1), ("x", 2)]),
        make_df("k string, b int", [(None, 3)]),
        ["k"],
        "left",
    )
    assert collect_sorted_rows(joined_df) == [(None, 1, 3), ("x", 2, None)]


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" in get_physical_plan(
            spark.range(10).join(Lookup(spark.range(100), 10_000).join_side, "id")
        )
        assert "Broadcast" not in get_physical_plan(
            spark.range(10).join(Lookup(spark.range(100), 1_000).join_side, "id")
        )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    with (
        scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        scoped_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        scoped_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        joined_df = skewed_df.join(
            Lookup(skewed_df.groupBy("key").count(), 0).join_side, "key", "left"
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("rename_weekly_files", 0),
        ("monthly_permit_totals", 1),
        ("preview_permit_files", 1),
        ("approx_value_quantiles", 1),
        ("validate_permit_dates", 2),
        ("profile_permit_files", 2),
    ],
)
def test_query_plan_has_single_scan_and_expected_shuffle_count(
    spark, data_dir, name, shuffles
):
    plan = get_physical_plan(all_queries()[name](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_file_name_queries_prune_content_column(spark, data_dir):
    for name in ("rename_weekly_files", "file_name_dates", "missing_weekly_files"):
        assert "content" not in get_physical_plan(all_queries()[name](spark, data_dir))


def test_write_splits_skewed_partition_across_tasks(spark, lake):
    file_name_col = F.when(F.col("id") < 100_000, "hot").otherwise(
        F.floor(F.col("id") / 20_000).cast("string")
    )
    table = lake.partitioned("t", "source_file")
    skewed_df = spark.range(0, 300_000, 1, 1).select(
        F.col("id").alias("record_id"), file_name_col.alias("source_file")
    )
    table.write(skewed_df, split_by="record_id")
    rows_per_file_df = (
        spark.read.parquet(table.path).groupBy("_metadata.file_path").count()
    )
    assert rows_per_file_df.agg(
        F.sum("count"), F.max("count") < 50_000, F.count("*") < 30
    ).first() == (300_000, True, True)


def test_permit_survey_join_splits_skewed_jurisdiction(spark):
    lines = make_survey_release(
        "so2101c.txt", *[make_survey_line(f"P{n}") for n in range(300)]
    )
    reports_df = materialize(survey.reports(make_df("survey_lines", lines)))
    permits_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "concat('P', if(id % 3 > 0, 0, id % 300)) AS jurisdiction",
        "'202101' AS permit_month",
        "'01' AS state_fips",
        "'' AS county_fips",
        "'1_unit' AS unit_group",
    )
    with (
        scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        scoped_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        scoped_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        pairs_df = comparison.pairs(permits_df, reports_df).select("id", "line_no")
        assert sorted(pairs_df.collect()) == [
            (n, 3 + (0 if n % 3 else n % 300)) for n in range(60_000)
        ]
        assert "skew=true" in get_physical_plan(pairs_df)


def test_layout_detection_sorts_only_first_lines_of_each_release():
    lines_df = materialize(
        make_df("survey_lines", make_survey_release("so2101c.txt", make_survey_line()))
    )
    plan = get_physical_plan(survey.layouts(lines_df))
    per_file_plan, _, per_line_plan = plan.partition("HashAggregate")
    assert (
        "Sort" in per_file_plan
        and "Scan" in per_line_plan
        and "Sort" not in per_line_plan
        and "Join" not in plan
    )
