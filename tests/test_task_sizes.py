"""Tests that task count scales with input size for queries that hold nearly every row in a hash table or sort."""

import pytest
from plumbline.queries import comparison, labels, permits
from plumbline.sources import tables
from tests.support import (
    make_permit,
    get_physical_plan,
    collect_sorted_rows,
    scoped_setting,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def large_input(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(tables, "_STORED_BYTES_PER_SHUFFLE_PARTITION", 500)
    return write_tables(
        tmp_path, permits=[make_permit(n, pmt_id=f"P{n // 2}") for n in range(1000)]
    )


@pytest.fixture
def large_coded_input(tmp_path, monkeypatch) -> str:
    """Write synthetic permits and labeled examples, split evenly between new homes and shop repairs."""
    monkeypatch.setattr(tables, "_STORED_BYTES_PER_SHUFFLE_PARTITION", 300)
    labeled_examples = [
        ("new home", "New", "House", "Residential"),
        ("fix shop", "Repair", "Retail", "Commercial"),
    ]
    return write_tables(
        tmp_path,
        permits=[
            make_permit(
                n, extracted_description="", pmt_descrp=labeled_examples[n % 2][0]
            )
            for n in range(1000)
        ],
        labeled_permits=[(n, "Chicago", *labeled_examples[n % 2]) for n in range(1000)],
    )


def assert_small_tasks(spark, result_df) -> None:
    conf = result_df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    assert num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {num_partitions})" in get_physical_plan(result_df) and conf.get(
        MAX_PARTITION_BYTES_KEY
    ) == str(8 << 20)


def test_smaller_max_partition_bytes_setting_is_preserved(spark, large_input):
    with scoped_setting(spark, MAX_PARTITION_BYTES_KEY, "1m"):
        assert tables.session_with_small_tasks(spark, large_input, "permits").conf.get(
            MAX_PARTITION_BYTES_KEY
        ) == str(1 << 20)


def test_permit_profile_scales_partitions_with_input_size(spark, large_input):
    profile_df = permits.profile_permit_files(spark, large_input)
    assert_small_tasks(spark, profile_df)
    assert collect_sorted_rows(
        profile_df.filter("column_name = 'pmt_id'"), "records", "distinct_values"
    ) == [(1000, 500)]


def test_current_permit_survey_gap_scales_partitions_with_input_size(
    spark, large_input
):
    gap_df = comparison.current_permit_survey_gap(spark, large_input)
    assert_small_tasks(spark, gap_df)
    assert collect_sorted_rows(gap_df, "presence", "permits", "dwellings") == [
        ("permits_only", 500, 500)
    ]
