"""Tests for backfilling, loading, merging and correcting stored permits."""

from pathlib import Path

import pytest

from plumbline.errors import MAX_NAMES_IN_MESSAGE, ValidationError
from plumbline.operators import estimates, permit_quality, survey
from plumbline.plans import permit_store
from plumbline.plans.backfill import WeeklyModels
from plumbline.sinks.tables import PartitionedTable
from tests.support import (
    make_permit_files_df,
    make_permit_file,
    make_df,
    get_parquet_mtimes,
    make_permit,
    make_survey_release,
    make_survey_line,
    collect_sorted_rows,
)


def week(week_number: int) -> str:
    return f"/drop/a/data-feed-2021-{week_number}.csv"


@pytest.fixture
def weekly(lake) -> permit_store.WeeklyPermits:
    store = permit_store.WeeklyPermits(lake)
    store.store(
        make_df(
            "permits",
            [make_permit(1, week(1)), make_permit(2, week(1)), make_permit(3, week(2))],
        )
    )
    return store


def test_backfill_overwrites_only_delivered_partitions(lake, weekly):
    partition_path = dict(
        collect_sorted_rows(weekly.partitions(), "source_file", "path")
    )[week(2)]
    mtimes_before = get_parquet_mtimes(partition_path)
    files_df = make_permit_files_df(
        *[
            make_permit_file(n, Path(week(n)).name, content)
            for n, content in {1: "PMT_ID\nN", 2: "PMT_ID", 3: "PMT_ID\nA\nB"}.items()
        ]
    )
    backfilled_rows = collect_sorted_rows(
        weekly.backfill(files_df), "source_file", "row_no", "pmt_id", "origin"
    )
    assert backfilled_rows == [
        (week(1), 0, "N", "replaced"),
        (week(2), 0, "P3", "kept"),
        (week(3), 0, "A", "added"),
        (week(3), 1, "B", "added"),
    ]
    assert collect_sorted_rows(
        weekly.backfill(files_df), "source_file", "row_no", "pmt_id"
    ) == [row[:3] for row in backfilled_rows]
    assert get_parquet_mtimes(partition_path) == mtimes_before != {}
    assert collect_sorted_rows(weekly.partitions(), "source_file", "rows") == [
        (week(1), 1),
        (week(2), 1),
        (week(3), 2),
    ]
    assert collect_sorted_rows(lake.merged("empty_deliveries").read()) == [(week(2), 2)]


def test_missing_and_corrupt_partitions_load_as_empty(lake, weekly, caplog):
    for path in get_parquet_mtimes(
        dict(collect_sorted_rows(weekly.partitions(), "source_file", "path"))[week(1)]
    ):
        path.write_bytes(b"damage made up for the test")
    loaded_df = weekly.load(
        make_df("source_file string", [(week(n),) for n in (1, 2, 2, 9)]), ["pmt_id"]
    )
    assert collect_sorted_rows(loaded_df) == [
        (week(1), None, False),
        (week(2), "P3", True),
        (week(9), None, False),
    ]
    assert collect_sorted_rows(lake.merged("partitions_not_found").read()) == [
        (week(1), "unreadable"),
        (week(9), "absent"),
    ]
    assert "partitions not found: 2" in caplog.text


def test_load_with_many_keys_skips_unrequested_corrupt_partition(spark, lake):
    store = permit_store.WeeklyPermits(lake)
    store.store(
        make_df(
            "permits",
            [make_permit(1, "1"), make_permit(2, "2"), make_permit(3, "unasked")],
        )
    )
    for (partition_path,) in collect_sorted_rows(
        store.partitions().filter("source_file <> '1'"), "path"
    ):
        for path in get_parquet_mtimes(partition_path):
            path.write_bytes(b"damage made up for the test")
    loaded_df = store.load(
        spark.range(100_500).selectExpr("string(id) AS source_file"), ["pmt_id"]
    )
    assert (
        collect_sorted_rows(loaded_df.filter("found")) == [("1", "P1", True)]
        and loaded_df.count() == 100_500
    )


def test_backfill_propagates_to_models_and_pairs_after_failed_update(
    lake, weekly, monkeypatch
):
    reports_df = survey.reports(
        make_df(
            "survey_lines",
            make_survey_release("so2101c.txt", make_survey_line(units="7")),
        )
    )
    models = WeeklyModels(lake)
    models.update(reports_df)
    week_2_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(lake.root).items()
        if "2021-2.csv" in str(path)
    }
    header = "PMT_DATE,PMT_UNITS,SITE_JURIS\n"
    csv_by_week = {1: header + "20210105,2,Birch", 3: header + "20210105,1,Alder"}
    weekly.apply(
        make_permit_files_df(
            *[
                make_permit_file(n, Path(week(n)).name, content)
                for n, content in csv_by_week.items()
            ]
        )
    )
    original_write = PartitionedTable.write

    def fail_on_pairs_write(table, *args, **kwargs):
        if table.name == models.pairs.name:
            raise OSError("stopped for the test")
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(PartitionedTable, "write", fail_on_pairs_write)
        models.update(reports_df)
    models.update(reports_df)
    assert collect_sorted_rows(
        models.read(), "source_file", "jurisdiction", "survey_matches", "survey_units"
    ) == [
        (week(1), "BIRCH", 0, None),
        (week(2), "ALDER", 1, 7),
        (week(3), "ALDER", 1, 7),
    ]
    row_counts = collect_sorted_rows(
        models.written(models.pairs).read(), "source_file", "rows"
    )
    assert row_counts == [(week(1), 0), (week(2), 1), (week(3), 1)]
    assert (
        len(week_2_mtimes) == 7
        and week_2_mtimes.items() < get_parquet_mtimes(lake.root).items()
    )


def test_merging_changed_file_replaces_its_previous_version(lake):
    initial_records = [
        make_permit(1, week(1), pmt_id="A"),
        make_permit(2, week(2), pmt_id="A"),
        make_permit(3, week(2), pmt_id="B"),
    ]
    updated_records = [make_permit(3, week(2), pmt_id="B", pmt_units="9")]
    for records in (initial_records, updated_records, updated_records):
        latest_df = permit_store.merge_latest_permits(lake, make_df("permits", records))
        summaries_df = permit_store.merge_permit_id_summaries(
            lake, make_df("permits", records)
        )
    assert collect_sorted_rows(
        latest_df, "pmt_id", "record_id", "pmt_units", "times_sent"
    ) == [("A", 1, "1", 1), ("B", 3, "9", 1)]
    assert set(
        collect_sorted_rows(
            estimates.distinct_permits(summaries_df), "records", "distinct_permits"
        )
    ) == {(2, 2)}


def test_load_from_uninitialized_store_finds_no_partitions(lake):
    loaded_df = permit_store.WeeklyPermits(lake).load(
        make_df("source_file string", [(week(1),)]), ["pmt_id"]
    )
    assert collect_sorted_rows(loaded_df) == [(week(1), None, False)]


def test_late_and_replayed_files_do_not_overwrite_latest_record(lake):
    newer_records = [
        make_permit(1, week(10), pmt_id="A", pmt_units=None),
        make_permit(2, week(10), pmt_id=""),
    ]
    older_records = [
        make_permit(3, week(9), pmt_id="A"),
        make_permit(4, week(9), pmt_id="A"),
        make_permit(5, week(9), pmt_id="B"),
    ]
    for records in (newer_records, older_records, newer_records + older_records):
        latest_df = permit_store.merge_latest_permits(lake, make_df("permits", records))
    assert collect_sorted_rows(
        latest_df, "pmt_id", "record_id", "pmt_units", "times_sent"
    ) == [("A", 1, None, 3), ("B", 5, "1", 1)]
    assert collect_sorted_rows(
        lake.quarantine("permits_without_id").read(), "record_id"
    ) == [(2,)]


def test_correct_permits_is_idempotent_and_reports_unmatched_corrections(lake):
    files_df = make_permit_files_df(
        make_permit_file(
            1,
            "data-feed-permit-imputations-2021-1.csv",
            "PMT_ID,PMT_UNITS\nP1,4\nSTRAY,2\nP2,NA",
        )
    )
    corrected_df = permit_store.correct_permits(
        lake, make_df("permits", [make_permit(1), make_permit(2)]), files_df
    )
    first_run_rows = collect_sorted_rows(corrected_df)
    assert collect_sorted_rows(corrected_df, "pmt_units", "units_corrected") == [
        ("1", False),
        ("4", True),
    ]
    assert (
        collect_sorted_rows(permit_store.correct_permits(lake, corrected_df, files_df))
        == first_run_rows
    )
    assert collect_sorted_rows(
        lake.merged("unmatched_corrections").read(), "pmt_id"
    ) == [("STRAY",)]


def test_strict_date_validation_error_lists_invalid_files():
    valid_records = [make_permit(1, week(1)), make_permit(2, week(1), pmt_date="")]
    assert (
        permit_quality.validate_dates(make_df("permits", valid_records), strict=True)
        .first()
        .accepted
    )
    with pytest.raises(ValidationError, match=f"dates: {week(2)}$"):
        mixed_format_records = [
            make_permit(3, week(2)),
            make_permit(4, week(2), pmt_date="1/5/2021"),
        ]
        permit_quality.validate_dates(
            make_df("permits", valid_records + mixed_format_records), strict=True
        )


def test_validation_error_truncates_message_but_retains_all_invalid_files():
    with pytest.raises(ValidationError, match="and 3 more") as exc_info:
        invalid_records = [
            make_permit(n, week(n), pmt_date="?")
            for n in range(MAX_NAMES_IN_MESSAGE + 3)
        ]
        permit_quality.validate_dates(make_df("permits", invalid_records), strict=True)
    assert exc_info.value.offenders.count() == len(invalid_records)
