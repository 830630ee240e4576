"""Tests that streaming jobs match the batch results regardless of arrival order or mid-batch failures."""

import os
import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from plumbline.plans.intake import MALFORMED_FILES
from plumbline.queries.equivalent_sql import sql
from plumbline.sources.tables import with_file_size
from plumbline.streaming.arrivals import PollingConfig, start, stream_table
from plumbline.streaming.comparison import SurveyComparison
from plumbline.streaming.intake import FetchRequests, PermitIngest, SurveyIngest
from plumbline.streaming.permits import ModelRefresh, MonthlyTotals
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_permit_file,
    create_duckdb_connection,
    make_df,
    get_parquet_mtimes,
    make_permit,
    make_survey_release,
    make_survey_line,
    collect_sorted_rows,
)

SINGLE_FILE_POLLING = PollingConfig(files_per_poll=1, stop_when_idle=True)


class StreamingInputs:
    """Streaming source tables that tests append to, one Parquet file per batch."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._serial = count(1)
        self.add("partition_registry", odd_tables.PARTITION_REGISTRY)

    def add(self, table_name: str, *batches: list) -> None:
        (self._folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        for rows, sequence_no in zip(batches, self._serial):
            path = self._folder / f"{table_name}.parquet" / f"{sequence_no}.parquet"
            pq.write_table(make_arrow_table(table_name, rows), path)
            os.utime(path, (sequence_no, sequence_no))

    def stream(self, table_name: str):
        return stream_table(
            self._spark, str(self._folder), table_name, SINGLE_FILE_POLLING
        )

    def assert_batch_result(self, actual_df, query_name: str) -> None:
        expected = (
            create_duckdb_connection(self._folder).sql(sql(query_name)).to_arrow_table()
        )
        assert expected.num_rows > 0
        assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


@pytest.fixture
def arrivals(spark, tmp_path) -> StreamingInputs:
    return StreamingInputs(spark, tmp_path / "input")


@pytest.fixture
def registry():
    return make_df("partition_registry", odd_tables.PARTITION_REGISTRY)


def split_randomly_in_half(rows: list) -> list[list]:
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[::2], shuffled[1::2]]


def split_survey_lines_by_release() -> list[list]:
    return [
        [
            line
            for line in odd_tables.SURVEY_LINES
            if (line[0] == "so2101c.txt") == is_late
        ]
        for is_late in (False, True)
    ]


def run_with_restart(job, *streams) -> None:
    """Fail the job after its second micro-batch is written but not committed, then restart and run it to completion."""
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.start(*streams, SINGLE_FILE_POLLING).awaitTermination()
    job.write_batch = original_write_batch
    job.start(*streams, SINGLE_FILE_POLLING).awaitTermination()


def test_late_arriving_earlier_deliveries_overwrite_their_partitions(
    lake, arrivals, registry
):
    on_time_files = [
        make_permit_file(n, f"{name}.csv", "PMT_ID\nfirst\nto arrive")
        for n, name in enumerate("abcd", 10)
    ]
    late_files = [
        make_permit_file(1, "a.csv", "PMT_ID\nsame instant"),
        make_permit_file(2, "b.csv", "", minutes=-1),
        make_permit_file(3, "c.csv", 'PMT_ID\n"', minutes=-1),
        make_permit_file(4, "d.csv", "PMT_ID\nlater", minutes=1),
    ]
    arrivals.add("permit_files", on_time_files, late_files)
    arrivals.add("permits", [])
    job = PermitIngest(lake, registry)
    deliveries_df = with_file_size(arrivals.stream("permit_files"))
    run_with_restart(job, deliveries_df)
    assert collect_sorted_rows(job.read(), "file_id", "row_no") == [
        (1, 0),
        (13, 0),
        (13, 1),
    ]
    arrivals.assert_batch_result(job.read(), "stream_permit_ingest")
    assert collect_sorted_rows(lake.quarantine(MALFORMED_FILES).read(), "file_id") == [
        (3,)
    ]

    mtimes_before = get_parquet_mtimes(lake.root)
    PermitIngest(lake, registry).start(
        deliveries_df, SINGLE_FILE_POLLING
    ).awaitTermination()
    assert get_parquet_mtimes(lake.root) == mtimes_before


def test_comparison_micro_batch_reads_only_affected_month_partitions(lake, arrivals):
    arrivals.add("permits", [make_permit(1)])
    arrivals.add(
        "survey_lines",
        make_survey_release(
            "so2101c.txt", make_survey_line(), make_survey_line(month="202102")
        ),
    )
    job = SurveyComparison(lake)
    streams = (arrivals.stream("permits"), arrivals.stream("survey_lines"))
    job.start(*streams, SINGLE_FILE_POLLING).awaitTermination()
    january_files = [
        path
        for path in get_parquet_mtimes(lake.root)
        if "permit_month_dir=202101" in str(path)
    ]
    for path in january_files:
        path.write_bytes(b"damage made up for the test")
    arrivals.add("permits", [make_permit(2, pmt_date="20210201")])
    job.start(*streams, SINGLE_FILE_POLLING).awaitTermination()
    assert len(january_files) == 2 and collect_sorted_rows(
        job.read(), "permit_month", "permits"
    ) == [("202101", 1), ("202102", 1)]


def test_survey_ingest(lake, arrivals):
    arrivals.add("survey_lines", *split_survey_lines_by_release())
    job = SurveyIngest(lake)
    run_with_restart(job, arrivals.stream("survey_lines"))
    arrivals.assert_batch_result(job.read(), "stream_survey_ingest")


def test_late_arriving_polls_update_first_seen_time(lake, arrivals, registry):
    pages = odd_tables.LISTING_PAGES
    arrivals.add("listing_pages", pages[1:10] + pages[11:], [pages[0], pages[10]])
    job = FetchRequests(lake, registry)
    run_with_restart(job, arrivals.stream("listing_pages"))
    arrivals.assert_batch_result(job.read(), "stream_published_files")


def test_model_refresh_processes_each_record_exactly_once(lake, arrivals):
    arrivals.add("permits", *split_randomly_in_half(odd_tables.PERMITS))
    job = ModelRefresh(lake)
    run_with_restart(job, arrivals.stream("permits"))
    arrivals.assert_batch_result(job.read(), "stream_model_refresh")
    for model in job.models:
        arrivals.assert_batch_result(
            job.model_table(model).read(), f"model_{model.field}"
        )


def test_monthly_totals_count_each_record_exactly_once(lake, arrivals):
    arrivals.add("permits", *split_randomly_in_half(odd_tables.PERMITS))
    job = MonthlyTotals(lake)
    run_with_restart(job, arrivals.stream("permits"))
    arrivals.assert_batch_result(job.read(), "stream_monthly_totals")


def test_survey_comparison_matches_batch_regardless_of_arrival_order(lake, arrivals):
    early_permits, late_permits = split_randomly_in_half(odd_tables.PERMITS)
    arrivals.add("permits", early_permits)
    arrivals.add("survey_lines", *split_survey_lines_by_release())
    job = SurveyComparison(lake)
    streams = (arrivals.stream("permits"), arrivals.stream("survey_lines"))
    run_with_restart(job, *streams)
    arrivals.assert_batch_result(job.read(), "stream_survey_comparison")
    arrivals.add("permits", late_permits)
    job.start(*streams, SINGLE_FILE_POLLING).awaitTermination()
    arrivals.assert_batch_result(job.read(), "stream_survey_comparison")


def test_polling_job_processes_new_files_while_running(lake, arrivals):
    assert PollingConfig() == PollingConfig(
        files_per_poll=4, interval_seconds=30, stop_when_idle=False
    )
    arrivals.add("permits")
    job = ModelRefresh(lake)
    query = job.start(arrivals.stream("permits"), PollingConfig(interval_seconds=0.2))
    try:
        query.processAllAvailable()
        assert job.read().isEmpty()
        arrivals.add("permits", [make_permit(1)])
        query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "record_id", "permit_month") == [
            (1, "202101")
        ]
    finally:
        query.stop()
