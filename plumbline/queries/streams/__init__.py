"""Queries that run the streaming jobs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from plumbline.operators.deliveries import FILE_KEY
from plumbline.operators.survey import LONG_COLUMNS
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_repartitioned, read_table, with_file_size
from plumbline.streaming.arrivals import CATCH_UP_POLLING, stream_table
from plumbline.streaming.comparison import SurveyComparison
from plumbline.streaming.intake import FetchRequests, PermitIngest, SurveyIngest
from plumbline.streaming.permits import ModelRefresh, MonthlyTotals, PermitLabels
from plumbline.streaming.refresh import ContinuousRefresh


def _stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, data_dir, name, CATCH_UP_POLLING)


def stream_permit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new permit file once, as it arrives."""
    job = PermitIngest(
        Lake.scratch(spark), read_table(spark, data_dir, "partition_registry")
    )
    job.start(
        with_file_size(_stream_input(spark, data_dir, "permit_files")), CATCH_UP_POLLING
    ).awaitTermination()
    permit_columns = [
        "pmt_id",
        "pmt_date",
        "pmt_units",
        "site_juris",
        "site_state",
        "pmt_descrp",
    ]
    return job.read().select(*FILE_KEY, "row_no", "file_id", *permit_columns)


def stream_survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest survey releases into the long-format table as they are published, regardless of layout."""
    job = SurveyIngest(Lake.scratch(spark))
    job.start(
        _stream_input(spark, data_dir, "survey_lines"), CATCH_UP_POLLING
    ).awaitTermination()
    return job.read().select(*LONG_COLUMNS)


def stream_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polled directory listings and emit one fetch request for each new file."""
    job = FetchRequests(
        Lake.scratch(spark), read_table(spark, data_dir, "partition_registry")
    )
    job.start(
        _stream_input(spark, data_dir, "listing_pages"), CATCH_UP_POLLING
    ).awaitTermination()
    return job.read()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four rule-based models and their combined table as records arrive."""
    job = ModelRefresh(Lake.scratch(spark))
    job.start(
        _stream_input(spark, data_dir, "permits"), CATCH_UP_POLLING
    ).awaitTermination()
    place_columns = ["jurisdiction", "state", "state_fips", "county_fips"]
    return job.read().select(
        "record_id",
        "source_file",
        "permit_month",
        "unit_group",
        "permit_dwellings",
        *place_columns
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly totals as permits arrive, with no cutoff for late data."""
    job = MonthlyTotals(Lake.scratch(spark))
    job.start(
        _stream_input(spark, data_dir, "permits"), CATCH_UP_POLLING
    ).awaitTermination()
    return job.read()


def stream_survey_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the comparison as permits and survey releases arrive, in either order."""
    job = SurveyComparison(Lake.scratch(spark))
    permits = _stream_input(spark, data_dir, "permits")
    survey_lines = _stream_input(spark, data_dir, "survey_lines")
    job.start(permits, survey_lines, CATCH_UP_POLLING).awaitTermination()
    return job.read()
