"""Queries over monthly survey releases and county codes."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import survey
from plumbline.plans import survey_store
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_repartitioned, read_table


def ingest_survey_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide monthly releases by unit group and measure, and load them into one long-format table."""
    table = survey_store.ingest_releases(
        Lake.scratch(spark), read_repartitioned(spark, data_dir, "survey_lines")
    )
    return table.read().select(*survey.LONG_COLUMNS)


def ingest_county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-delimited county code files, keeping the codes as strings."""
    files = read_table(spark, data_dir, "county_code_files")
    return survey_store.ingest_county_codes(Lake.scratch(spark), files).read()


def survey_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each release's ID column names from its two header lines."""
    return survey_store.extract_id_column_names(
        Lake.scratch(spark), read_table(spark, data_dir, "survey_lines")
    )


def validate_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each release's header, column count and lines before ingestion."""
    return survey.validate_files(read_table(spark, data_dir, "survey_lines"))


def pivot_survey_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot buildings, units and value into columns, and flag places duplicated within a release."""
    return survey.pivot_measures(
        survey.reports(read_repartitioned(spark, data_dir, "survey_lines"))
    )


def merge_survey_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all releases into one table of numeric measures, keeping the latest report for each place and month."""
    return survey_store.merge_releases(
        Lake.scratch(spark), read_repartitioned(spark, data_dir, "survey_lines")
    )


def survey_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current survey counts by county, state and country."""
    return survey.rollup_by_geography(
        survey.compute_current_counts(
            read_repartitioned(spark, data_dir, "survey_lines")
        )
    )
