"""Queries that validate, backfill and correct ingested permits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.paths import join_path
from plumbline.operators import permit_quality, survey
from plumbline.plans import permit_store
from plumbline.plans.backfill import WeeklyModels
from plumbline.scratch import materialize
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import (
    read_deliveries,
    read_repartitioned,
    read_table,
    session_with_small_tasks,
)

_MAIN_COLUMNS = ["pmt_id", "pmt_date", "pmt_units", "site_juris"]


def overwrite_permit_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write permits partitioned by week, then backfill by overwriting or adding the redelivered weeks."""
    weekly_permits = permit_store.WeeklyPermits(Lake.scratch(spark))
    weekly_permits.store(read_table(spark, data_dir, "permits"))
    return weekly_permits.backfill(read_deliveries(spark, data_dir)).select(
        "source_file", "row_no", "origin", *_MAIN_COLUMNS
    )


def propagate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write permits with their model outputs and survey matches, backfill, and recompute only the changed weeks."""
    lake = Lake.scratch(spark)
    weekly_permits = permit_store.WeeklyPermits(lake)
    weekly_models = WeeklyModels(lake)
    reports = materialize(
        survey.reports(read_repartitioned(spark, data_dir, "survey_lines")).drop(
            "other_ids"
        )
    )
    weekly_permits.store(read_table(spark, data_dir, "permits"))
    weekly_models.update(reports)
    origins = weekly_permits.apply(read_deliveries(spark, data_dir))
    weekly_models.update(reports)
    records = permit_store.with_origin(weekly_models.read(), origins).withColumnRenamed(
        "file_row_number", "row_no"
    )
    model_columns = ["permit_month", "unit_group", "jurisdiction", "permit_dwellings"]
    return records.select(
        "source_file",
        "row_no",
        "origin",
        *model_columns,
        "survey_matches",
        "survey_units"
    )


def load_permit_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write permits partitioned by week and read back the registered partitions, treating missing ones as empty."""
    weekly_permits = permit_store.WeeklyPermits(Lake.scratch(spark))
    weekly_permits.store(read_table(spark, data_dir, "permits"))
    registered_partitions = read_table(spark, data_dir, "partition_registry").filter(
        F.col("partition_set") == "weekly_files"
    )
    requests = registered_partitions.select(
        join_path(F.col("folder"), F.col("partition_key")).alias("source_file")
    ).dropna()
    records = weekly_permits.load(requests, ["record_id", "pmt_id", "pmt_date"])
    return records.select("source_file", "record_id", "found", "pmt_id", "pmt_date")


def upsert_latest_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each permit from weekly files that contain duplicates and updates."""
    return permit_store.merge_latest_permits(
        Lake.scratch(spark), read_table(spark, data_dir, "permits")
    )


def apply_permit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feeds' imputed units and issue dates to the permits."""
    permits = read_table(spark, data_dir, "permits")
    deliveries = read_table(spark, data_dir, "permit_files")
    corrected = permit_store.correct_permits(Lake.scratch(spark), permits, deliveries)
    return corrected.select(
        "record_id",
        "pmt_id",
        "pmt_units",
        "pmt_date",
        "units_corrected",
        "date_corrected",
    )


def validate_permit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly files with unparseable dates or mixed date formats."""
    return permit_quality.validate_dates(read_table(spark, data_dir, "permits"))


def profile_permit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each weekly file: missing values, distinct values and maximum length."""
    spark = session_with_small_tasks(spark, data_dir, "permits")
    return permit_quality.profile_columns(read_table(spark, data_dir, "permits"))


def preview_permit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each weekly file."""
    preview = permit_quality.preview_files(read_table(spark, data_dir, "permits"))
    return preview.select(
        "source_file", "row_no", "record_id", *_MAIN_COLUMNS, "pmt_descrp"
    )
