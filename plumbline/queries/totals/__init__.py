"""Queries for permit totals and estimates."""

from pyspark.sql import DataFrame, SparkSession
from plumbline.models import rules
from plumbline.operators import estimates, late_permits, totals
from plumbline.plans import permit_store, survey_store
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_repartitioned, read_table


def _read_modelled_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.apply_default_rules(read_table(spark, data_dir, "permits"))


def monthly_permit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate permits, dwellings and value to the survey's grain: place, month and unit group."""
    return totals.compute_monthly_totals(_read_modelled_permits(spark, data_dir))


def permit_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's lag between the permit date and arrival in the weekly feed."""
    return totals.compute_reporting_lag(_read_modelled_permits(spark, data_dir))


def monthly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly running totals for each state and month, to show when a month is complete."""
    return totals.compute_weekly_running_totals(_read_modelled_permits(spark, data_dir))


def late_permit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's final monthly totals, accounting for late-arriving permits."""
    return late_permits.estimate_final_totals(_read_modelled_permits(spark, data_dir))


def permits_in_survey_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish permit totals as monthly text files that are drop-in replacements for survey releases."""
    lake = Lake.scratch(spark)
    return survey_store.publish_permit_totals(
        lake, _read_modelled_permits(spark, data_dir), lake.path("releases")
    )


def approx_distinct_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct permit counts by state and month from stored, incrementally merged sketches."""
    permits = read_table(spark, data_dir, "permits")
    return estimates.distinct_permits(
        permit_store.merge_permit_id_summaries(Lake.scratch(spark), permits)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of permit values to help detect outliers."""
    return estimates.estimate_value_quantiles(_read_modelled_permits(spark, data_dir))
