"""Queries that compare permits with the survey."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.models import rules
from plumbline.operators import comparison, permit_updates, survey
from plumbline.operators.joins import Lookup
from plumbline.plans import modelling
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import (
    read_repartitioned,
    read_table,
    session_with_small_tasks,
)


def compare_permits_with_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each permit to the units reported in any release for its place, month and unit group."""
    reports = survey.reports(read_repartitioned(spark, data_dir, "survey_lines"))
    return modelling.compare_with_survey(
        Lake.scratch(spark), read_table(spark, data_dir, "permits"), reports
    )


def permit_survey_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare permit dwellings with survey units for every place, month and unit group in either source."""
    survey_counts = survey.compute_current_counts(
        read_repartitioned(spark, data_dir, "survey_lines")
    )
    return comparison.gap(
        rules.apply_default_rules(read_table(spark, data_dir, "permits")), survey_counts
    )


def survey_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's surveyed construction that is in places covered by the feeds."""
    return comparison.coverage(permit_survey_gap(spark, data_dir))


def current_permit_survey_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permit-survey gap after deduplicating permits and applying feed corrections."""
    spark = session_with_small_tasks(
        spark, data_dir, "permits", "permit_files", "survey_lines"
    )
    deduplicated_permits = permit_updates.deduplicate_permits(
        read_table(spark, data_dir, "permits")
    )
    corrections = Lookup(
        permit_updates.select_latest_corrections(
            read_table(spark, data_dir, "permit_files")
        )
    )
    survey_counts = survey.compute_current_counts(
        read_repartitioned(spark, data_dir, "survey_lines")
    )
    return comparison.gap(
        rules.apply_default_rules(
            permit_updates.apply_corrections(
                deduplicated_permits, corrections.join_side
            )
        ),
        survey_counts,
    )


def survey_nonresponse_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use permit dwellings to estimate the months or values that a surveyed place did not report."""
    return comparison.estimate_nonresponse(permit_survey_gap(spark, data_dir))
