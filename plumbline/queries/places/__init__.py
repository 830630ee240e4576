"""Queries for permit place names that do not match the survey and are excluded from the comparison."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.models import place_rules, rules
from plumbline.models.registry import Model, ModelRegistry
from plumbline.operators import comparison, fuzzy, survey
from plumbline.scratch import materialize
from plumbline.session import run_concurrently
from plumbline.sources.tables import read_repartitioned, read_table


def _read_survey_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.survey_places(
        survey.reports(read_repartitioned(spark, data_dir, "survey_lines"))
    )


def unmatched_jurisdictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List permit jurisdictions that do not appear in the survey, with the permit count for each."""
    modelled_permits = rules.apply_default_rules(read_table(spark, data_dir, "permits"))
    return comparison.find_unmatched_jurisdictions(
        modelled_permits, _read_survey_places(spark, data_dir)
    )


def fuzzy_match_jurisdictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each permit jurisdiction to the closest survey place in its state, within an edit distance of two."""
    permit_places, survey_places = run_concurrently(
        spark,
        lambda: materialize(
            fuzzy.count_permits_by_place(
                rules.jurisdiction(read_table(spark, data_dir, "permits"))
            )
        ),
        lambda: materialize(_read_survey_places(spark, data_dir)),
    )
    return fuzzy.match_closest_places(permit_places, survey_places)
