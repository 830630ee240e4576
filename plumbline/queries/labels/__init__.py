"""Queries that classify permits by description and analyse labels and classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.classify import features, scoring
from plumbline.classify.features import CITY, GENERAL, Name, build_training_sets
from plumbline.classify.training import fit_classifiers
from plumbline.models import rules
from plumbline.operators import contingency, totals
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import (
    read_repartitioned,
    read_table,
    session_with_small_tasks,
)

_CONTINGENCY_COLUMNS = ("place", "label_category", "label_class")


def _read_labelled_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "labeled_permits")


def _read_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "permits")


def training_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution in the training set of each of the six classifiers."""
    return features.label_counts(
        features.examples(
            read_table(spark, data_dir, "labeled_permits"), build_training_sets()
        )
    )


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each classifier's vocabulary with its inverse document frequencies."""
    return features.build_vocabulary(
        features.examples(
            _read_labelled_permits(spark, data_dir), build_training_sets()
        )
    )


def score_with_stored_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the general type classifier, then score permit descriptions with the saved model."""
    lake = Lake.scratch(spark)
    classifier_name = Name("Type", GENERAL)
    fit_classifiers(
        lake,
        _read_labelled_permits(spark, data_dir),
        build_training_sets([classifier_name.feature], [classifier_name.subset]),
    )
    return scoring.score(
        lake,
        classifier_name,
        _read_permits(spark, data_dir).select("record_id", "pmt_descrp"),
        "pmt_descrp",
    )


def _count_labels_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_permits = read_table(spark, data_dir, "labeled_permits").withColumn(
        "place", F.lower("juris_name")
    )
    return contingency.count_pairs(labelled_permits, *_CONTINGENCY_COLUMNS)


def label_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate category and class for each place, with the counts expected under independence."""
    return contingency.build_contingency_table(
        _count_labels_by_place(spark, data_dir), *_CONTINGENCY_COLUMNS
    )


def label_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between category and class for each place."""
    results = contingency.independence_test(
        _count_labels_by_place(spark, data_dir), *_CONTINGENCY_COLUMNS
    )
    return results.select(
        "place",
        F.col("total").alias("examples"),
        "dof",
        "chi2",
        "p_value",
        "significant",
    )
