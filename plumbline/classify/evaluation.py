"""Classifier evaluation on held-out, manually labelled permits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.classify import features
from plumbline.classify.features import (
    CITY,
    CLASSIFIER_KEY_COLUMNS,
    FEATURE_LABELS,
    TRAINING_TEXT_COLUMN,
    Name,
    TrainingSets,
)
from plumbline.classify.predictions import column_names
from plumbline.classify.scoring import Classifiers
from plumbline.classify.training import fit_classifiers
from plumbline.functions.arrays import explode_mappings
from plumbline.sinks.lake import Lake

NUM_FOLDS = 3


def _predict_test_rows(
    classifiers: Classifiers, labelled_df: DataFrame, test_sets: TrainingSets
) -> DataFrame:
    """Return one row per classifier and test example, with the ``actual`` and ``predicted`` labels."""
    output_columns = column_names(test_sets)
    per_classifier = explode_mappings(
        {
            "feature": F.lit(name.feature),
            "subset": F.lit(name.subset),
            "actual": label,
            "predicted": F.col(output_columns[name]),
        }
        for name, label in test_sets.items()
    )
    scored_df = classifiers.predict(
        labelled_df.dropna(subset=TRAINING_TEXT_COLUMN),
        TRAINING_TEXT_COLUMN,
        output_columns,
    )
    return scored_df.select(*labelled_df.columns, per_classifier).dropna(
        subset="actual"
    )


def _fit_and_predict(
    labelled_df: DataFrame, training_sets: TrainingSets, test_sets: TrainingSets
) -> DataFrame:
    lake = Lake.scratch(labelled_df.sparkSession)
    fit_classifiers(lake, labelled_df, training_sets)
    return _predict_test_rows(Classifiers(lake, training_sets), labelled_df, test_sets)


def cross_validate(labelled_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return an out-of-fold prediction for every example and feature.

    ``fold`` is derived from a hash of the text, so the split is deterministic and duplicates cannot leak across folds.
    """
    fold = F.col("fold")
    folds_df = labelled_df.withColumn(
        "fold", F.pmod(F.xxhash64(TRAINING_TEXT_COLUMN), F.lit(num_folds)).cast("int")
    )
    test_folds = {
        Name(feature, f"without_fold_{fold_id}"): fold_id
        for feature in FEATURE_LABELS
        for fold_id in range(num_folds)
    }

    def label_where(condition: Column, name: Name) -> Column:
        return F.when(condition, F.col(FEATURE_LABELS[name.feature]))

    training_sets = {
        name: label_where(fold != fold_id, name) for name, fold_id in test_folds.items()
    }
    test_sets = {
        name: label_where(fold == fold_id, name) for name, fold_id in test_folds.items()
    }
    return _fit_and_predict(folds_df, training_sets, test_sets)


def evaluate_city_transfer(
    labelled_df: DataFrame, city: str = CITY, subset_column: str = "juris_name"
) -> DataFrame:
    """Fit classifiers on one city and return their predictions for the examples from all other jurisdictions."""
    training_sets = features.build_training_sets(
        subsets=[city], subset_column=subset_column
    )
    is_outside_city = ~features.in_subset(city, subset_column)
    test_sets = {
        name: F.when(is_outside_city, F.col(FEATURE_LABELS[name.feature]))
        for name in training_sets
    }
    return _fit_and_predict(labelled_df, training_sets, test_sets)


def training_accuracy(
    classifiers: Classifiers, labelled_df: DataFrame, training_sets: TrainingSets
) -> DataFrame:
    """Compute each classifier's ``accuracy`` on its own training set."""
    return accuracy(
        _predict_test_rows(classifiers, labelled_df, training_sets),
        *CLASSIFIER_KEY_COLUMNS,
    )


def accuracy(predictions_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the number of ``examples`` and the ``accuracy`` per group. Accuracy is null for unfitted classifiers."""
    is_correct = (F.col("predicted") == F.col("actual")).cast("double")
    return predictions_df.groupBy(*group_columns).agg(
        F.count("*").alias("examples"), F.avg(is_correct).alias("accuracy")
    )


def label_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute the actual, predicted and correct counts, precision and recall for each feature and label."""
    confusion_df = predictions_df.groupBy("feature", "actual", "predicted").count()
    label = F.col("label")
    is_actual = F.col("actual") == label
    is_predicted = F.col("predicted") == label

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    exploded_labels = F.explode(
        F.array_distinct(F.array_compact(F.array("actual", "predicted")))
    )
    counts_df = (
        confusion_df.withColumn("label", exploded_labels)
        .groupBy("feature", label)
        .agg(
            count_where(is_actual).alias("examples"),
            count_where(is_predicted).alias("predictions"),
            count_where(is_actual & is_predicted).alias("correct"),
        )
    )
    return counts_df.withColumns(
        {
            "precision": F.try_divide("correct", "predictions"),
            "recall": F.try_divide("correct", "examples"),
        }
    )
