"""Training sets, vocabularies and TF-IDF weights as DataFrames.

The training sets of multiple classifiers share one DataFrame, keyed by ``feature`` and ``subset``, so
they can all be processed in a single pass.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from plumbline.functions.arrays import explode_mappings
from plumbline.functions.text import terms

# Maps each prediction target to its label column in the manually labelled permits.
FEATURE_LABELS = {
    "Category": "label_category",
    "Type": "label_type",
    "Class": "label_class",
}

# Names of the two training subsets: a single city's permits, and all permits.
CITY, GENERAL = "Chicago", "None"

CLASSIFIER_KEY_COLUMNS = ["feature", "subset"]
TRAINING_TEXT_COLUMN = "description_processed"


class Name(NamedTuple):
    """Identifies a classifier by its prediction target and training subset."""

    feature: str
    subset: str


# Maps each classifier to a label expression that is null for rows outside its training set.
TrainingSets = Mapping[Name, Column]


def in_subset(subset: str, subset_column: str | None) -> Column:
    """Return a predicate for subset membership, matching ``subset_column`` to ``subset`` case-insensitively."""
    if subset == GENERAL:
        return F.lit(True)
    if not subset_column:
        raise ValueError(f"subset {subset!r} is given without the column to find it in")
    return F.lower(subset_column).eqNullSafe(subset.lower())


def build_training_sets(
    features: Iterable[str] = tuple(FEATURE_LABELS),
    subsets: Sequence[str] = (CITY, GENERAL),
    subset_column: str | None = "juris_name",
) -> TrainingSets:
    """Build one training set for each combination of feature and subset."""
    return {
        Name(feature, subset): F.when(
            in_subset(subset, subset_column), F.col(FEATURE_LABELS[feature])
        )
        for feature in features
        for subset in subsets
    }


def examples(
    labelled_df: DataFrame,
    training_sets: TrainingSets,
    text: str = TRAINING_TEXT_COLUMN,
) -> DataFrame:
    """Return the ``label`` and ``terms`` of each example with non-null text, once per classifier trained on it."""
    per_classifier = explode_mappings(
        {"feature": F.lit(name.feature), "subset": F.lit(name.subset), "label": label}
        for name, label in training_sets.items()
    )
    tokenized_df = labelled_df.filter(F.col(text).isNotNull()).withColumn(
        "terms", terms(F.col(text))
    )
    return tokenized_df.select(per_classifier, "terms").dropna(subset="label")


def distinct_examples(training: DataFrame) -> DataFrame:
    """Deduplicate each classifier's examples by label and terms, recording the row count in ``copies``."""
    return training.groupBy(*CLASSIFIER_KEY_COLUMNS, "label", "terms").agg(
        F.count("*").alias("copies")
    )


def label_counts(training: DataFrame) -> DataFrame:
    """Count the ``examples`` per classifier and label, and compute each label's ``share`` of the training set."""
    counts_df = training.groupBy(*CLASSIFIER_KEY_COLUMNS, "label").agg(
        F.count("*").alias("examples")
    )
    return counts_df.withColumn(
        "share",
        F.col("examples")
        / F.sum("examples").over(Window.partitionBy(*CLASSIFIER_KEY_COLUMNS)),
    )


def build_vocabulary(training: DataFrame) -> DataFrame:
    """Return each classifier's terms with their document frequency (``examples``) and smoothed ``idf``."""
    return term_statistics(training.withColumn("copies", F.lit(1))).drop("presence")


def term_statistics(training: DataFrame) -> DataFrame:
    """Return the ``build_vocabulary`` columns plus ``presence``, the sum of 1 / length over examples with the term.

    Examples are weighted by ``copies``. Presence is in integer millionths, so it is independent of summation order.
    """
    row_counts_df = training.groupBy(*CLASSIFIER_KEY_COLUMNS).agg(
        F.sum("copies").alias("training_rows")
    )
    weighted_df = training.withColumn(
        "share", F.expr("copies * (1000000 div greatest(size(terms), 1))")
    )
    exploded_df = weighted_df.select(
        *CLASSIFIER_KEY_COLUMNS,
        "copies",
        "share",
        F.explode(F.array_distinct("terms")).alias("term"),
    )
    counts_df = exploded_df.groupBy(*CLASSIFIER_KEY_COLUMNS, "term").agg(
        F.sum("copies").alias("examples"), F.sum("share").alias("presence")
    )
    idf = 1 + F.ln((1 + F.col("training_rows")) / (1 + F.col("examples")))
    # The broadcast side has one row per classifier.
    return (
        counts_df.join(F.broadcast(row_counts_df), CLASSIFIER_KEY_COLUMNS)
        .withColumn("idf", idf)
        .drop("training_rows")
    )


def extract_terms(df: DataFrame, text: str) -> Column:
    """Tokenize a text column into terms. An array column is assumed to be tokenized already."""
    return (
        F.col(text)
        if isinstance(df.schema[text].dataType, ArrayType)
        else terms(F.col(text))
    )


def compute_tfidf_weights(
    texts_df: DataFrame,
    key_columns: Sequence[str],
    text: str,
    vocabulary_df: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``occurrences`` and L2-normalized TF-IDF ``weight`` of each text's terms, using a join.

    ``key_columns`` identify a text. ``vocabulary_df`` has ``term`` and ``idf`` columns; if it holds multiple
    vocabularies, ``per`` lists the columns that identify each one. Out-of-vocabulary terms get a null weight,
    and a text without terms yields one row with a null term.
    """
    counts_df = (
        texts_df.select(
            *key_columns, F.explode_outer(extract_terms(texts_df, text)).alias("term")
        )
        .groupBy(*key_columns, "term")
        .agg(F.count("*").cast("int").alias("occurrences"))
    )
    tfidf = F.col("occurrences") * F.col("idf")
    l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*key_columns, *per)))
    return counts_df.join(vocabulary_df, "term", "left").withColumn(
        "weight", tfidf / l2_norm
    )
