"""Classifier storage. Models are stored as a table, so they can be read, joined and compared like any other data.

The table is partitioned by feature and subset, with one partition per classifier. Each term has a row with its
``idf`` and ``coefficients`` (one per label). An additional intercept row has a null term, lists the ``labels`` and
stores the intercepts in ``coefficients``. An unfitted classifier has only the intercept row, with empty arrays.

Every row records the ``fit_id`` of the fit that produced it. Predicted labels are tagged with the same id.
"""

from plumbline.classify.features import CLASSIFIER_KEY_COLUMNS
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import MergedTable, PartitionedTable

STORED_COLUMNS = [
    *CLASSIFIER_KEY_COLUMNS,
    "term",
    "idf",
    "coefficients",
    "labels",
    "fit_id",
]


def classifier_table(lake: Lake) -> PartitionedTable:
    """Return the table that stores the lake's classifiers."""
    return lake.partitioned("classifiers", *CLASSIFIER_KEY_COLUMNS)


def fit_history_table(lake: Lake) -> MergedTable:
    """Return the lake's fit history table: one row per ``fit_id`` and classifier, with its training set size."""
    return lake.merged("classifier_fits")
