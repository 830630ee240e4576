"""Reconciliation of keys against the partition registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_KEY = ["partition_set", "folder", "partition_key"]


def filter_unregistered(keys_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the rows whose ``REGISTRY_KEY`` is not in the registry."""
    return keys_df.join(registry_df, REGISTRY_KEY, "left_anti")


def reconcile_keys(
    desired_df: DataFrame, registered_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per desired or registered key, with the ``action`` needed to sync the registry.

    The action is ``add``, ``remove`` or ``keep``; ``first_registered`` is the earliest registration time of
    an existing key. A single aggregation deduplicates and matches both sides, including null keys.
    """
    combined_df = desired_df.select(*keys, F.lit(True).alias("is_wanted")).unionByName(
        registered_df.select(*keys, F.lit(False).alias("is_wanted"), "registered_at"),
        allowMissingColumns=True,
    )
    action = (
        F.when(F.bool_and("is_wanted"), "add")
        .when(F.bool_or("is_wanted"), "keep")
        .otherwise("remove")
    )
    return combined_df.groupBy(*keys).agg(
        action.alias("action"), F.min("registered_at").alias("first_registered")
    )
