"""Queries for rule-based models, their versions and version combinations."""

from pyspark.sql import DataFrame, SparkSession
from plumbline.models.registry import Model, ModelRegistry
from plumbline.operators import survey
from plumbline.plans import modelling
from plumbline.plans.registry import PartitionRegistry
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_repartitioned, read_table


def _run_default_model(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    permits = read_table(spark, data_dir, "permits")
    return modelling.run_model(
        Lake.scratch(spark), permits, ModelRegistry().model(field)
    )


def _load_active_models(spark: SparkSession, data_dir: str) -> list[Model]:
    return ModelRegistry().active(read_table(spark, data_dir, "model_versions"))


def model_permit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each permit's survey month from its date string."""
    permits = read_table(spark, data_dir, "permits")
    return modelling.run_month_model(
        Lake.scratch(spark), permits, ModelRegistry().model("permit_month")
    )


def model_unit_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each permit to a survey unit group based on its unit count."""
    return _run_default_model(spark, data_dir, "unit_group")


def model_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each permit's jurisdiction, state and geographic codes."""
    return _run_default_model(spark, data_dir, "jurisdiction")


def model_permit_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each permit's dwelling count from its units."""
    return _run_default_model(spark, data_dir, "permit_dwellings")


def run_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every active version of every rule-based model, writing each to a separate table."""
    permits = read_table(spark, data_dir, "permits")
    return modelling.run_models(
        Lake.scratch(spark), permits, _load_active_models(spark, data_dir)
    )


def sync_model_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the registry with all combinations of active model versions."""
    lake = Lake.scratch(spark)
    registry = PartitionRegistry(
        lake, read_table(spark, data_dir, "partition_registry")
    )
    return modelling.sync_combinations(
        lake, registry, _load_active_models(spark, data_dir)
    )


def combine_version_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined table for every combination of active versions and every weekly file."""
    permits = read_table(spark, data_dir, "permits")
    return modelling.refresh_version_grid(
        Lake.scratch(spark), permits, _load_active_models(spark, data_dir)
    )
