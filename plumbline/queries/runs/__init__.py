"""Queries for output paths, run logs and transfer logs."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.models.registry import ModelRegistry, active_versions, table_name
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_table

# Output path template for each dataset in the built-in query. The dwellings dataset has no template.
TEMPLATES = {
    "cm_permit_files": "share/{filename} {partition_path}.parquet",
    "cm_models_permit_month_v0.0.2": "exports/{filename}/{partition_path}.parquet",
    "cm_models_unit_group_v0.0.2": "exports/{filename}/{partition_path}.parquet",
    "cm_models_jurisdiction_v0.0.2": "{upstream_partition_key}/{filename}/{partition_path}.parquet",
}
