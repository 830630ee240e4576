"""Queries over the web directory listings where survey releases and county codes are published."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import folder_tree
from plumbline.plans import intake
from plumbline.plans.registry import PartitionRegistry
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_repartitioned, read_table


def discover_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and register new releases and county code files, each with the poll that would pick it up."""
    lake = Lake.scratch(spark)
    registry = PartitionRegistry(
        lake, read_table(spark, data_dir, "partition_registry")
    )
    return intake.discover_published_files(
        lake, registry, read_table(spark, data_dir, "listing_pages")
    )


def flatten_folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list all folders and files on each site."""
    return folder_tree.flatten(read_table(spark, data_dir, "listing_pages"))


def list_named_subfolders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect each site's four regional folders and flag any that are missing."""
    return folder_tree.inspect_named_subfolders(
        read_table(spark, data_dir, "listing_pages")
    )
