"""Queries over the files delivered by permit feeds."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import deliveries
from plumbline.plans import intake
from plumbline.plans.registry import PartitionRegistry
from plumbline.schemas import PERMIT_RAW_COLUMNS
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import read_deliveries, read_table, with_file_size

_COPY_COLUMNS = ("dest_name", "size_bytes", "sha256")


def route_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered files by name as weekly, imputation or issued-date files, and register the new ones."""
    lake = Lake.scratch(spark)
    registry = PartitionRegistry(
        lake, read_table(spark, data_dir, "partition_registry")
    )
    return intake.route_releases(
        lake, registry, read_table(spark, data_dir, "permit_files")
    )


def reconcile_file_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with the feeds: add new files and remove those that no longer exist."""
    lake = Lake.scratch(spark)
    registry = PartitionRegistry(
        lake, read_table(spark, data_dir, "partition_registry")
    )
    return intake.reconcile_releases(
        lake, registry, read_table(spark, data_dir, "permit_files")
    )


def discover_permit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and register new permit files, each with the poll that would pick it up."""
    lake = Lake.scratch(spark)
    registry = PartitionRegistry(
        lake, read_table(spark, data_dir, "partition_registry")
    )
    return intake.discover_permit_files(
        lake, registry, with_file_size(read_table(spark, data_dir, "permit_files"))
    )


def ingest_permit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new permit files into a partitioned table, keeping values as strings and adding row numbers."""
    lake = Lake.scratch(spark)
    registry = PartitionRegistry(
        lake, read_table(spark, data_dir, "partition_registry")
    )
    table = intake.ingest_permit_files(lake, registry, read_deliveries(spark, data_dir))
    return table.read().select(*deliveries.FILE_KEY, "row_no", *PERMIT_RAW_COLUMNS)


def rename_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each weekly file's partition name from the Monday of its ISO week."""
    return deliveries.derive_partition_names(
        read_table(spark, data_dir, "permit_files")
    )


def file_name_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day and month from archived file names and partition keys."""
    file_names = read_table(spark, data_dir, "permit_files").select("file_name")
    partition_keys = read_table(spark, data_dir, "partition_registry").select(
        "partition_key"
    )
    return deliveries.parse_name_dates(file_names.union(partition_keys).toDF("name"))


def missing_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weeks missing from each feed so that they can be backfilled."""
    return deliveries.find_missing_weeks(
        read_table(spark, data_dir, "permits"),
        read_table(spark, data_dir, "permit_files"),
    )
