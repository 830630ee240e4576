"""Select delivered feed files by name and timestamp only. File content is never shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions import file_names
from plumbline.functions.cells import format_year_month
from plumbline.functions.file_names import CSV_NAME_PATTERN
from plumbline.functions.paths import base_name, join_path, parent_folder
from plumbline.operators.joins import join_lookup
from plumbline.operators.ordering import first_per_key, with_ordered_row_number
from plumbline.operators.projection import with_pushdown_barrier
from plumbline.operators.registry_keys import (
    REGISTRY_KEY,
    reconcile_keys,
    filter_unregistered,
)

RAW_FILES = "raw_files"
FILE_KEY = ["folder", "partition_key"]
FILES_PER_POLL = 4


def derive_partition_names(deliveries: DataFrame, extension: str = ".csv") -> DataFrame:
    """Derive each delivery's week, partition key and new file name. ``status`` indicates whether it was renamed."""
    file_name = F.col("file_name")
    partition_key = F.col("partition_key")
    is_renamed = F.col("week_monday").isNotNull()
    parsed = deliveries.withColumns(
        {
            "week_monday": file_names.week_monday(file_name),
            "partition_key": file_names.partition_key(file_name),
        }
    )
    return parsed.select(
        "file_id",
        F.when(is_renamed, "renamed")
        .when(partition_key.isNull(), "bad_week")
        .otherwise("unchanged")
        .alias("status"),
        "week_monday",
        "partition_key",
        F.when(is_renamed, F.concat(partition_key, F.lit(extension)))
        .otherwise(partition_key)
        .alias("new_name"),
    )


def parse_name_dates(names: DataFrame) -> DataFrame:
    """Parse the date and month from each distinct ``name`` and record which parsing rule matched."""
    name = F.col("name")
    parsed = names.distinct().select(
        name,
        file_names.archive_date_rule(name).alias("date_rule"),
        file_names.parse_archive_date(name).alias("file_date"),
    )
    return parsed.withColumn("file_month", format_year_month(F.col("file_date"), "-"))


def registry_changes(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the keys to add, remove and keep to reconcile the three release partition sets with the deliveries."""
    delivered_keys = deliveries.select(
        file_names.classify_release_name(F.col("file_name")).alias("partition_set"),
        "folder",
        F.col("file_name").alias("partition_key"),
    ).filter(F.col("partition_set").isNotNull())
    registered_keys = registry.filter(
        F.col("partition_set").isin(*file_names.RELEASE_NAME_PATTERNS)
    )
    return reconcile_keys(delivered_keys, registered_keys, REGISTRY_KEY)


def route(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each distinct release file with its partition set, whether it is new, and the set's size for its feed."""
    routed = registry_changes(deliveries, registry).filter(F.col("action") != "remove")
    set_sizes = routed.groupBy("folder", "partition_set").agg(
        F.count("*").alias("files_in_set")
    )
    return join_lookup(routed, set_sizes, ["folder", "partition_set"]).select(
        "folder",
        F.col("partition_key").alias("file_name"),
        "partition_set",
        (F.col("action") == "add").alias("is_new"),
        "files_in_set",
    )


def select_earliest_deliveries(files: DataFrame) -> DataFrame:
    """Keep the earliest delivery for each partition, breaking ties by lowest ``file_id``."""
    return first_per_key(files, FILE_KEY, "modified_at", "file_id")


def select_candidate_files(
    deliveries: DataFrame, name_pattern: str = CSV_NAME_PATTERN
) -> DataFrame:
    """Return metadata for files whose name matches ``name_pattern`` and yields a ``partition_key``."""
    file_name = F.col("file_name")
    matching_files = deliveries.filter(file_name.rlike(name_pattern)).select(
        F.lit(RAW_FILES).alias("partition_set"),
        "folder",
        file_names.partition_key(file_name).alias("partition_key"),
        "file_id",
        join_path(F.col("folder"), file_name).alias("file_path"),
        "modified_at",
        "file_size",
    )
    return with_pushdown_barrier(matching_files, "partition_key").dropna(
        subset="partition_key"
    )


def find_new_files(
    deliveries: DataFrame, registry: DataFrame, name_pattern: str = CSV_NAME_PATTERN
) -> DataFrame:
    """Return the earliest file from ``select_candidate_files`` for each unregistered partition."""
    return select_earliest_deliveries(
        filter_unregistered(select_candidate_files(deliveries, name_pattern), registry)
    )


def assign_polls(files: DataFrame, files_per_poll: int = FILES_PER_POLL) -> DataFrame:
    """Batch each folder's files into polls, oldest first, and add the 1-based ``poll_no``."""
    numbered = with_ordered_row_number(
        files, ["folder"], ["modified_at", "file_id"], "place"
    )
    return numbered.withColumn(
        "poll_no", F.floor(F.col("place") / files_per_poll) + 1
    ).drop("place")


def find_skipped_files(
    deliveries: DataFrame, name_pattern: str = CSV_NAME_PATTERN
) -> DataFrame:
    """Return the distinct file names that cannot map to a partition, each with a ``reason``."""
    file_name = F.col("file_name")
    reason = F.when(~file_name.rlike(name_pattern), "other_name").when(
        file_names.is_weekly_name(file_name)
        & file_names.week_monday(file_name).isNull(),
        "impossible_week",
    )
    classified = with_pushdown_barrier(
        deliveries.select("folder", file_name, reason.alias("reason")), "reason"
    )
    return classified.filter(F.col("reason").isNotNull()).distinct()


def select_latest_weekly_files(deliveries: DataFrame) -> DataFrame:
    """Return metadata for the latest delivery of each weekly file name in each folder."""
    weekly = deliveries.filter(
        file_names.classify_release_name(F.col("file_name")) == "weekly_files"
    )
    metadata = weekly.select("folder", "file_name", "file_id", "modified_at")
    return first_per_key(
        metadata, ["folder", "file_name"], F.desc("modified_at"), F.desc("file_id")
    )


def find_missing_weeks(permits: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find ranges of weeks with no loaded or delivered file between each feed's first and last week.

    The window input has one row per feed and week, so partition size is bounded by the date range.
    """
    path = F.col("source_file")
    loaded_files = (
        permits.select(path).distinct().select(parent_folder(path), base_name(path))
    )
    all_files = deliveries.select("folder", "file_name").union(loaded_files)
    weeks = all_files.select(
        "folder", file_names.week_monday(F.col("file_name")).alias("monday")
    )
    prev_monday = F.lag("monday").over(Window.partitionBy("folder").orderBy("monday"))
    lagged = (
        with_pushdown_barrier(weeks, "monday")
        .dropna(subset="monday")
        .distinct()
        .withColumn("before", prev_monday)
    )
    return lagged.filter(F.datediff("monday", "before") > 7).select(
        "folder",
        F.date_add("before", 7).alias("first_monday"),
        F.date_sub("monday", 7).alias("last_monday"),
        (F.datediff("monday", "before") / 7 - 1).cast("int").alias("weeks"),
    )
