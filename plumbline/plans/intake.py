"""Discover, register and ingest feed deliveries and published survey files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import file_names
from plumbline.functions.cells import format_utc_iso
from plumbline.functions.paths import join_path
from plumbline.operators import deliveries as choose
from plumbline.operators import listings
from plumbline.operators.deliveries import FILE_KEY, FILES_PER_POLL
from plumbline.operators.joins import build_pushdown_filter
from plumbline.operators.registry_keys import filter_unregistered
from plumbline.plans.registry import PartitionRegistry
from plumbline.scratch import materialize
from plumbline.session import run_concurrently
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import MergedTable, PartitionedTable
from plumbline.sources.permit_files import OpenedFiles

MALFORMED_FILES = "malformed_files"
UNREADABLE_FILES = "unreadable_files"

_OWNER_SCHEMA = "folder string, partition_key string, file_id bigint, modified_at timestamp_ntz, records bigint"


def permit_records(lake: Lake) -> PartitionedTable:
    """Return the table of ingested permit records, partitioned by folder and key."""
    return lake.partitioned("permit_records", *FILE_KEY)


def ingested_files(lake: Lake) -> MergedTable:
    """Return the metadata table for ``permit_records``: source path, size, time, header and record count per partition."""
    return lake.keyed("ingested_files", *FILE_KEY)


def partition_owners(lake: Lake) -> MergedTable:
    """Return the table mapping each partition to its source delivery, including empty and malformed ones."""
    return lake.keyed("partition_owners", *FILE_KEY)


def quarantine_malformed_files(lake: Lake, files: DataFrame) -> None:
    """Quarantine files with a non-null ``problem``, recording it as the reason."""
    path = join_path(F.col("folder"), F.col("file_name")).alias("file_path")
    rejected = files.dropna(subset="problem").select(
        "file_id", path, F.col("problem").alias("reason")
    )
    lake.set_aside(MALFORMED_FILES, rejected)


def delivery_partition_key() -> Column:
    """Derive the ``partition_key`` from a delivery's file name."""
    return file_names.partition_key(F.col("file_name")).alias("partition_key")


def route_releases(
    lake: Lake, registry: PartitionRegistry, deliveries: DataFrame
) -> DataFrame:
    """Route delivered file names to their partition sets and register the new ones."""
    routed = lake.report("routed_files", choose.route(deliveries, registry.read()))
    registry.add(
        routed.filter("is_new").withColumnRenamed("file_name", "partition_key")
    )
    return routed


def reconcile_releases(
    lake: Lake, registry: PartitionRegistry, deliveries: DataFrame
) -> DataFrame:
    """Register new release names and remove those whose files no longer exist."""
    changes = lake.report(
        "registry_changes", choose.registry_changes(deliveries, registry.read())
    )
    registry.apply(changes)
    return changes


def discover_permit_files(
    lake: Lake,
    registry: PartitionRegistry,
    deliveries: DataFrame,
    files_per_poll: int = FILES_PER_POLL,
    name_pattern: str = file_names.CSV_NAME_PATTERN,
) -> DataFrame:
    """List and register new permit files, and report skipped file names."""
    new_files, skipped_files = run_concurrently(
        lake.spark,
        lambda: materialize(
            choose.find_new_files(deliveries, registry.read(), name_pattern)
        ),
        lambda: materialize(choose.find_skipped_files(deliveries, name_pattern)),
    )
    polled = choose.assign_polls(new_files, files_per_poll).withColumn(
        "last_modified", format_utc_iso(F.col("modified_at"))
    )
    listing = polled.select(
        *FILE_KEY, "file_id", "file_path", "last_modified", "file_size", "poll_no"
    )
    skipped_counts = (
        skipped_files.filter(F.col("reason") == "other_name")
        .groupBy("folder")
        .agg(F.count("*").alias("names"))
    )
    invalid_week_files = skipped_files.filter(F.col("reason") == "impossible_week")
    discovered, *_ = run_concurrently(
        lake.spark,
        lambda: lake.report("discovered_permit_files", listing),
        lambda: lake.report("skipped_file_names", skipped_counts),
        lambda: lake.report_problems("names_with_impossible_weeks", invalid_week_files),
    )
    registry.add(new_files)
    return discovered


def discover_published_files(
    lake: Lake,
    registry: PartitionRegistry,
    pages: DataFrame,
    files_per_poll: int = FILES_PER_POLL,
) -> DataFrame:
    """List and register the new survey releases and code files on each URL's current page."""
    published = materialize(
        listings.published_files(listings.current_pages(pages)).drop("entry_type")
    )
    polled = listings.assign_polls(
        listings.unseen_files(published, registry.read()), files_per_poll
    )
    listing = polled.select(
        "url",
        "filename",
        "partition_set",
        "file_url",
        "last_modified",
        "size",
        "poll_no",
    )
    skipped_name = F.when(~F.col("is_wanted"), F.col("filename"))
    skipped_counts = published.groupBy("url").agg(
        F.count_distinct(skipped_name).alias("names")
    )
    discovered, _ = run_concurrently(
        lake.spark,
        lambda: lake.report("discovered_published_files", listing),
        lambda: lake.report("skipped_published_names", skipped_counts),
    )
    registry.add(listings.with_registry_key(discovered))
    return discovered


def _find_pending_files(
    lake: Lake,
    registry: PartitionRegistry,
    candidates: DataFrame,
    key_filter: Column,
    is_whole: bool,
) -> DataFrame:
    """Return the ``file_id`` of each partition's earliest known delivery, if it has not been ingested yet."""
    registered_elsewhere = registry.read().filter(key_filter)
    if ingested_files(lake).exists():
        registered_elsewhere = registered_elsewhere.join(
            ingested_files(lake).read().filter(key_filter), FILE_KEY, "left_anti"
        )
    arrival = F.struct("modified_at", "file_id")
    owner_arrival = F.col("owner")
    owners = (
        partition_owners(lake)
        .read(_OWNER_SCHEMA)
        .filter(key_filter)
        .select(*FILE_KEY, arrival.alias("owner"), "records")
    )
    owner_empty_and_missing = (
        F.lit(is_whole) & (F.col("records") == 0) & (arrival > owner_arrival)
    )
    with_owners = filter_unregistered(candidates, registered_elsewhere).join(
        owners, FILE_KEY, "left"
    )
    return with_owners.filter(
        owner_arrival.isNull() | (arrival < owner_arrival) | owner_empty_and_missing
    ).select("file_id")


def ingest_permit_files(
    lake: Lake,
    registry: PartitionRegistry,
    deliveries: DataFrame,
    is_whole: bool = True,
    name_pattern: str = file_names.CSV_NAME_PATTERN,
) -> PartitionedTable:
    """Load the earliest delivery of each new partition, and register the partitions that have records.

    A late-arriving earlier delivery overwrites its partition, leaving it empty if the delivery has no records.
    ``is_whole`` means ``deliveries`` is a full listing for its partitions rather than an incremental batch. In that
    case, an earliest delivery that had no records and is no longer listed (e.g. a partial upload that has since
    completed) is superseded. Unreadable files are reported and remain pending.

    Owners and unreadable files are recorded last, so files from an interrupted run remain pending for the next run.
    """
    candidates = materialize(
        choose.select_earliest_deliveries(
            choose.select_candidate_files(deliveries, name_pattern).drop("file_size")
        )
    )
    key_filter = build_pushdown_filter(candidates, *FILE_KEY)
    opened = OpenedFiles(
        deliveries,
        _find_pending_files(lake, registry, candidates, key_filter, is_whole),
    )
    if not (partition_owners(lake).exists() and opened.files.isEmpty()):
        _store_parsed_files(lake, registry, opened, key_filter)
    if "location" in deliveries.columns:
        lake.report_problems(UNREADABLE_FILES, opened.unreadable)
    return permit_records(lake)


def reload_permit_files(
    lake: Lake, deliveries: DataFrame, ingested: DataFrame
) -> DataFrame:
    """Rewrite the records of the given ``ingested`` files and return the keys of the reloaded partitions.

    Only a partition's original source delivery is used. If it is missing or unreadable, the partition is unchanged.
    """
    opened = OpenedFiles(deliveries, ingested)
    permit_records(lake).write(
        opened.records(["folder", delivery_partition_key()]), clustered=True
    )
    return opened.with_records().select("folder", delivery_partition_key())


def _store_parsed_files(
    lake: Lake, registry: PartitionRegistry, opened: OpenedFiles, key_filter: Column
) -> None:
    records_table = permit_records(lake)
    ingested_table = ingested_files(lake)
    files = opened.files.select("*", delivery_partition_key()).fillna(0, "records")
    run_concurrently(
        lake.spark,
        lambda: records_table.write(
            opened.records(["folder", delivery_partition_key()]),
            clustered=True,
            replacing=files,
        ),
        lambda: quarantine_malformed_files(lake, files),
    )
    changed = loaded = files.filter(F.col("records") > 0)
    if ingested_table.exists():
        emptied = files.filter(F.col("records") == 0).join(
            ingested_table.read().filter(key_filter), FILE_KEY, "left_semi"
        )
        changed = loaded.unionByName(emptied)
    path = join_path(F.col("folder"), F.col("file_name")).alias("file_path")
    column_count = F.size("header").alias("columns")
    ingested_table.merge(
        changed.select(
            *FILE_KEY,
            "file_id",
            path,
            "file_size",
            "modified_at",
            "records",
            column_count,
            "header"
        )
    )
    registry.add(
        loaded.withColumn("partition_set", F.lit(choose.RAW_FILES)), key_filter
    )
    partition_owners(lake).merge(
        files.select(*FILE_KEY, "file_id", "modified_at", "records")
    )
