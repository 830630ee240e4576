"""Permit storage: overwritable weekly partitions and incrementally merged tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.digests import content_digest
from plumbline.functions.paths import join_path
from plumbline.models import rules
from plumbline.operators import estimates, permit_updates
from plumbline.operators.deliveries import select_latest_weekly_files
from plumbline.operators.joins import Lookup, join_lookup
from plumbline.operators.ordering import with_file_row_number
from plumbline.plans.intake import quarantine_malformed_files
from plumbline.schemas import PERMIT_RAW_COLUMNS
from plumbline.scratch import materialize
from plumbline.session import run_concurrently
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import MergeFunction, MergedTable, last_write_wins
from plumbline.sources.permit_files import OpenedFiles

_STORE_SCHEMA = "source_file string, row_no bigint, record_id bigint, " + ", ".join(
    f"{c} string" for c in PERMIT_RAW_COLUMNS
)
_STORE_COLUMNS = ["source_file", "row_no", "record_id", *PERMIT_RAW_COLUMNS]
_PARTITIONS_SCHEMA = "source_file string, path string, rows bigint, stamp bigint"


class WeeklyPermits:
    """A permit table partitioned by weekly file, with a partition metadata table.

    ``row_no`` is a record's position within its source file. Records loaded from a delivery have a null
    ``record_id``.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self.table = lake.partitioned("weekly_permits", "source_file")
        self._partitions = lake.merged(
            "weekly_partitions", last_write_wins("source_file")
        )

    def partitions(self) -> DataFrame:
        """Return each partition's ``path``, row count (``rows``) and a ``stamp`` that changes with its content."""
        return self._partitions.read(_PARTITIONS_SCHEMA)

    def store(self, permits: DataFrame) -> None:
        """Write complete weekly files, overwriting partitions with the same ``source_file``."""
        self.table.write(
            with_file_row_number(permits, "row_no").select(*_STORE_COLUMNS),
            clustered=True,
        )
        stamp = content_digest("record_id", *PERMIT_RAW_COLUMNS).alias("stamp")
        self._note(
            permits.groupBy("source_file").agg(F.count("*").alias("rows"), stamp)
        )

    def _note(self, partition_stats: DataFrame) -> None:
        self._partitions.merge(
            partition_stats.select(
                "source_file",
                self.table.partition_path().alias("path"),
                "rows",
                "stamp",
            )
        )

    def backfill(self, deliveries: DataFrame) -> DataFrame:
        """Apply the deliveries and return the full table with each partition's ``origin``."""
        origins = self.apply(deliveries)
        return with_origin(self.table.read(), origins)

    def apply(self, deliveries: DataFrame) -> DataFrame:
        """Overwrite or add a partition for each weekly file whose latest delivery is non-empty.

        Other partitions are unchanged. Returns the ``origin`` of each written partition: ``replaced`` or ``added``.
        """
        source_file = join_path(F.col("folder"), F.col("file_name")).alias(
            "source_file"
        )
        existing_partitions = self.partitions().select(
            "source_file", F.lit("replaced").alias("origin")
        )
        opened_files = OpenedFiles(deliveries, select_latest_weekly_files(deliveries))
        records = (
            opened_files.records([source_file])
            .withColumn("record_id", F.lit(None).cast("bigint"))
            .select(*_STORE_COLUMNS)
        )
        empty_files = opened_files.files.filter(F.col("records") == 0).select(
            source_file, "file_id"
        )
        run_concurrently(
            self._lake.spark,
            lambda: self.table.write(
                records,
                clustered=True,
                replacing=opened_files.with_records().select(source_file),
            ),
            lambda: quarantine_malformed_files(self._lake, opened_files.files),
            lambda: self._lake.report_problems("empty_deliveries", empty_files),
        )
        written_partitions = (
            opened_files.with_records()
            .select(source_file, "records", "file_id")
            .toDF("source_file", "rows", "stamp")
        )
        self._note(written_partitions)
        return (
            written_partitions.select("source_file")
            .join(existing_partitions, "source_file", "left")
            .fillna("added", "origin")
        )

    def load(self, requests: DataFrame, columns: list[str]) -> DataFrame:
        """Read ``columns`` from the partitions listed in ``requests.source_file``, with ``found`` set to true.

        A partition that is missing, or whose row count differs from the count at write time, is reported
        and yields a single row with ``found`` set to false. Partial partitions are never returned.
        """
        requested = materialize(requests.select("source_file").distinct())
        readable_rows = self.table.read_partitions(
            requested, _STORE_SCHEMA, skip_damaged=True
        )
        # The digest forces the validation read to decode the columns; a count alone would only read file footers.
        digest = F.bit_xor(F.xxhash64(*columns)).alias("digest")
        read_stats = readable_rows.groupBy("source_file").agg(
            F.count("*").alias("rows"), digest
        )
        valid_partitions = materialize(
            read_stats.join(self.partitions(), ["source_file", "rows"], "left_semi")
        )
        not_found = requested.join(valid_partitions, "source_file", "left_anti")
        reason = (
            F.when(F.col("rows").isNull(), "absent")
            .otherwise("unreadable")
            .alias("reason")
        )
        reasons = not_found.join(self.partitions(), "source_file", "left").select(
            "source_file", reason
        )
        self._lake.report_problems("partitions_not_found", reasons)
        found = self.table.read_partitions(valid_partitions, _STORE_SCHEMA).select(
            "source_file", *columns
        )
        return found.withColumn("found", F.lit(True)).unionByName(
            not_found.withColumn("found", F.lit(False)), allowMissingColumns=True
        )


def with_origin(df: DataFrame, origins: DataFrame) -> DataFrame:
    """Add each source file's ``origin`` from ``WeeklyPermits.apply``, defaulting to ``kept``."""
    return join_lookup(df, origins, ["source_file"], "left").fillna("kept", "origin")


def current_permits(lake: Lake) -> MergedTable:
    """Return the table holding the latest record for each permit and the number of times it was sent."""
    return lake.merged("current_permits", permit_updates.latest_per_permit)


def permit_id_summaries(lake: Lake) -> MergedTable:
    """Return the table of record counts and permit ID sketches by state and month."""
    return lake.merged("permit_id_summaries", estimates.merge_summaries)


def _merge_files(
    lake: Lake,
    table: MergedTable,
    permits: DataFrame,
    aggregate_by_file: Callable[[DataFrame], DataFrame],
    merge_fn: MergeFunction,
) -> DataFrame:
    """Merge new or changed weekly files, identified by name and digest, and return the table.

    Per-file partial aggregates are also stored separately. A merge is not reversible, so when a file changes,
    the table is rebuilt from all partial aggregates.
    """
    partial_aggregates = lake.partitioned(f"{table.name}_by_file", "source_file")
    source = F.concat_ws(" ", content_digest(*permits.columns), "source_file").alias(
        "source"
    )
    pending_files = materialize(
        table.not_yet_merged(permits.groupBy("source_file").agg(source), "source")
    )
    records = join_lookup(
        permits, pending_files.select("source_file"), ["source_file"], "left_semi"
    ).select(permits.columns)
    partial_aggregates.write(aggregate_by_file(records), replacing=pending_files)

    if (merged_files := table.merged_sources()) is not None:
        merged_files = merged_files.withColumn(
            "source_file", F.regexp_replace("source", r"\A\S+ ", "")
        )
        changed_files = pending_files.join(
            merged_files, "source_file", "left_semi"
        ).select("source_file")
        if lake.report_problems(f"files_changed_in_{table.name}", changed_files):
            all_files = merged_files.join(
                pending_files, "source_file", "left_anti"
            ).unionByName(pending_files)
            table.replace(
                merge_fn(partial_aggregates.read_partitions(all_files)),
                all_files.select("source"),
            )
            return table.read()
    table.merge(
        merge_fn(partial_aggregates.read_partitions(pending_files)),
        pending_files.select("source"),
    )
    return table.read()


def merge_latest_permits(lake: Lake, permits: DataFrame) -> DataFrame:
    """Upsert complete weekly files into the table of latest permit records and return that table.

    Files that were already merged are skipped, and a changed file replaces its previous version, so
    ``times_sent`` never counts a file twice.
    """

    def aggregate_by_file(records: DataFrame) -> DataFrame:
        lake.set_aside(
            "permits_without_id", records.filter(~permit_updates.has_permit_id())
        )
        return permit_updates.latest_per_permit(records, "source_file")

    return _merge_files(
        lake,
        current_permits(lake),
        permits,
        aggregate_by_file,
        permit_updates.latest_per_permit,
    )


def merge_permit_id_summaries(lake: Lake, permits: DataFrame) -> DataFrame:
    """Merge the latest version of each complete weekly file into the permit ID summaries and return them."""

    def aggregate_by_file(records: DataFrame) -> DataFrame:
        return estimates.permit_id_summaries(
            rules.apply_default_rules(records), "source_file"
        )

    return _merge_files(
        lake,
        permit_id_summaries(lake),
        permits,
        aggregate_by_file,
        estimates.merge_summaries,
    )


def correct_permits(lake: Lake, permits: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Write the permits with feed corrections applied, and report corrections that match no permit."""
    corrections = Lookup(permit_updates.select_latest_corrections(deliveries))
    table = lake.partitioned("corrected_permits", "source_file")
    matched_ids = (
        permits.select("pmt_id")
        .join(corrections.join_side, "pmt_id", "left_semi")
        .distinct()
    )
    run_concurrently(
        lake.spark,
        lambda: table.write(
            permit_updates.apply_corrections(permits, corrections.join_side),
            split_by="record_id",
        ),
        lambda: lake.report_problems(
            "unmatched_corrections",
            corrections.rows.join(matched_ids, "pmt_id", "left_anti"),
        ),
    )
    return table.read()
