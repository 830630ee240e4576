"""Continuous, incremental refresh of all tables as files arrive."""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.plans import intake
from plumbline.plans.refresh import UNREADABLE, Extras, Refresh
from plumbline.scratch import materialize, released_afterwards
from plumbline.session import rebind_to_session
from plumbline.sinks.lake import Lake
from plumbline.sources.by_path import refresh_listing
from plumbline.sources.inputs import RAW_FOLDERS, ArrivedInputs, RawInputs
from plumbline.streaming.arrivals import (
    PollingConfig,
    start,
    stream_changes,
    stream_table,
)
from plumbline.streaming.folder_source import WatchedFolder

_QUERY_NAME = "continuous_refresh"


class ContinuousRefresh:
    """Runs the refresh stages on each micro-batch of permit files, survey releases, code files and listing pages.

    It writes the same tables and lineage metadata as a batch refresh, so either mode can resume from the other.
    All sources run in one query, which gives each table a single writer.

    For raw files, only the names are streamed, on creation, modification or deletion. Each micro-batch selects and
    reads files as a batch refresh does, so both produce the same tables. Stages with no new input are skipped.
    Unreadable files are retried in every micro-batch and idle retry until they are loaded or deleted.
    """

    def __init__(self, lake: Lake, inputs: RawInputs, extras: Extras = Extras()):
        self._lake = lake
        self._inputs = inputs
        self._extras = extras
        self._folders = [name for name in RAW_FOLDERS if not inputs.has_table(name)]
        self._tables = [name for name in RAW_FOLDERS if name not in self._folders]
        if extras.announced_only:
            self._tables.append("listing_pages")

    def run(self, polling: PollingConfig = PollingConfig()) -> None:
        """Run indefinitely or, if ``polling.stop_when_idle`` is set, until a poll finds no new data."""
        if not (polling.stop_when_idle and self._folders):
            self.start(polling).awaitTermination()
            return
        query = self.start(
            replace(
                polling,
                stop_when_idle=False,
                interval_seconds=0,
                retry_seconds=math.inf,
            )
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def start(self, polling: PollingConfig = PollingConfig()) -> StreamingQuery:
        """Finish pending work that needs no new files (e.g. failed copies, stale labels), then start the query."""
        spark = self._lake.spark
        location = self._inputs.location
        if intake.partition_owners(self._lake).exists():
            with released_afterwards(spark):
                self._refresh({})
        streams = {
            name: stream_table(spark, location, name, polling) for name in self._tables
        }
        tagged_streams = [
            df.select(F.lit(name).alias("source"), F.struct("*").alias(name))
            for name, df in streams.items()
        ]
        if self._folders:
            changes = stream_changes(self._lake, _QUERY_NAME, self._watched(), polling)
            tagged_streams.append(changes.select("source", F.struct("*").alias("file")))
        combined_stream = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_streams,
        )
        return start(
            self._lake, _QUERY_NAME, combined_stream, polling, self.write_batch
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = rebind_to_session(self._lake.spark, materialize(batch_df))
        updates_by_source = {}
        for name in materialized_df.agg(F.collect_set("source")).first()[0]:
            column = "file" if name in self._folders else name
            updates_by_source[name] = materialized_df.filter(
                F.col("source") == name
            ).select(f"{column}.*")
        self._refresh(updates_by_source)

    def read(self) -> DataFrame:
        """Return the comparison as of the latest micro-batch. The table does not exist until the first one runs."""
        return Refresh(self._lake, self._inputs, self._extras).read_comparison()

    def _refresh(self, updates_by_source: dict[str, DataFrame]) -> None:
        for name in self._folders:
            unreadable_files = self._lake.merged(UNREADABLE[name])
            # The landing stage tracks its own retries.
            if unreadable_files.has_rows() and not (
                name == "permit_files" and self._extras.landing
            ):
                updates_by_source[name] = _union_latest_files(
                    updates_by_source.get(name),
                    refresh_listing(unreadable_files.read()),
                )
        Refresh(
            self._lake, ArrivedInputs(self._inputs, updates_by_source), self._extras
        ).run()

    def _watched(self) -> list[WatchedFolder]:
        drop_folders = [
            WatchedFolder("permit_files", folder)
            for folder in self._inputs.drop_folders
        ]
        default_folders = [
            WatchedFolder(name, self._inputs.folder(name), name == "permit_files")
            for name in self._folders
        ]
        return drop_folders + [
            folder
            for folder in default_folders
            if not (drop_folders and folder.source == "permit_files")
        ]


def _union_latest_files(
    changed_files: DataFrame | None, retry_files: DataFrame
) -> DataFrame:
    """Union changed and retried files, preferring the more recent retry listing for locations in both."""
    if changed_files is None:
        return retry_files
    return changed_files.join(retry_files, "location", "left_anti").unionByName(
        retry_files, allowMissingColumns=True
    )
