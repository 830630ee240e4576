"""The output data lake: named tables, reports, and an audit log of every write."""

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from plumbline.scratch import empty_frame, new_scratch_path
from plumbline.sinks.bucketed import BucketedTable
from plumbline.sinks.filesystem import FileSystem
from plumbline.sinks.tables import (
    MergeFunction,
    MergedTable,
    PartitionedTable,
    WriteResult,
    last_write_wins,
)

log = logging.getLogger(__name__)

_WRITE_LOG_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, event_type string, folder string, asset_name string, "
    "output_path string, row_count bigint, columns map<string,string>"
)


class Lake:
    """A collection of tables under ``root``, which is a local path or any URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the directory for ``name``, percent-encoded so that it is always a direct child of the root."""
        if not name.strip("."):
            raise ValueError(f"{name!r} cannot name a table")
        return f"{self.root}/{quote(name, safe='')}"

    def partitioned(self, name: str, *partition_keys: str) -> PartitionedTable:
        """Return a table partitioned by ``partition_keys``, whose partitions can be overwritten individually."""
        return PartitionedTable(
            self.spark, name, self.path(name), self._record, partition_keys
        )

    def bucketed(self, name: str, *partition_keys: str, block: Column) -> BucketedTable:
        """Return a partitioned table bucketed by ``block``. A new table gets one bucket per shuffle partition."""
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return BucketedTable(
            self.spark,
            name,
            self.path(name),
            self._record,
            partition_keys,
            block,
            num_buckets,
        )

    def merged(
        self,
        name: str,
        fold: MergeFunction | None = None,
        sorted_by: Sequence[str] = (),
    ) -> MergedTable:
        """Return a table that new rows are merged into, using ``fold`` as the merge function."""
        return MergedTable(
            self.spark, name, self.path(name), self._record, fold, sorted_by=sorted_by
        )

    def keyed(self, name: str, *keys: str) -> MergedTable:
        """Return a merged table that upserts on ``keys``, keeping the most recently written row for each key."""
        return self.merged(name, last_write_wins(*keys), keys)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored copy."""
        table = self.merged(name)
        table.replace(df)
        return table.read()

    def report_problems(self, name: str, problems_df: DataFrame) -> int:
        """Overwrite table ``name`` with this run's problems, warn if there are any, and return the row count."""
        return _warn_on_rows(self.merged(name).replace(problems_df))

    def quarantine(self, name: str) -> MergedTable:
        """Return a quarantine table for rejected input. Identical rows are deduplicated."""
        return self.merged(name, fold=lambda df: df.distinct())

    def set_aside(self, name: str, rejected_df: DataFrame) -> int:
        """Merge rejected rows into quarantine table ``name``, warn if there are any, and return the row count."""
        return _warn_on_rows(self.quarantine(name).merge(rejected_df))

    def writes(self) -> DataFrame:
        """Return one event per write, with path, row count and column types. Column names follow ``run_events``."""
        log_dir = self.path("write_log")
        if not self._files.exists(log_dir):
            return empty_frame(self.spark, _WRITE_LOG_SCHEMA)
        return self.spark.read.schema(_WRITE_LOG_SCHEMA).json(log_dir)

    def _record(self, result: WriteResult) -> None:
        log.info(
            "wrote %d rows of %d columns to %s",
            result.rows,
            len(result.columns),
            result.path,
        )
        now = datetime.now(UTC)
        event = {
            "event_id": int(now.timestamp() * 1e6),
            "event_time": now.replace(tzinfo=None).isoformat(),
            "event_type": "materialized",
            "folder": self.root,
            "asset_name": result.table,
            "output_path": result.files,
            "row_count": result.rows,
            "columns": result.columns,
        }
        file_name = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        self._files.create(
            f"{self.path('write_log')}/{file_name}", json.dumps(event) + "\n"
        )


def _warn_on_rows(result: WriteResult) -> int:
    if result.rows:
        log.warning(
            "%s: %d, listed in %s",
            result.table.replace("_", " "),
            result.rows,
            result.path,
        )
    return result.rows
