"""Parquet table sinks with two write modes: partition overwrite and merge.

A table supports one writer at a time. Its schema is fixed by the first write and stored alongside the data, so
the table can be read without schema inference, even when it is empty.
"""

import json
import logging
import os
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from urllib.parse import quote, unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.operators.ordering import first_per_key, rebalance
from plumbline.scratch import WRITE_OPTIONS, empty_frame, materialize, write_new_parquet
from plumbline.session import (
    LISTING_SETTINGS,
    run_concurrently,
    rebind_to_session,
    session_with_settings,
)
from plumbline.sinks.filesystem import FileSystem, escape_glob
from plumbline.sinks.small_partitions import (
    write_partitions,
    load_partitions,
    list_visible_entries,
)

log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame], DataFrame]

# Partition count at which opening files is assumed to cost more than processing their rows. Affects performance only.
MANY_PARTITIONS = 200

_SCHEMA_FILE = "_schema.json"
_FOLDERS_PER_GLOB = 64

# Commit types of a merged table. Types ending in "full" supersede all earlier commits.
_INCREMENT = "increment"
_REPLACEMENT = "full"
_COMPACTION = "compacted-full"


@dataclass(frozen=True)
class WriteResult:
    """Metadata for one write: a glob matching its ``files``, the number of ``rows``, and the column types."""

    table: str
    path: str
    files: str
    rows: int
    columns: dict[str, str]


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        on_write: Callable[[WriteResult], None],
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self._files = FileSystem(spark, path)
        self._on_write = on_write
        self._schema_file = f"{path}/{_SCHEMA_FILE}"

    def exists(self) -> bool:
        """Return whether the table has been written to, even if the write was empty."""
        return self._files.exists(self._schema_file)

    def _schema(self, default_schema: StructType | str | None = None) -> StructType:
        if self.exists():
            return StructType.fromJson(
                json.loads(self._files.read_text(self._schema_file))
            )
        if default_schema is None:
            raise FileNotFoundError(
                f"table {self.name} has not been written to {self.path}"
            )
        return (
            StructType.fromDDL(default_schema)
            if isinstance(default_schema, str)
            else default_schema
        )

    def _declare(self, schema: StructType) -> None:
        if not self.exists():
            self._files.create(self._schema_file, schema.json())
        elif (stored_schema := self._schema().simpleString()) != schema.simpleString():
            raise ValueError(
                f"table {self.name} holds {stored_schema}, not {schema.simpleString()}"
            )

    def _reader(
        self, schema: StructType, session: SparkSession | None = None
    ) -> DataFrameReader:
        return (
            (session or self.spark)
            .read.schema(schema)
            .option("parquet.page.verify-checksum.enabled", True)
        )

    def _receipt(
        self, df: DataFrame, observation: Observation, folder_glob: str
    ) -> WriteResult:
        file_glob = f"{self.path}/{folder_glob}/*.parquet"
        result = WriteResult(
            self.name, self.path, file_glob, observation.get["rows"], dict(df.dtypes)
        )
        self._on_write(result)
        return result


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def encode_partition_value(key: Column) -> Column:
    """Encode a partition value for use in a folder name: the value itself if safe, otherwise its hash.

    Values are hashed if file systems mishandle them (empty, too long or not plain ASCII) or if they resemble
    Spark's null partition name. Spark escapes ``/`` and ``=`` to three characters each.
    """
    text = key.cast("string")
    escaped_length = 3 * F.length(text) - 2 * F.length(F.translate(text, "/=", ""))
    length_ok = (F.length(text) <= 70) | (escaped_length <= 210)
    digest = F.concat(F.lit("~"), F.sha2(text, 224))
    return F.when(text.rlike(r"\A(?!__)[\w ./;=-]+\z") & length_ok, text).otherwise(
        F.coalesce(digest, F.lit("~null"))
    )


class PartitionedTable(_Table):
    """A table partitioned by key and written with dynamic partition overwrite.

    Partition keys remain regular data columns. Folders are named ``<key>_dir=<value>``, with the value encoded by
    ``encode_partition_value``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        on_write: Callable[[WriteResult], None],
        keys: Sequence[str],
    ):
        super().__init__(spark, name, path, on_write)
        self.keys = list(keys)
        self._folder_columns = [f"{key}_dir" for key in keys]

    def _with_folders(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"{key}_dir": encode_partition_value(F.col(key)) for key in self.keys}
        )

    def write(
        self,
        df: DataFrame,
        split_by: str | None = None,
        clustered: bool = False,
        replacing: DataFrame | None = None,
        expand: MergeFunction = lambda df: df,
    ) -> WriteResult:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Partitions listed in ``replacing`` are always overwritten, and are truncated if ``df`` has no rows for them.

        Rows are rebalanced by key, so a small partition gets one file and a large one is split across many
        tasks; ``split_by`` optionally names an ID or position column to split on. Set ``clustered`` to skip this
        shuffle when each task already holds only a few keys.

        ``expand`` optionally expands each input row into several output rows, and must preserve unknown columns.
        Partition folders are then computed only once per input row.
        """
        folders = () if replacing is None else self.folders_of(replacing)
        stale_files = self._file_in_each(folders) if folders and self.exists() else {}
        partitioned_df = self._with_folders(
            df if clustered else rebalance(df, self.keys, split_by)
        )
        df, (partitioned_df, observation) = expand(df), _observe_row_count(
            expand(partitioned_df)
        )
        self._declare(df.schema)
        if len(folders) - len(
            stale_files
        ) >= MANY_PARTITIONS and self._files.mounted_at(self.path):
            self._add_many(partitioned_df)
        else:
            self._overwrite(partitioned_df)
        result = self._receipt(
            df, observation, "/".join(f"{column}=*" for column in self._folder_columns)
        )
        if stale_files:
            self._empty_folders_of(stale_files)
        elif not result.rows:
            log.warning("%s: the output is empty and replaces nothing", self.name)
        return result

    def _overwrite(self, partitioned_df: DataFrame) -> None:
        writer = partitioned_df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **WRITE_OPTIONS
        )
        self._save(writer.partitionBy(*self._folder_columns))

    def _add_many(self, partitioned_df: DataFrame) -> None:
        """Write like ``_overwrite``, but at a much lower cost per new partition."""
        df = partitioned_df.drop(*self._folder_columns)
        mounted_at = self._files.mounted_at
        with self._files.temporary_folder(f"{self.path}/_staging") as staging:
            folder = _partition_path(self.keys)
            suffix = self._file_ending()
            if remaining := write_partitions(
                df, folder, suffix, mounted_at(self.path), mounted_at(staging)
            ):
                staged_df = self._reader(
                    df.schema, partitioned_df.sparkSession
                ).parquet(f"{staging}/{remaining.name}")
                self._overwrite(self._with_folders(staged_df))

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path)

    def _file_ending(self) -> Column:
        return F.lit(".parquet")

    def _file_in_each(self, folders: Sequence[str]) -> dict[str, str]:
        if mount_path := self._files.mounted_at(self.path):
            folders = [
                folder for folder in folders if os.path.isdir(f"{mount_path}/{folder}")
            ]
        return {
            path.rpartition("/")[0]: path
            for path in map(unquote, self.read_folders(folders).inputFiles())
        }

    def _empty_folders_of(self, stale_files: dict[str, str]) -> None:
        """Truncate each given partition that still contains its files from before the write."""
        empty_df = empty_frame(self.spark, self._schema())

        def truncate_if_stale(folder: str, stale_file: str) -> None:
            if self._files.exists(stale_file):
                empty_df.write.mode("overwrite").options(**WRITE_OPTIONS).parquet(
                    folder
                )
                log.info("emptied %s", folder)

        run_concurrently(
            self.spark,
            *[partial(truncate_if_stale, *entry) for entry in stale_files.items()],
        )

    def _scan(
        self,
        paths: Sequence[str],
        default_schema: StructType | str | None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        schema = self._schema(default_schema)
        if not paths or not self.exists():
            return empty_frame(self.spark, schema)
        reader = self._reader(
            schema, session_with_settings(self.spark, LISTING_SETTINGS)
        )
        df = reader.options(
            recursiveFileLookup=True, ignoreCorruptFiles=skip_damaged
        ).parquet(*paths)
        return rebind_to_session(self.spark, df)

    def read(
        self, default_schema: StructType | str | None = None, skip_damaged: bool = False
    ) -> DataFrame:
        """Read the whole table. Raises if the table does not exist and no ``default_schema`` is given."""
        return self._scan([self.path], default_schema, skip_damaged)

    def read_partitions(
        self,
        keys_df: DataFrame,
        default_schema: StructType | str | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read the partitions in ``keys_df``, which lists each once by its full key or its leading key columns.

        Partitions are read by path, so no others are listed or opened, however many are requested. This collects
        one folder name per partition on the driver, fewer than the file names that any scan collects.
        """
        return self.read_folders(self.folders_of(keys_df), default_schema, skip_damaged)

    def folders_of(self, keys_df: DataFrame) -> tuple[str, ...]:
        """Return the sorted folder names of the partitions in ``keys_df``, whether or not they exist."""
        keys = [key for key in self.keys if key in keys_df.columns]
        if not keys or keys != self.keys[: len(keys)]:
            raise ValueError(
                f"partitions of {self.name} are named by {', '.join(self.keys)}"
            )
        return tuple(
            sorted(set(keys_df.select(_partition_path(keys)).toArrow()[0].to_pylist()))
        )

    def read_folders(
        self,
        folders: Sequence[str],
        default_schema: StructType | str | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read the partition folders returned by ``folders_of``."""
        # Hadoop resolves glob alternatives containing a slash individually and skips missing ones. Including the
        # schema file, which scans ignore, guarantees that every glob has a match.
        chunks = (
            folders[i : i + _FOLDERS_PER_GLOB]
            for i in range(0, len(folders), _FOLDERS_PER_GLOB)
        )
        patterns = [
            f"{self.path}/{{{'/,'.join([*chunk, _SCHEMA_FILE])}}}" for chunk in chunks
        ]
        # Add a second path: given a single glob, Spark first tries it as a literal folder and logs the failure.
        return self._scan(
            [*patterns, self._schema_file] if patterns else [],
            default_schema,
            skip_damaged,
        )

    def snapshot(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given partition folders (the whole table by default) for jobs that scan them in full.

        If there are many partitions, they are read once and copied into a few large files in the shared folder.
        """
        mount_path = self._files.mounted_at(self.path)
        if folders is None:
            if (
                not mount_path
                or len(folders := self._folders_in(str(mount_path))) < MANY_PARTITIONS
            ):
                return self.read()
        if len(folders) < MANY_PARTITIONS:
            return self.read_folders(folders)
        if not mount_path:
            return materialize(self.read_folders(folders))
        folders_df = self.spark.createDataFrame(pa.table({"folder": folders}))
        schema = self._schema()
        small_files_df, large_files = load_partitions(folders_df, mount_path, schema)
        paths = [escape_glob(f"{self.path}/{file}") for file in large_files]
        return (
            small_files_df.union(
                self._reader(schema).option("recursiveFileLookup", True).parquet(*paths)
            )
            if paths
            else small_files_df
        )

    def _folders_in(self, root: str) -> list[str]:
        paths = [root]
        for _ in self.keys:
            paths = [
                entry.path
                for path in paths
                for entry in list_visible_entries(path)
                if entry.is_dir()
            ]
        return [path.removeprefix(f"{root}/") for path in paths]

    def read_where(self, **values: str | int) -> DataFrame:
        """Read the partitions whose leading keys equal the given values."""
        keys = [F.lit(value).alias(key) for key, value in values.items()]
        return self.read_partitions(self.spark.range(1, numPartitions=1).select(*keys))

    def partition_path(self) -> Column:
        """Return an expression for each row's partition path, derived from its key columns."""
        return F.concat_ws("/", F.lit(self.path), _partition_path(self.keys))


class ScanCache:
    """Caches table scans so that jobs reading the same partitions list their files only once.

    If there are many partitions, the files are also opened only once, and jobs share a compacted copy of the rows.
    The table must not be written to while the cache is in use.
    """

    def __init__(self, table: PartitionedTable):
        self._table = table
        self._listing = threading.Lock()
        self._scan_of = cache(table.snapshot)

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        folders = self._table.folders_of(keys_df)
        with self._listing:
            return self._scan_of(folders)


def _partition_path(keys: Sequence[str]) -> Column:
    segments = []
    for key in keys:
        escaped = F.regexp_replace(
            F.regexp_replace(encode_partition_value(F.col(key)), "/", "%2F"), "=", "%3D"
        )
        segments.append(F.concat(F.lit(f"{key}_dir="), escaped))
    return F.concat_ws("/", *segments)


def last_write_wins(*keys: str) -> MergeFunction:
    """Return a merge function that deduplicates by key, keeping the most recently written row."""

    def deduplicate(df: DataFrame) -> DataFrame:
        with_path_df = df.withColumn("written_in", F.col("_metadata.file_path"))
        return first_per_key(with_path_df, keys, F.desc("written_in"))

    return deduplicate


class MergedTable(_Table):
    """A merge-on-read table with atomic commits: a failure at any point leaves the previous state readable.

    Each write goes to a new folder, which becomes visible once its commit marker exists. A merge writes only its own
    rows, so its cost is independent of table size. ``fold`` reduces a key's rows from multiple commits to the
    current row. It is applied on read and during compaction, which replaces those commits with a full snapshot every
    ``max_increments`` merges. Superseded folders are left for the operator to expire.

    Files are sorted by the ``sorted_by`` columns, so filters on them read only a few pages per file, whatever its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        on_write: Callable[[WriteResult], None],
        fold: MergeFunction | None = None,
        max_increments: int = 32,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, name, path, on_write)
        self._fold = fold
        self._max_increments = max_increments
        self._sorted_by = sorted_by

    def live_folders(self) -> list[str]:
        """Return the folder names of the active commits, newest first."""
        commits = []
        for name in self._files.names_descending(f"{self.path}/_committed"):
            if not name.startswith("."):
                commits.append(name)
            if name.endswith(_REPLACEMENT):
                break
        return commits

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return max(map(_parse_version, self.live_folders()), default=0)

    def read(self, default_schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_folders(self.live_folders(), default_schema)

    def read_folders(
        self, folders: Sequence[str], default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given commit folders and merge their rows."""
        schema = self._schema(default_schema)
        if not folders:
            return empty_frame(self.spark, schema)
        df = self._reader(schema).parquet(
            *[f"{self.path}/{folder}/rows" for folder in folders]
        )
        return (
            self._fold(df).select(*schema.names)
            if self._fold and len(folders) > 1
            else df
        )

    def has_rows(self) -> bool:
        """Return whether the table has any rows, using the commit markers to avoid a Spark job."""
        return any(
            self._files.read_text(f"{self.path}/_committed/{name}") != "0"
            for name in self.live_folders()
        )

    def merged_sources(self) -> DataFrame | None:
        """Return the source names recorded by merges in a ``source`` column, or None if none were recorded."""
        paths = [f"{self.path}/{folder}/sources" for folder in self.live_folders()]
        paths = [path for path in paths if self._files.exists(path)]
        return (
            self.spark.read.schema("source string").parquet(*paths) if paths else None
        )

    def not_yet_merged(self, df: DataFrame, source: str) -> DataFrame:
        """Filter out rows whose ``source`` column matches a source that has already been merged."""
        sources_df = self.merged_sources()
        return (
            df
            if sources_df is None
            else df.join(sources_df, df[source] == sources_df["source"], "left_anti")
        )

    def replace(
        self, df: DataFrame, sources_df: DataFrame | None = None
    ) -> WriteResult:
        """Overwrite the table with ``df`` and its recorded sources with ``sources_df``."""
        return self._commit(df, sources_df, _REPLACEMENT)

    def merge(self, df: DataFrame, sources_df: DataFrame | None = None) -> WriteResult:
        """Merge ``df`` and record ``sources_df`` in a single commit. ``df`` must already be reduced by key."""
        if len(self.live_folders()) > self._max_increments:
            self._commit(self.read(), self.merged_sources(), _COMPACTION)
        return self._commit(df, sources_df, _INCREMENT)

    def _commit(
        self, df: DataFrame, sources_df: DataFrame | None, kind: str
    ) -> WriteResult:
        self._declare(df.schema)
        folder = f"{self.version() + 1:010d}-{uuid.uuid4().hex[:8]}-{kind}"
        observed_df, observation = _observe_row_count(
            df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df
        )
        write_new_parquet(observed_df, f"{self.path}/{folder}/rows")
        if sources_df is not None:
            write_new_parquet(
                sources_df.toDF("source"), f"{self.path}/{folder}/sources"
            )
        if kind != _INCREMENT or observation.get["rows"]:
            self._files.create(
                f"{self.path}/_committed/{folder}", str(observation.get["rows"])
            )
        return self._receipt(df, observation, f"{folder}/rows")


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


class ChangeCursor:
    """Tracks the last version of a merged table that a ``consumer`` has processed, for incremental processing.

    The ``fingerprint`` identifies everything else the consumer's results depend on. The cursor sets ``starts_over``
    and returns the whole table if it is new, if the fingerprint has changed, or if unread increments were superseded.
    """

    def __init__(self, table: MergedTable, consumer: str, fingerprint: str = ""):
        self._table = table
        self._files = FileSystem(table.spark, table.path)
        self._file = f"{table.path}/_cursors/{quote(consumer, safe='')}"
        commits = table.live_folders()
        last_version = self._position(fingerprint)
        self._newest = max(map(_parse_version, commits), default=0)
        self._unread = [
            folder for folder in commits if _parse_version(folder) > (last_version or 0)
        ]
        if (
            last_version
            and commits
            and commits[-1].endswith(_COMPACTION)
            and _parse_version(commits[-1]) == last_version + 1
        ):
            # This compaction contains only data the consumer has already processed.
            self._unread.pop()
        self.starts_over = last_version is None or any(
            folder.endswith(_REPLACEMENT) for folder in self._unread
        )
        self.is_behind = table.exists() and (self.starts_over or bool(self._unread))

    def changes(self) -> DataFrame:
        """Return the current rows for keys written since the cursor was last advanced."""
        return self._table.read_folders(self._unread)

    def advance(self, fingerprint: str = "") -> None:
        """Mark the ``changes`` as processed. They are redelivered if the job stops before this call."""
        self._files.overwrite(self._file, json.dumps({fingerprint: self._newest}))

    def _position(self, fingerprint: str) -> int | None:
        try:
            return (
                json.loads(self._files.read_text(self._file)).get(fingerprint)
                if self._files.exists(self._file)
                else None
            )
        except (json.JSONDecodeError, Py4JJavaError):
            log.warning(
                "%s is damaged, so all of %s is looked at again",
                self._file,
                self._table.name,
            )
            return None
