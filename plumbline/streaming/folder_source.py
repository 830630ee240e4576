"""A streaming source that reports created, modified and deleted files in watched folders without opening them.

Spark's built-in file source processes each path only once, and skips empty files and names starting with ``.`` or
``_``. This source diffs each listing against the state it has already reported. Each poll that finds changes writes
them to a numbered write-ahead log file before Spark sees them, and that number is the offset, so a replayed batch
returns the same rows.

Like Spark's file source, it lists files on the driver and keeps the current file names in driver memory.
"""

import json
import sys
import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plumbline.sinks.filesystem import FileSystem, resolve_arrow_filesystem
from plumbline.sources.by_path import FILE_LISTING_SCHEMA, iter_files

# Pickle this module by value: Spark runs data sources in separate processes that may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Snapshot the reported state at this interval so that a restart doesn't have to replay the entire log.
POLLS_PER_SNAPSHOT = 64

_CHANGE_SCHEMA = pa.schema([("source", pa.string()), *FILE_LISTING_SCHEMA])


class WatchedFolder(NamedTuple):
    """A folder whose files, or whose subfolders' files, are reported under the name ``source``."""

    source: str
    folder: str
    in_subfolders: bool = False


def stream_folder_changes(
    spark: SparkSession,
    watched: Sequence[WatchedFolder],
    log: str,
    files_per_poll: int | None,
    wake_seconds: float,
) -> DataFrame:
    """Stream one row per file change, tagged with its ``source``. Deleted files have a null ``file_size``.

    Each poll reports at most ``files_per_poll`` new or modified files per source, oldest first, and defers the rest.
    Missing folders are treated as empty. Like a checkpoint, the ``log`` folder must not be shared between queries.
    A batch is triggered every ``wake_seconds`` even without changes, so that other pending work can run.
    """
    folders = [
        entry._replace(folder=FileSystem(spark, entry.folder).qualified(entry.folder))
        for entry in watched
    ]
    spark.dataSource.register(FolderChanges)
    poller_args = [
        folders,
        FileSystem(spark, log).qualified(log),
        files_per_poll,
        wake_seconds,
    ]
    return spark.readStream.format(FolderChanges.name()).load(
        poller=json.dumps(poller_args)
    )


class FolderChanges(DataSource):
    def schema(self) -> StructType:
        return from_arrow_schema(_CHANGE_SCHEMA, prefer_timestamp_ntz=True)

    def streamReader(self, schema: StructType) -> "FolderPoller":
        folders, *other_args = json.loads(self.options["poller"])
        return FolderPoller([WatchedFolder(*entry) for entry in folders], *other_args)


class FolderPoller(DataSourceStreamReader):
    def __init__(
        self,
        watched: Sequence[WatchedFolder],
        log: str,
        files_per_poll: int | None,
        wake_seconds: float,
    ):
        self._watched = watched
        self._log = log
        self._files_per_poll = files_per_poll
        self._wake_seconds = wake_seconds
        self._polls: int | None = None
        self._reported: dict[tuple[str, str], dict] = {}

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def latestOffset(self) -> dict:
        if self._polls is None:
            self._recover()
        if changes := self._changes():
            self._write(f"poll-{self._polls + 1}", changes)
            self._polls += 1
            self._note(changes)
            if self._polls % POLLS_PER_SNAPSHOT == 0:
                self._write(f"snapshot-{self._polls}", list(self._reported.values()))
        return {"poll": self._polls, "wake": time.time() // self._wake_seconds}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["poll"] + 1, end["poll"] + 1))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for poll in partition.value:
            yield from self._read(f"poll-{poll}").to_batches()

    def _changes(self) -> list[dict]:
        current_files = {
            (source, file["location"]): {"source": source, **file}
            for source, folder, in_subfolders in self._watched
            for file in iter_files(folder, in_subfolders)
        }
        changes = [
            file | {"file_size": None}
            for key, file in self._reported.items()
            if key not in current_files
        ]
        new_or_modified = [
            file
            for key, file in current_files.items()
            if self._reported.get(key) != file
        ]
        new_or_modified.sort(key=lambda file: (file["modified_at"], file["location"]))
        for source in dict.fromkeys(entry.source for entry in self._watched):
            changes += [file for file in new_or_modified if file["source"] == source][
                : self._files_per_poll
            ]
        return changes

    def _note(self, changes: list[dict]) -> None:
        for file in changes:
            if file["file_size"] is None:
                del self._reported[file["source"], file["location"]]
            else:
                self._reported[file["source"], file["location"]] = file

    def _recover(self) -> None:
        log_entries = [
            file["file_name"].partition("-") for file in iter_files(self._log)
        ]
        self._polls, last_snapshot = (
            max(
                (int(number) for kind, _, number in log_entries if kind == target_kind),
                default=0,
            )
            for target_kind in ("poll", "snapshot")
        )
        polls_to_replay = [
            f"poll-{poll}" for poll in range(last_snapshot + 1, self._polls + 1)
        ]
        for table in map(
            self._read,
            (
                [f"snapshot-{last_snapshot}", *polls_to_replay]
                if last_snapshot
                else polls_to_replay
            ),
        ):
            # Cast timestamps to epoch microseconds to match the file listings.
            index = _CHANGE_SCHEMA.get_field_index("modified_at")
            self._note(
                table.set_column(
                    index, "modified_at", table[index].cast(pa.int64())
                ).to_pylist()
            )

    def _read(self, name: str) -> pa.Table:
        filesystem, folder = resolve_arrow_filesystem(self._log)
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            return pq.ParquetFile(file).read()

    def _write(self, name: str, changes: list[dict]) -> None:
        filesystem, folder = resolve_arrow_filesystem(self._log)
        filesystem.create_dir(folder)
        pq.write_table(
            pa.Table.from_pylist(changes, _CHANGE_SCHEMA),
            f"{folder}/.{name}",
            filesystem=filesystem,
        )
        filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")
