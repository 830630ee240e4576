"""Distributed file listing and reading, driven by a DataFrame of paths.

Spark's file sources take their paths from the driver, and skip empty files and names starting with ``.`` or ``_``.
This module lists and reads files on the executors instead. No file is skipped, and any number of files can be filtered
with a regular join before they are opened. An unreadable file gets a ``read_error`` rather than failing the job.

A ``location`` is a path that includes its scheme and is not percent-encoded.
"""

import math
import re
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.paths import parent_folder
from plumbline.scratch import materialize
from plumbline.sinks.filesystem import FILE_ERRORS, resolve_arrow_filesystem

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 << 20

FILE_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_size": pa.int64(),
        "location": pa.string(),
    }
)

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20
_NAMES_PER_BATCH = 10_000
_LINES_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "split": pa.int64(),
        "read_error": pa.string(),
        "serial": pa.int64(),
        "line": pa.binary(),
    }
)


def iter_files(folder_location: str, in_subfolders: bool = False) -> Iterator[dict]:
    """Yield a ``FILE_LISTING_SCHEMA`` row for each file in a folder, or optionally in its direct subfolders instead."""
    filesystem, path = resolve_arrow_filesystem(folder_location)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return
    folder = re.sub(r"\Afile:(//)?", "", folder_location)
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        location = f"{folder_location}/{entry.base_name}"
        if in_subfolders and entry.type == fs.FileType.Directory:
            yield from iter_files(location)
        elif entry.is_file and not in_subfolders:
            yield dict(
                zip(
                    FILE_LISTING_SCHEMA.names,
                    (
                        folder,
                        entry.base_name,
                        entry.mtime_ns // 1000,
                        entry.size,
                        location,
                    ),
                )
            )


def list_files(folders_df: DataFrame) -> DataFrame:
    """Return a materialized listing of the files in each ``location`` folder. Missing folders are treated as empty."""

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for location in batch[0].to_pylist()
            for file in iter_files(location)
        )
        while rows := list(islice(files, _NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, FILE_LISTING_SCHEMA)

    files_df = folders_df.select("location").mapInArrow(
        list_batches, from_arrow_schema(FILE_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    )
    return materialize(with_file_id(files_df))


def list_sibling_files(files_df: DataFrame) -> DataFrame:
    """List all files currently in the parent folders of the given files."""
    return list_files(
        files_df.select(parent_folder(F.col("location")).alias("location")).distinct()
    )


def refresh_listing(files_df: DataFrame) -> DataFrame:
    """Return current metadata for the given files, dropping any that no longer exist."""
    listing_df = list_sibling_files(files_df)
    return listing_df.join(files_df, "location", "left_semi").select(
        *listing_df.columns
    )


def with_file_id(files_df: DataFrame) -> DataFrame:
    """Add a ``file_id`` hashed from each file's location, modification time and size."""
    return files_df.select(
        F.xxhash64("location", "modified_at", "file_size").alias("file_id"), "*"
    )


def repartition_by_size(df: DataFrame, size: str = "file_size") -> DataFrame:
    """Repartition narrow metadata rows based on the total bytes to read, given by the ``size`` column."""
    totals = Observation()
    materialized_df = materialize(
        df.observe(totals, F.count("*").alias("rows"), F.sum(size).alias("bytes"))
    )
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        (totals.get["bytes"] or 0) / _BYTES_PER_TASK,
    )
    num_partitions = min(math.ceil(target_partitions), totals.get["rows"])
    return (
        materialized_df.repartition(num_partitions)
        if num_partitions > 1
        else materialized_df
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Read the file at each ``location`` and add its ``content``, or a ``read_error`` on failure."""
    schema = (
        StructType(list(files_df.schema))
        .add("content", "binary")
        .add("read_error", "string")
    )
    return files_df.mapInArrow(_read_content_batches, schema)


def read_split_lines(files_df: DataFrame) -> DataFrame:
    """Read each ``line`` as bytes, with the offset of the ``split`` it starts in and its index there (``serial``).

    An empty file yields one empty line. An unreadable split yields one row with a ``read_error``.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("file_size") - 1, F.lit(0)), F.lit(SPLIT_BYTES)
    )
    splits_df = files_df.select(
        "location", "file_size", F.explode(offsets).alias("split")
    )
    size = F.least(F.col("file_size") - F.col("split"), F.lit(SPLIT_BYTES)).alias(
        "size"
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _read_split_batch(**split)
            for batch in batches
            for split in batch.to_pylist()
        )

    return repartition_by_size(
        splits_df.select("location", "split", size), "size"
    ).mapInArrow(read_splits, from_arrow_schema(_LINES_SCHEMA))


def _read_content_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        contents = []
        errors = []
        buffered_bytes = 0
        for end, location in enumerate(batch["location"].to_pylist(), 1):
            content, error = _read(location)
            contents.append(content)
            errors.append(error)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                content_batch = batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield content_batch.append_column(
                    "read_error", pa.array(errors, pa.string())
                )
                start = end
                contents = []
                errors = []
                buffered_bytes = 0


def _read(location: str) -> tuple[bytes | None, str | None]:
    try:
        filesystem, path = resolve_arrow_filesystem(location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall(), None
    except FILE_ERRORS as exc:
        return None, str(exc)


def _read_split_batch(location: str, split: int, size: int) -> pa.RecordBatch:
    try:
        content, error = _read_split_bytes(location, split, size), None
    except FILE_ERRORS as exc:
        content, error = b"", str(exc)
    lines = pc.split_pattern(pa.array([content], pa.binary()), b"\n").flatten()
    constant_columns = [
        pa.repeat(value, len(lines)) for value in (location, split, error)
    ]
    return pa.record_batch(
        [*constant_columns, np.arange(len(lines)), lines], schema=_LINES_SCHEMA
    )


def _read_split_bytes(location: str, split: int, size: int) -> bytes | None:
    """Read the lines that start within ``size`` bytes of offset ``split``, without the trailing newline.

    Return None if no line starts in that range.
    """
    filesystem, path = resolve_arrow_filesystem(location)
    with filesystem.open_input_file(path) as file:
        file.seek(max(split - 1, 0))
        blocks = [file.read(size + 1) if split else b"\n" + file.read(size)]
        line_start = blocks[0].find(b"\n", 0, max(size, 1)) + 1
        while (
            line_start
            and not blocks[-1].endswith(b"\n")
            and (block := file.read(1 << 16))
        ):
            blocks.append(b"".join(block.partition(b"\n")[:2]))
    return b"".join(blocks)[line_start:].removesuffix(b"\n") if line_start else None
