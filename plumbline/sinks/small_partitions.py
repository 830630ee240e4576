"""Fast writes and reads for tables with thousands of small partitions on a mounted file system.

On such file systems, Hadoop spawns a ``chmod`` process per file and directory unless its native library is available,
and a scan looks up every directory on the driver and initializes a reader per file. Both cost far more than processing
the few rows of a weekly file. Instead, Spark distributes the rows or directories and each task does its I/O with Arrow.
"""

import errno
import os
import sys
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.scratch import materialize
from plumbline.sources.by_path import repartition_by_size

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_FILE_BYTES = 1 << 20

_TARGET_COLUMN = "folder_and_ending"
# Estimated cost of opening a file, in bytes read. Used to balance files across tasks.
_OPEN_COST_BYTES = 64 << 10
_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 8 << 20


def write_partitions(
    df: DataFrame, folder: Column, suffix: Column, table: Path, staging: Path
) -> Path | None:
    """Write each row to its partition ``folder`` under ``table``, in a Parquet file whose name ends with ``suffix``.

    Files are first written to ``staging``, an empty directory on the same mount, and only output from successful tasks
    is committed. Each partition is committed atomically. Existing partitions are not modified: their new rows stay in a
    staging subdirectory, which is returned (None if there are no such rows). The driver only collects file names.
    """
    sorted_df = df.withColumn(
        _TARGET_COLUMN, F.concat_ws("/", folder, suffix)
    ).sortWithinPartitions(_TARGET_COLUMN)
    manifest = sorted_df.mapInArrow(
        partial(_save, str(staging)), "folder string, file string"
    ).toArrow()
    files_by_partition = defaultdict(list)
    for name, file in zip(manifest["folder"].to_pylist(), manifest["file"].to_pylist()):
        files_by_partition[f"{table}/{name}"].append(f"{staging}/{file}")
    for parent_dir in set(map(os.path.dirname, files_by_partition)):
        os.makedirs(parent_dir, exist_ok=True)

    uncommitted_dir = staging / "left_over"
    for partition_dir, (first_file, *other_files) in files_by_partition.items():
        # Each file is staged in its own directory, so most partitions are committed with a single rename.
        staged_dir = os.path.dirname(first_file)
        for file in other_files:
            os.rename(file, f"{staged_dir}/{os.path.basename(file)}")
        try:
            os.rename(staged_dir, partition_dir)
        except OSError as error:
            if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                raise
            uncommitted_dir.mkdir(exist_ok=True)
            for name in os.listdir(staged_dir):
                os.rename(f"{staged_dir}/{name}", uncommitted_dir / name)
    return uncommitted_dir if uncommitted_dir.exists() else None


def load_partitions(
    folders_df: DataFrame, table: Path, schema: StructType
) -> tuple[DataFrame, list[str]]:
    """Recursively load the small files in each ``folder``. Return their materialized rows and the large files' names.

    Large files are left to a Spark scan, which can split them. Missing directories are skipped; corrupt files raise.
    """
    files_df = materialize(
        folders_df.mapInArrow(
            partial(_list_file_batches, str(table)), "file string, size bigint"
        )
    )
    is_small = F.col("size") <= SMALL_FILE_BYTES
    schema = schema.toNullable()
    small_files_df = repartition_by_size(
        files_df.where(is_small).withColumn("size", F.col("size") + _OPEN_COST_BYTES),
        "size",
    )
    df = materialize(
        small_files_df.mapInArrow(
            partial(_load_file_batches, str(table), to_arrow_schema(schema)), schema
        )
    )
    return df, files_df.where(~is_small).toArrow()["file"].to_pylist()


def list_visible_entries(folder: str) -> list[os.DirEntry]:
    """List the entries in ``folder`` that are visible to a Spark scan. Return an empty list if it does not exist."""
    try:
        with os.scandir(folder) as entries:
            return [
                entry
                for entry in entries
                if entry.name[0] != "." and (entry.name[0] != "_" or "=" in entry.name)
            ]
    except FileNotFoundError:
        return []


def _walk_files(folder: str) -> Iterator[os.DirEntry]:
    for entry in list_visible_entries(folder):
        yield from _walk_files(entry.path) if entry.is_dir() else [entry]


def _list_file_batches(
    table: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = (
            file
            for name in batch["folder"].to_pylist()
            for file in _walk_files(f"{table}/{name}")
        )
        if records := [
            {"file": file.path.removeprefix(f"{table}/"), "size": file.stat().st_size}
            for file in files
        ]:
            yield pa.RecordBatch.from_pylist(records)


def _read_parquet_batches(path: str) -> Iterator[pa.RecordBatch]:
    with open(path, "rb", buffering=0) as stream:
        buffer = pa.BufferReader(stream.read())
    parquet_file = pq.ParquetFile(
        buffer, page_checksum_verification=True, coerce_int96_timestamp_unit="us"
    )
    yield from parquet_file.iter_batches(_ROWS_PER_BATCH, use_threads=False)


def _load_file_batches(
    table: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def concat_batches(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(chunks)
            .select(schema.names)
            .combine_chunks()
            .cast(schema)
            .to_batches()
        )

    paths = (
        f"{table}/{name}" for batch in batches for name in batch["file"].to_pylist()
    )
    file_batches = (batch for path in paths for batch in _read_parquet_batches(path))
    # Spark and Arrow write the same columns with slightly different types, so only concatenate matching schemas.
    for _, same_schema_batches in groupby(file_batches, lambda batch: batch.schema):
        buffered, num_rows, num_bytes = [], 0, 0
        for batch in same_schema_batches:
            buffered.append(batch)
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.get_total_buffer_size()
            if num_rows >= _ROWS_PER_BATCH or num_bytes >= _BYTES_PER_BATCH:
                yield from concat_batches(buffered)
                buffered, num_rows, num_bytes = [], 0, 0
        if buffered:
            yield from concat_batches(buffered)


def _split_by_target(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with the same target, and yield ``(target, batch)`` pairs."""
    for batch in batches:
        targets = pc.run_end_encode(batch[_TARGET_COLUMN])
        data_batch = batch.drop_columns(_TARGET_COLUMN)
        run_ends = targets.run_ends.to_pylist()
        for target, start, end in zip(
            targets.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield target, data_batch[start:end]


def _save(staging: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    attempt_id, manifest = uuid.uuid4().hex, []
    Path(staging, attempt_id).mkdir()
    for target, runs in groupby(_split_by_target(batches), lambda run: run[0]):
        folder, _, suffix = target.rpartition("/")
        file, (_, first_batch) = (
            f"{attempt_id}/{len(manifest)}/part-{len(manifest):05d}-{attempt_id}{suffix}",
            next(runs),
        )
        os.mkdir(f"{staging}/{os.path.dirname(file)}")
        with (
            pa.output_stream(
                f"{staging}/{file}", compression=None, buffer_size=1 << 16
            ) as stream,
            pq.ParquetWriter(
                stream, first_batch.schema, write_page_checksum=True, store_schema=False
            ) as writer,
        ):
            writer.write_batch(first_batch)
            for _, batch in runs:
                writer.write_batch(batch)
        manifest.append({"folder": folder, "file": file})
    if manifest:
        yield pa.RecordBatch.from_pylist(manifest)
