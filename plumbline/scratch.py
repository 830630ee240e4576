"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, unlike cached blocks and shuffle files.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.sinks.filesystem import FileSystem

# Skip Hadoop's .crc and _SUCCESS files: Parquet pages have their own checksums, and tables have their own
# commit markers. On a mounted file system, this cuts the cost of writing a small file by a quarter.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Thread-local Spark property holding the scratch directory of the enclosing ``released_afterwards`` block.
_SCOPE_FOLDER_PROPERTY = "plumbline.scratch.folder"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If none is set, create a temporary one (local mode only)."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="plumbline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    return (
        sc.getLocalProperty(_SCOPE_FOLDER_PROPERTY)
        or f"{get_checkpoint_folder(spark)}/plumbline-{sc.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames created in the block are unusable afterwards."""
    sc = spark.sparkContext
    parent_dir = _get_scratch_folder(spark)
    outer_scope_dir = sc.getLocalProperty(_SCOPE_FOLDER_PROPERTY)
    with FileSystem(spark, parent_dir).temporary_folder(parent_dir) as folder:
        sc.setLocalProperty(_SCOPE_FOLDER_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_FOLDER_PROPERTY, outer_scope_dir)


def write_new_parquet(df: DataFrame, folder: str, **options: str | int) -> None:
    """Write ``df`` as Parquet to ``folder``, which must not exist yet. ``options`` go to the ``DataFrameWriter``."""
    df.write.options(**WRITE_OPTIONS, **options).parquet(folder)


def materialize(
    df: DataFrame, folder: str | None = None, **options: str | int
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, which truncates its lineage and gives it a known size.

    To use the result after a ``released_afterwards`` block, pass a ``folder`` allocated before entering the block.
    """
    folder = folder or new_scratch_path(df.sparkSession, "step")
    write_new_parquet(df, folder, **options)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame, built so that the optimizer can eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).filter(F.lit(False))
