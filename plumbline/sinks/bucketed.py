"""Partitioned tables that are also bucketed, so that they can be joined without a shuffle."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.arrays import sql_literal
from plumbline.session import LISTING_SETTINGS, rebind_to_session, session_with_settings
from plumbline.sinks.tables import PartitionedTable, WriteResult

BUCKET_KEY = "block"

_BUCKETS_FILE = "_buckets"
# By default, Spark lists all of a table's partitions after a write to register them in the catalog.
_UNMANAGED_PARTITION_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class BucketedTable(PartitionedTable):
    """A partitioned table that is bucketed by ``block`` into a fixed number of buckets.

    ``num_buckets`` only applies to a new table. A partition's file count depends on the blocks it contains, so a high
    bucket count does not produce many files. Spark only supports bucketing through the catalog, so the table is
    registered as an external table just long enough to write it or plan a scan. No catalog entry is left behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        on_write: Callable[[WriteResult], None],
        partition_keys: Sequence[str],
        block: Column,
        num_buckets: int,
    ):
        super().__init__(spark, name, path, on_write, partition_keys)
        self._block = block
        self._buckets_file = f"{path}/{_BUCKETS_FILE}"
        is_new = not self._files.exists(self._buckets_file)
        self.buckets = (
            num_buckets if is_new else int(self._files.read_text(self._buckets_file))
        )

    def write(self, df: DataFrame, *args, **kwargs) -> WriteResult:
        if not self._files.exists(self._buckets_file):
            self._files.create(self._buckets_file, str(self.buckets))
        session = session_with_settings(
            self.spark, _UNMANAGED_PARTITION_SETTINGS | LISTING_SETTINGS
        )
        return super().write(rebind_to_session(session, df), *args, **kwargs)

    def read_in_buckets(self) -> DataFrame:
        """Read the whole table, including the ``block`` column, with one task per bucket."""
        schema_ddl = self._schema().toNullable().add(BUCKET_KEY, "long").toDDL()
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup true, "
                f"path {sql_literal(self._files.qualified(self.path))}) "
                f"CLUSTERED BY ({BUCKET_KEY}) INTO {self.buckets} BUCKETS"
            )
            df = self.spark.table(name)
        # Drop the table qualifier: a union only preserves its inputs' bucketing if their columns are unqualified.
        return df.toDF(*df.columns)

    def _with_folders(self, df: DataFrame) -> DataFrame:
        return super()._with_folders(df.withColumn(BUCKET_KEY, self._block))

    def _save(self, writer: DataFrameWriter) -> None:
        writer = writer.bucketBy(self.buckets, BUCKET_KEY).option(
            "path", self._files.qualified(self.path)
        )
        with self._catalog_name() as name:
            writer.saveAsTable(name, "parquet")

    def _file_ending(self) -> Column:
        # Spark parses the bucket ID from the file name.
        return F.format_string(
            "_%05d.parquet", F.pmod(F.hash(BUCKET_KEY), F.lit(self.buckets))
        )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        name = f"default.plumbline_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
