"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.schemas import TABLE_SCHEMAS
from plumbline.session import session_with_settings

# Short strings take roughly 20 times their on-disk size when hashed or sorted.
_TASK_BYTES = 8 << 20
_STORED_BYTES_PER_SHUFFLE_PARTITION = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def session_with_small_tasks(
    spark: SparkSession, data_dir: str, *names: str
) -> SparkSession:
    """Return a session tuned for jobs that hash or sort nearly all rows of the given tables."""
    return session_for_scans(
        spark, [read_table(spark, data_dir, name) for name in names]
    )


def session_for_scans(
    spark: SparkSession, scans: Sequence[DataFrame], split_bytes: int = _TASK_BYTES
) -> SparkSession:
    """Return a session that caps partition size and scales the partition count with the size of ``scans``.

    Existing settings are preserved if they already produce smaller partitions.
    """
    input_bytes = sum(
        int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        for scan in scans
    )
    min_partitions = input_bytes // min(
        _STORED_BYTES_PER_SHUFFLE_PARTITION, split_bytes // 2
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
    }
    settings = {
        key: min(parse_bytes(spark.conf.get(key, str(limit))), limit)
        for key, limit in limits.items()
    }
    settings["spark.sql.shuffle.partitions"] = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return session_with_settings(
        spark, {key: str(value) for key, value in settings.items()}
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has at most half as many partitions as there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions for expensive per-row processing."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def with_file_size(deliveries_df: DataFrame) -> DataFrame:
    """Add ``file_size``, which folder listings include but the ``permit_files`` table does not."""
    return deliveries_df.withColumn(
        "file_size", F.octet_length("content").cast("bigint")
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``permit_files`` table for jobs that process file contents."""
    return with_file_size(read_repartitioned(spark, data_dir, "permit_files"))
