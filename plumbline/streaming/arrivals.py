"""Helpers for watching folders for new files and starting the streaming queries that ingest them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from plumbline.operators.deliveries import FILES_PER_POLL
from plumbline.schemas import TABLE_SCHEMAS
from plumbline.scratch import released_afterwards
from plumbline.sinks.lake import Lake
from plumbline.sources.by_path import with_content, with_file_id
from plumbline.sources.folders import utf8_text
from plumbline.sources.tables import table_path
from plumbline.streaming.folder_source import WatchedFolder, stream_folder_changes

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class PollingConfig:
    """Polling settings: maximum new files per batch (None for no limit), interval, and whether to stop when idle.

    Folder queries also trigger a batch every ``retry_seconds`` when no files arrive, so that failures are retried.
    """

    files_per_poll: int | None = FILES_PER_POLL
    interval_seconds: float = 30
    stop_when_idle: bool = False
    retry_seconds: float = 600


# Process all available files in one batch, then stop.
CATCH_UP_POLLING = PollingConfig(files_per_poll=None, stop_when_idle=True)


def _reader(
    spark: SparkSession, schema: str, polling: PollingConfig
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", polling.files_per_poll)
        if polling.files_per_poll
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, polling: PollingConfig
) -> DataFrame:
    """Stream an input table's Parquet files with its declared schema."""
    # Use a glob so that the path can be either a single file or a folder that receives new files.
    pattern = table_path(data_dir, f"{{{table_name}}}")
    return _reader(spark, TABLE_SCHEMAS[table_name], polling).parquet(pattern)


def stream_changes(
    lake: Lake,
    query_name: str,
    watched: Sequence[WatchedFolder],
    polling: PollingConfig,
) -> DataFrame:
    """Stream file creations, modifications and deletions in the watched folders for the named query."""
    # With a Python data source, Spark runs only one batch for a query that stops when idle, so it must take all files.
    files_per_poll = None if polling.stop_when_idle else polling.files_per_poll
    log_path = f"{_checkpoint(lake, query_name)}/polls"
    return stream_folder_changes(
        lake.spark, watched, log_path, files_per_poll, polling.retry_seconds
    )


def stream_drop_folders(
    lake: Lake, query_name: str, folders: Sequence[str], polling: PollingConfig
) -> DataFrame:
    """Stream new and modified files in ``folders`` as deliveries for the named query, without opening them."""
    changes_df = stream_changes(
        lake,
        query_name,
        [WatchedFolder(query_name, str(folder)) for folder in folders],
        polling,
    )
    return with_file_id(changes_df.dropna(subset="file_size").drop("source"))


def stream_survey_folder(
    lake: Lake, query_name: str, folder: str, polling: PollingConfig
) -> DataFrame:
    """Stream the lines of new and modified UTF-8 survey releases in ``folder`` for the named query."""
    text = F.regexp_replace(utf8_text(F.col("content")), r"\r?\n\z", "")
    lines = F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line")
    lines_df = with_content(
        stream_drop_folders(lake, query_name, [folder], polling)
    ).select("file_name", lines)
    return lines_df.withColumn("line_no", F.col("line_no").cast("bigint"))


def _checkpoint(lake: Lake, query_name: str) -> str:
    return lake.path(f"{query_name}_checkpoint")


def start(
    lake: Lake,
    query_name: str,
    stream_df: DataFrame,
    polling: PollingConfig,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the named streaming query, resuming from its checkpoint in the lake if one exists."""

    def write_and_release(batch_df: DataFrame, batch_id: int) -> None:
        with released_afterwards(lake.spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_and_release
    )
    if polling.stop_when_idle:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{polling.interval_seconds} seconds")
    return writer.option("checkpointLocation", _checkpoint(lake, query_name)).start()
