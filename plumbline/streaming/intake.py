"""Streaming ingestion of permit files, survey releases and listing polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators import listings
from plumbline.plans import intake, survey_store
from plumbline.plans.registry import PartitionRegistry
from plumbline.schemas import PERMIT_RAW_COLUMNS
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import ensure_parallelism
from plumbline.streaming.arrivals import PollingConfig, start


class PermitIngest:
    """Loads the earliest delivery of each partition not in ``registry`` into the batch ingestion tables.

    A late-arriving delivery overwrites its partition if it predates the one already loaded.
    """

    _SCHEMA = (
        "file_id bigint, folder string, partition_key string, row_no bigint, "
        f"{', '.join(f'{column} string' for column in PERMIT_RAW_COLUMNS)}, extra_columns map<string,string>"
    )

    def __init__(self, lake: Lake, registry: DataFrame):
        self._lake = lake
        self._registry = PartitionRegistry(lake, registry)
        self._records = intake.permit_records(lake)

    def start(
        self, deliveries: DataFrame, polling: PollingConfig = PollingConfig()
    ) -> StreamingQuery:
        return start(
            self._lake, self._records.name, deliveries, polling, self.write_batch
        )

    def write_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        intake.ingest_permit_files(
            self._lake, self._registry, ensure_parallelism(deliveries), is_whole=False
        )

    def read(self) -> DataFrame:
        return self._records.read(self._SCHEMA)


class SurveyIngest:
    """Loads monthly releases into the long-format survey table. A release must not span micro-batches."""

    _SCHEMA = (
        "file_name string, line_no bigint, unit_group string, measure string, survey_date string, "
        "state_code string, county_code string, place_name string, value string, other_ids map<string,string>"
    )

    def __init__(self, lake: Lake):
        self._lake = lake
        self._rows = survey_store.survey_rows(lake)

    def start(
        self, lines: DataFrame, polling: PollingConfig = PollingConfig()
    ) -> StreamingQuery:
        return start(self._lake, self._rows.name, lines, polling, self.write_batch)

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        survey_store.ingest_releases(self._lake, ensure_parallelism(lines))

    def read(self) -> DataFrame:
        return self._rows.read(self._SCHEMA)


class FetchRequests:
    """Maintains one fetch request per published file not in the static ``registry``.

    Each micro-batch upserts only new files and files for which a late-arriving poll gives an earlier first-seen time.
    """

    _SCHEMA = (
        "url string, filename string, partition_set string, page_id bigint, fetched_at timestamp_ntz, "
        "last_modified string, size string, entry_no int"
    )

    def __init__(self, lake: Lake, registry: DataFrame):
        self._lake, self._registry = lake, registry
        self._requests = lake.merged("fetch_requests", listings.first_sightings)

    def start(
        self, pages: DataFrame, polling: PollingConfig = PollingConfig()
    ) -> StreamingQuery:
        return start(self._lake, self._requests.name, pages, polling, self.write_batch)

    def write_batch(self, pages: DataFrame, batch_id: int) -> None:
        poll_order = F.struct("fetched_at", "page_id")
        existing_df = self._requests.read(self._SCHEMA)
        unregistered_df = listings.unseen_files(
            listings.published_files(ensure_parallelism(pages)), self._registry
        )
        joined_df = unregistered_df.join(
            existing_df.select("url", "filename", poll_order.alias("known")),
            ["url", "filename"],
            "left",
        )
        self._requests.merge(
            joined_df.filter(
                F.coalesce(poll_order < F.col("known"), F.lit(True))
            ).select(*existing_df.columns)
        )

    def read(self) -> DataFrame:
        return (
            self._requests.read(self._SCHEMA)
            .withColumnRenamed("fetched_at", "first_seen")
            .drop("entry_no")
        )
