"""Incrementally update the comparison as permits and survey releases arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions.cells import to_count
from plumbline.models import rules
from plumbline.operators import comparison, survey
from plumbline.operators.joins import Lookup
from plumbline.schemas import UNIT_GROUPS
from plumbline.scratch import materialize
from plumbline.session import run_concurrently
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import last_write_wins
from plumbline.streaming.arrivals import PollingConfig, start

_PERMIT_CELL_KEY = [*comparison.MATCH_KEY, "unit_group"]
_SURVEY_CELL_KEY = ["survey_file", "line_no", "unit_group"]
_PLACE_MONTH_KEY = ["jurisdiction", "permit_month"]


class SurveyComparison:
    """Maintains the matching permit and dwelling counts for each survey line and unit group.

    A stream-stream join without a watermark would keep every permit in state indefinitely. Instead, each batch
    writes its per-cell permit aggregates and its survey reports. Only the affected jurisdictions and months
    are then rejoined, using the stored data for those months. Both inputs run in a single query, so
    batches never miss each other's writes.
    """

    _SCHEMA = (
        "survey_file string, line_no bigint, unit_group string, jurisdiction string, permit_month string, "
        "survey_value string, permits bigint, dwellings bigint"
    )

    def __init__(self, lake: Lake):
        self._lake = lake
        self._cells = lake.partitioned(
            "streamed_permit_cells", "permit_month", "batch_id"
        )
        self._reports = lake.partitioned(
            "streamed_survey_reports", "permit_month", "batch_id"
        )
        self._comparison = lake.merged(
            "streamed_comparison", last_write_wins(*_SURVEY_CELL_KEY)
        )

    def start(
        self,
        permits_df: DataFrame,
        survey_lines_df: DataFrame,
        polling: PollingConfig = PollingConfig(),
    ) -> StreamingQuery:
        records_df = rules.apply_default_rules(permits_df).select(
            *_PERMIT_CELL_KEY, to_count(F.col("permit_dwellings")).alias("dwellings")
        )
        combined_df = records_df.unionByName(survey_lines_df, allowMissingColumns=True)
        return start(
            self._lake, self._comparison.name, combined_df, polling, self.write_batch
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pair_again(self._store(materialize(batch_df), batch_id))

    def _store(self, batch_df: DataFrame, batch_id: int) -> Lookup:
        """Write the batch's partitions (overwritten on replay) and return the affected jurisdiction-month keys."""
        cells_df = (
            batch_df.filter(F.col("unit_group").isin(*UNIT_GROUPS))
            .dropna(subset=_PLACE_MONTH_KEY)
            .groupBy(*_PERMIT_CELL_KEY)
            .agg(F.count("*").alias("permits"), F.sum("dwellings").alias("dwellings"))
        )
        lines_df = batch_df.dropna(subset="file_name").select(
            "file_name", "line_no", "line"
        )
        key_columns = {
            "jurisdiction": F.upper("place_name"),
            "permit_month": F.col("survey_date"),
        }
        reports_df = materialize(
            survey.reports(lines_df).drop("other_ids").withColumns(key_columns)
        )
        batch_id_col = F.lit(batch_id).cast("bigint")
        affected_keys, *_ = run_concurrently(
            self._lake.spark,
            lambda: Lookup(
                cells_df.select(_PLACE_MONTH_KEY)
                .union(reports_df.select(_PLACE_MONTH_KEY))
                .distinct()
            ),
            lambda: self._cells.write(cells_df.withColumn("batch_id", batch_id_col)),
            lambda: self._reports.write(
                reports_df.withColumn("batch_id", batch_id_col)
            ),
        )
        return affected_keys

    def _pair_again(self, affected_keys: Lookup) -> None:
        months_df = affected_keys.rows.select("permit_month").distinct()
        cells_df, reports_df = (
            table.read_partitions(months_df).join(
                affected_keys.join_side, _PLACE_MONTH_KEY, "left_semi"
            )
            for table in (self._cells, self._reports)
        )
        totals_df = (
            comparison.pairs(cells_df, reports_df.drop(*_PLACE_MONTH_KEY))
            .groupBy(*_SURVEY_CELL_KEY, *_PLACE_MONTH_KEY, "survey_value")
            .agg(
                F.sum("permits").alias("permits"),
                F.coalesce(F.sum("dwellings"), F.lit(0)).alias("dwellings"),
            )
        )
        self._comparison.merge(totals_df)

    def read(self) -> DataFrame:
        return self._comparison.read(self._SCHEMA)
