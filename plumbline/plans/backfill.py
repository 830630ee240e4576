"""Keep the tables derived from weekly permits in sync with backfills."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.cells import to_count
from plumbline.functions.digests import content_digest
from plumbline.models import combinations
from plumbline.models.registry import Model, ModelRegistry, apply_models
from plumbline.operators import comparison
from plumbline.operators.survey import LINE_KEY, REPORT_KEY
from plumbline.plans import modelling
from plumbline.plans.modelling import PAIR_VALUE_COLUMNS, POSITION_KEY
from plumbline.plans.permit_store import WeeklyPermits
from plumbline.plans.restart import Progress
from plumbline.session import run_concurrently
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import (
    MergedTable,
    PartitionedTable,
    ScanCache,
    last_write_wins,
)


class WeeklyModels:
    """Maintains the four model tables, the combined table and the survey pairs derived from ``WeeklyPermits``."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._weekly = WeeklyPermits(lake)
        self._models = ModelRegistry().standard()
        self._label = combinations.label(self._models)
        self.combined = modelling.combined_table(lake, self._models)
        self.pairs = lake.partitioned("weekly_survey_pairs", "source_file")

    def written(self, table: PartitionedTable) -> MergedTable:
        """Return the metadata table holding the ``path`` and number of ``rows`` from each partition's last write."""
        return self._lake.merged(
            f"{table.name}_partitions", last_write_wins(*table.keys)
        )

    def update(self, reports: DataFrame) -> None:
        """Rebuild, in every table, the partitions whose weekly source file is new or has changed.

        The survey pairs are also rebuilt when ``reports`` has changed.
        """
        files = self._weekly.partitions().select("source_file", "stamp")
        label = F.lit(self._label).alias("model_combo")
        survey_digest = reports.agg(
            content_digest(*LINE_KEY, *REPORT_KEY, "figures")
        ).first()[0]
        scan_cache = ScanCache(self._weekly.table)

        def compute_outputs(models: list[Model], pending: DataFrame) -> DataFrame:
            records = scan_cache.read_partitions(pending).withColumnRenamed(
                "row_no", "file_row_number"
            )
            return apply_models(records, models, POSITION_KEY)

        def compute_pairs(pending: DataFrame) -> DataFrame:
            pairs = comparison.pairs(
                self.combined.read_partitions(pending.select("*", label)), reports
            )
            return pairs.select(
                *POSITION_KEY, "survey_file", "line_no", *PAIR_VALUE_COLUMNS
            )

        def write_model(model: Model) -> None:
            self._complete(
                modelling.positional_table(self._lake, model),
                files,
                partial(compute_outputs, [model]),
            )

        def write_combined_and_pairs() -> None:
            labelled = files.select(label, "*")
            self._complete(
                self.combined,
                labelled,
                lambda pending: compute_outputs(self._models, pending).select(
                    "*", label
                ),
            )
            files_with_digest = files.withColumn(
                "survey_digest", F.lit(survey_digest).cast("bigint")
            )
            self._complete(self.pairs, files_with_digest, compute_pairs, is_join=True)

        run_concurrently(
            self._lake.spark,
            write_combined_and_pairs,
            *[partial(write_model, model) for model in self._models],
        )

    def read(self) -> DataFrame:
        """Return each record's model values, number of ``survey_matches`` and total ``survey_units``."""
        matches = (
            self.pairs.read()
            .groupBy(*POSITION_KEY)
            .agg(
                F.count("*").alias("survey_matches"),
                F.sum(to_count(F.col("survey_value"))).alias("survey_units"),
            )
        )
        combined = self.combined.read_where(model_combo=self._label)
        return combined.join(matches, POSITION_KEY, "left").fillna(0, "survey_matches")

    def _complete(
        self,
        table: PartitionedTable,
        target_partitions: DataFrame,
        compute_rows: Callable,
        is_join: bool = False,
    ) -> None:
        def record_row_counts(partitions: DataFrame, rows: DataFrame) -> None:
            # Reading the written files back is cheaper than recomputing the rows only for joins.
            written = table.read_partitions(partitions) if is_join else rows
            row_counts = written.groupBy(*table.keys).agg(F.count("*").alias("rows"))
            partition_stats = partitions.join(row_counts, table.keys, "left").fillna(
                0, "rows"
            )
            self.written(table).merge(
                partition_stats.select(
                    *table.keys, table.partition_path().alias("path"), "rows"
                )
            )

        Progress(self._lake, table, computed_together=is_join).complete(
            target_partitions, compute_rows, not is_join, record_row_counts
        )
