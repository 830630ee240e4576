"""Streaming jobs that derive models, labels and totals from permit records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.classify.cleaning import Lexicon
from plumbline.classify.features import GENERAL, Name, build_training_sets
from plumbline.classify.predictions import PREDICTION_COLUMNS
from plumbline.classify.scoring import Classifiers
from plumbline.models import rules
from plumbline.models.registry import Model, ModelRegistry, apply_models
from plumbline.operators import totals
from plumbline.plans.labelling import fit_and_load
from plumbline.schemas import TABLE_SCHEMAS
from plumbline.scratch import empty_frame
from plumbline.session import run_concurrently
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import PartitionedTable, last_write_wins
from plumbline.sources.tables import ensure_parallelism
from plumbline.streaming.arrivals import PollingConfig, start

_RECORD_KEY = ["record_id", "source_file"]


def write_as_batch(table: PartitionedTable, rows: DataFrame, batch_id: int) -> None:
    """Overwrite the ``batch_id`` partition with ``rows``, so that replaying a micro-batch is idempotent."""
    table.write(
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), clustered=True
    )


class ModelRefresh:
    """Maintains one table per model, plus a wide table that combines their columns.

    The tables are partitioned by batch ID rather than by file because a file's records may span micro-batches.
    """

    def __init__(self, lake: Lake, models: Sequence[Model] | None = None):
        self._lake = lake
        self.models = models or ModelRegistry().standard()
        self._combined = lake.partitioned("streamed_models", "batch_id")

    def model_table(self, model: Model) -> PartitionedTable:
        return self._lake.partitioned(f"{model.table_name}_by_batch", "batch_id")

    def start(
        self, permits: DataFrame, polling: PollingConfig = PollingConfig()
    ) -> StreamingQuery:
        return start(
            self._lake, self._combined.name, permits, polling, self.write_batch
        )

    def write_batch(self, permits: DataFrame, batch_id: int) -> None:
        """Compute the models once, then project each model's table from the persisted combined rows."""
        write_as_batch(
            self._combined,
            apply_models(ensure_parallelism(permits), self.models, _RECORD_KEY),
            batch_id,
        )
        combined_df = self._combined.read_where(batch_id=batch_id)
        writes = [
            partial(
                write_as_batch,
                self.model_table(model),
                combined_df.select(*_RECORD_KEY, *model.columns),
                batch_id,
            )
            for model in self.models
        ]
        run_concurrently(self._lake.spark, *writes)

    def read(self) -> DataFrame:
        if self._combined.exists():
            return self._combined.read().drop("batch_id")
        return apply_models(
            empty_frame(self._lake.spark, TABLE_SCHEMAS["permits"]),
            self.models,
            _RECORD_KEY,
        )


class PermitLabels:
    """Labels permits with the general classifiers stored in the lake.

    Classifiers are trained on ``training_df`` only if the lake has none, so labels stay consistent across restarts.
    """

    _OUTPUTS = {
        Name(feature, GENERAL): column for feature, column in PREDICTION_COLUMNS.items()
    }
    _SCHEMA = "record_id bigint, clean_text string, " + ", ".join(
        f"{c} string" for c in _OUTPUTS.values()
    )

    def __init__(
        self, lake: Lake, lexicon: Lexicon, training_df: DataFrame | None = None
    ):
        self._lake, self._lexicon = lake, lexicon
        self._labels = lake.partitioned("streamed_labels", "batch_id")
        try:
            self._classifiers = Classifiers(lake, self._OUTPUTS)
        except FileNotFoundError:
            if training_df is None:
                raise
            self._classifiers = fit_and_load(
                lake, training_df, build_training_sets(subsets=[GENERAL])
            )

    def start(
        self, permits: DataFrame, polling: PollingConfig = PollingConfig()
    ) -> StreamingQuery:
        return start(self._lake, self._labels.name, permits, polling, self.write_batch)

    def write_batch(self, permits: DataFrame, batch_id: int) -> None:
        predictions_df = self._classifiers.predict(
            self._lexicon.clean(ensure_parallelism(permits)),
            "clean_terms",
            self._OUTPUTS,
        )
        write_as_batch(
            self._labels,
            predictions_df.select("record_id", "clean_text", *self._OUTPUTS.values()),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._labels.read(self._SCHEMA).drop("batch_id")


class MonthlyTotals:
    """Maintains running totals by jurisdiction, month and unit group.

    Spark's state store holds the running sums. Each micro-batch upserts the new totals of the groups it
    changed, so replays are idempotent.
    """

    _SCHEMA = (
        "state string, jurisdiction string, permit_month string, unit_group string, "
        "permits bigint, dwellings bigint, total_value bigint"
    )

    def __init__(self, lake: Lake):
        self._lake = lake
        self._totals = lake.merged(
            "streamed_monthly_totals", last_write_wins(*totals.MONTHLY_GRAIN)
        )

    def start(
        self, permits: DataFrame, polling: PollingConfig = PollingConfig()
    ) -> StreamingQuery:
        totals_df = totals.compute_monthly_totals(rules.apply_default_rules(permits))
        return start(
            self._lake,
            self._totals.name,
            totals_df,
            polling,
            self.write_batch,
            output_mode="update",
        )

    def write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        self._totals.merge(updates_df)

    def read(self) -> DataFrame:
        return self._totals.read(self._SCHEMA)
