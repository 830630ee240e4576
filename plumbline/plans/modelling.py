"""Run model versions, combine their outputs and compare them with the survey."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plumbline.functions.digests import content_digest
from plumbline.models import combinations, rules
from plumbline.models.registry import FIELD_COLUMNS, Model, ModelRegistry
from plumbline.operators import comparison
from plumbline.operators.joins import filter_by_keys
from plumbline.operators.ordering import with_file_row_number
from plumbline.operators.registry_keys import reconcile_keys
from plumbline.plans.registry import PartitionRegistry
from plumbline.plans.restart import Progress
from plumbline.scratch import empty_frame, materialize
from plumbline.session import run_concurrently
from plumbline.sinks.bucketed import BUCKET_KEY, BucketedTable
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import PartitionedTable

log = logging.getLogger(__name__)

COMBINATIONS_SET = "model_combinations"
POSITION_KEY = ["source_file", "file_row_number"]
PAIR_VALUE_COLUMNS = [
    "jurisdiction",
    "permit_month",
    "unit_group",
    "permit_dwellings",
    "survey_value",
]

_VALUES_SCHEMA = "record_id bigint, field_name string, version string, asset_name string, value string"
_GRID_SCHEMA = (
    "model_combo string, source_file string, file_row_number bigint, "
    + ", ".join(f"{field} string" for field in FIELD_COLUMNS)
)


def run_model(lake: Lake, permits: DataFrame, model: Model) -> DataFrame:
    """Write a model version's output to its table and return the table's contents."""
    table = lake.partitioned(model.table_name, "source_file")
    table.write(
        model.apply(permits).select("record_id", "source_file", *model.columns),
        split_by="record_id",
    )
    return table.read()


def run_month_model(lake: Lake, permits: DataFrame, model: Model) -> DataFrame:
    """Call ``run_model`` and report, per file, how many non-empty dates could not be parsed into a month."""
    unparsed = model.apply(permits).filter(
        (F.col("pmt_date") != "") & F.col("permit_month").isNull()
    )
    per_file = unparsed.groupBy("source_file").agg(
        F.count("*").alias("unreadable_dates")
    )
    observation = Observation()
    observed = per_file.observe(observation, F.sum("unreadable_dates").alias("dates"))
    output, problem_files = run_concurrently(
        lake.spark,
        lambda: run_model(lake, permits, model),
        lambda: lake.report_problems("files_with_unreadable_dates", observed),
    )
    if problem_files:
        log.warning(
            "%d dates could not be read and give no month", observation.get["dates"]
        )
    return output


def run_models(lake: Lake, permits: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Write each model's output to its own table and return all values, one row per record and model."""
    outputs = run_concurrently(
        lake.spark, *[partial(run_model, lake, permits, model) for model in models]
    )
    values = [
        output.select(
            "record_id",
            *map(F.lit, (model.field, model.version, model.table_name)),
            model.field,
        )
        for model, output in zip(models, outputs)
    ]
    return reduce(DataFrame.union, values, empty_frame(lake.spark, _VALUES_SCHEMA))


def sync_combinations(
    lake: Lake, registry: PartitionRegistry, models: Sequence[Model]
) -> DataFrame:
    """Sync the registered combinations to match those of ``models`` and return the applied changes."""
    target_keys = (
        lake.spark.range(1)
        .select(combinations.each_label(models))
        .toDF("partition_key")
    )
    registered_keys = registry.read().filter(F.col("partition_set") == COMBINATIONS_SET)
    changes = lake.report(
        "combination_changes",
        reconcile_keys(target_keys, registered_keys, ["partition_key"]),
    )
    registry.apply(changes.withColumn("partition_set", F.lit(COMBINATIONS_SET)))
    return changes.select(F.col("partition_key").alias("model_combo"), "action")


def positional_table(lake: Lake, model: Model) -> BucketedTable:
    """Return a model's output table, keyed and bucketed by file and row position rather than by record ID."""
    return lake.bucketed(
        f"{model.table_name}_by_position",
        "source_file",
        block=combinations.position_block(*POSITION_KEY),
    )


def combined_table(lake: Lake, models: Sequence[Model]) -> PartitionedTable:
    """Return the wide table of combined model outputs, partitioned by combination and file."""
    return lake.partitioned(
        combinations.table_name("combined_models", models), "model_combo", "source_file"
    )


def store_by_position(lake: Lake, permits: DataFrame, models: Sequence[Model]) -> None:
    """Write each model's output to its own table, keyed by source file and row number.

    The models run first, so assigning row numbers takes a single shuffle of only their narrow outputs.
    """
    output_columns = [f"output_{index}" for index in range(len(models))]
    for model, output_column in zip(models, output_columns):
        permits = model.apply(permits).select(
            *permits.columns, F.struct(*model.columns).alias(output_column)
        )
    numbered = materialize(
        with_file_row_number(
            permits.select("source_file", "record_id", *output_columns),
            "file_row_number",
        )
    )
    writes = [
        partial(
            positional_table(lake, model).write,
            numbered.select(*POSITION_KEY, f"{output_column}.*"),
            clustered=True,
        )
        for model, output_column in zip(models, output_columns)
    ]
    run_concurrently(lake.spark, *writes)


def combine_stored_outputs(
    lake: Lake, label: str, registry: ModelRegistry
) -> DataFrame:
    """Join the stored outputs of the models in a combination ``label``, then write and return the result.

    Each task joins one bucket across all outputs, so there is no shuffle unless their bucket counts differ.
    Files whose outputs have different row counts are reported, since their extra rows are unmatched in the join.
    """
    models = combinations.from_label(label, registry)
    output_tables = [positional_table(lake, model) for model in models]
    num_buckets = max(output_table.buckets for output_table in output_tables)

    def read_bucketed(output_table: BucketedTable) -> DataFrame:
        rows = output_table.read_in_buckets()
        return (
            rows
            if output_table.buckets == num_buckets
            else rows.repartition(num_buckets, BUCKET_KEY)
        )

    outputs = run_concurrently(
        lake.spark,
        *[partial(read_bucketed, output_table) for output_table in output_tables],
    )
    unmatched = Observation()
    combined = combinations.join_by_position(
        outputs, *POSITION_KEY, unmatched
    ).withColumn("model_combo", F.lit(label))
    table = combined_table(lake, models)
    table.write(combined, clustered=True)
    # Rescan the outputs only if the join had unmatched rows.
    outputs_to_check = {
        model.field: rows.filter(F.lit(unmatched.get["positions"] > 0))
        for model, rows in zip(models, outputs)
    }
    lake.report_problems(
        "files_with_uneven_outputs",
        combinations.uneven_files(outputs_to_check, "source_file"),
    )
    return table.read_where(model_combo=label)


def refresh_version_grid(
    lake: Lake, permits: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Write every missing or stale (combination, weekly file) partition of the version grid.

    Each version runs once, and row numbers are assigned once. Each combination is then just a column
    projection, written without a shuffle and marked complete before the next one starts.
    """
    table = lake.partitioned(
        combinations.table_name("version_grid", models), "model_combo", "source_file"
    )
    progress = Progress(lake, table)
    file_digests = permits.groupBy("source_file").agg(
        content_digest(*permits.columns).alias("digest")
    )
    target_partitions = materialize(
        file_digests.select(combinations.each_label(models), "source_file", "digest")
    )
    pending = progress.due(target_partitions)
    records = filter_by_keys(
        permits, pending.select("source_file").distinct(), "source_file"
    )
    with_values, column_by_model = combinations.side_by_side(records, models)
    values = with_values.select("source_file", "record_id", *column_by_model.values())
    numbered = materialize(with_file_row_number(values, "file_row_number"))

    for combination in combinations.combinations(models):
        label = F.lit(combinations.label(combination))
        partitions = pending.filter(F.col("model_combo") == label)
        if not partitions.isEmpty():
            fields = [
                F.col(column_by_model[model]).alias(model.field)
                for model in combination
            ]
            rows = filter_by_keys(numbered, partitions, "source_file").select(
                label.alias("model_combo"), *POSITION_KEY, *fields
            )
            table.write(rows, clustered=True)
            progress.finish(partitions)
    return table.read_partitions(target_partitions, _GRID_SCHEMA)


def compare_with_survey(
    lake: Lake, permits: DataFrame, reports: DataFrame
) -> DataFrame:
    """Join permits to survey lines on place and month, write the matched pairs and return the stored table.

    The partition of every source file in ``permits`` is overwritten, even if the file now has no matches.
    """
    table = lake.partitioned("permit_survey_pairs", "source_file")
    pairs = comparison.pairs(rules.apply_default_rules(permits), reports)
    output = pairs.select(
        "record_id", "survey_file", "line_no", "source_file", *PAIR_VALUE_COLUMNS
    )
    table.write(
        output, split_by="record_id", replacing=permits.select("source_file").distinct()
    )
    return table.read()
