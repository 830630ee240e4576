"""Command-line interface: ``python -m plumbline COMMAND`` or ``spark-submit plumbline/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plumbline.classify.cleaning import Lexicon
from plumbline.classify.features import build_training_sets
from plumbline.errors import fail_if_any
from plumbline.functions.file_names import CSV_NAME_PATTERN
from plumbline.models.registry import (
    MAX_ACTIVE_VERSIONS,
    MAX_COMBINATIONS,
    Model,
    ModelRegistry,
    validate_model_grid,
)
from plumbline.plans import labelling, sharing
from plumbline.plans.audit import Audit, faulty
from plumbline.plans.outbox import Outbox
from plumbline.plans.refresh import STAGES, Extras, Refresh
from plumbline.queries.catalogue import all_queries
from plumbline.scratch import released_afterwards
from plumbline.session import build_session
from plumbline.sinks.lake import Lake
from plumbline.sinks.templated import PathTemplates
from plumbline.sources.folders import read_training_csv
from plumbline.sources.inputs import RawInputs
from plumbline.sources.tables import read_repartitioned
from plumbline.streaming.arrivals import PollingConfig
from plumbline.streaming.refresh import ContinuousRefresh

_LIST_ARG_KWARGS = {"nargs": "+", "action": "extend", "default": []}
_PAIR_ARG_KWARGS = {"nargs": 2, "action": "append", "default": []}
_OPTION_DEPENDENCIES = {
    "resend": "outbound",
    "retry_failed_uploads": "outbound",
    "template": "share",
}


def _resolve_active_models(
    inputs: RawInputs, options: argparse.Namespace
) -> list[Model] | None:
    registry = ModelRegistry()
    for source in options.models:
        registry.load(source)
    if options.active_versions:
        base_models = registry.active(
            inputs.table("model_versions"),
            options.max_versions,
            options.max_combinations,
        )
    elif options.activate:
        base_models = registry.standard()
    else:
        return None
    return validate_model_grid(
        [*base_models, *map(registry.named, options.activate)], options.max_combinations
    )


def _build_path_templates(options: argparse.Namespace) -> PathTemplates | None:
    return (
        PathTemplates(options.share, dict(options.template)) if options.share else None
    )


def _prepare_refresh(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Lake, RawInputs, Extras]:
    """Build the shared dependencies of refresh, watch and audit, and queue any requested copies in the outbox."""
    lake = Lake(spark, options.output)
    inputs = RawInputs(spark, options.input, options.drop)
    labeller = None
    if options.classifiers:
        labeller = labelling.Labeller(
            Lake(spark, options.classifiers), Lexicon(inputs.lexicon())
        )
    extras = Extras(
        outbound=options.outbound,
        active_models=_resolve_active_models(inputs, options),
        labeller=labeller,
        name_pattern=options.name_pattern,
        landing=options.landing,
        announced_only=options.announced_only,
        templates=_build_path_templates(options),
    )
    with released_afterwards(spark):
        if options.retry_failed_uploads:
            Outbox(lake).add_failed_uploads(inputs.table("transfer_log"))
        if options.resend:
            Outbox(lake).request(
                spark.createDataFrame(
                    options.resend, "folder string, partition_key string"
                )
            )
    return lake, inputs, extras


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the model tables and survey comparison from raw files, processing only missing or stale data."""
    with released_afterwards(spark):
        Refresh(*_prepare_refresh(spark, options)).run(options.stages)


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the tables written by a refresh with the same options; fail if any partition is missing or corrupt."""
    with released_afterwards(spark):
        audit = Audit(*_prepare_refresh(spark, options))
        findings = audit.repair() if options.repair else audit.check()
        fail_if_any(
            faulty(findings).select("table_name", "folder", "partition_key", "status"),
            "faulty partitions",
        )


def _run_relabel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the stored labels of the permits table using the latest classifiers, and show change counts."""
    with released_afterwards(spark):
        lexicon = Lexicon(RawInputs(spark, options.input).lexicon())
        labels = labelling.StoredLabels(
            Lake(spark, options.output), lexicon, Lake(spark, options.classifiers)
        )
        labels.update(read_repartitioned(spark, options.input, "permits"))
        labels.changes().groupBy(
            "old_fit", "new_fit", "feature", "changed"
        ).count().show(truncate=False)


def _run_share(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the permits table and its model values to templated paths. Exports are tracked in OUTPUT."""
    inputs = RawInputs(spark, options.input)
    models = _resolve_active_models(inputs, options) or ModelRegistry().standard()
    with released_afterwards(spark):
        sharing.store_by_templates(
            Lake(spark, options.output),
            _build_path_templates(options),
            inputs.table("permits"),
            models,
        )


def _run_refit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save the six text classifiers. The input may also be a CSV file of manually labelled permits."""
    if options.input.lower().endswith(".csv"):
        labelled_df = read_training_csv(spark, options.input)
    else:
        labelled_df = read_repartitioned(spark, options.input, "labeled_permits")
    with released_afterwards(spark):
        labelling.refit(
            Lake(spark, options.output), labelled_df, build_training_sets()
        ).show()


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Continuously refresh the tables as permit files, survey releases and county codes arrive."""
    polling = PollingConfig(
        options.files_per_poll,
        options.interval,
        options.stop_when_idle,
        options.retry_interval,
    )
    ContinuousRefresh(*_prepare_refresh(spark, options)).run(polling)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and write its result as Parquet to OUTPUT, which must not exist yet."""
    all_queries()[options.name](spark, options.input).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumbline", description="Permit feeds and the permit survey, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="location of the input tables or raw files"
        )
        subparser.add_argument("--output", required=True, help="location to write to")
        subparser.add_argument(
            "--master", help="Spark master, if not the one given to spark-submit"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    audit = add_command("audit", _run_audit)
    audit.add_argument(
        "--repair",
        action="store_true",
        help="rebuild the faulty partitions, from raw files if need be",
    )
    add_command("refit", _run_refit)
    add_command("query", _run_query).add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    watch = add_command("watch", _run_watch)
    defaults = PollingConfig()
    watch.add_argument("--files-per-poll", type=int, default=defaults.files_per_poll)
    watch.add_argument(
        "--interval",
        type=float,
        default=defaults.interval_seconds,
        help="seconds between polls",
    )
    watch.add_argument(
        "--retry-interval",
        type=float,
        default=defaults.retry_seconds,
        help="seconds between idle retries",
    )
    watch.add_argument(
        "--stop-when-idle",
        action="store_true",
        help="end once all present files are loaded",
    )
    add_command("relabel", _run_relabel).add_argument(
        "--classifiers", required=True, help="where refit stored the classifiers"
    )
    share = add_command("share", _run_share)
    for command in (refresh, watch, audit):
        _add_source_options(command)
    for command in (refresh, watch, audit, share):
        _add_model_options(command)
        command.add_argument(
            "--share",
            required=command is share,
            metavar="BASE",
            help="store copies by template under BASE",
        )
        command.add_argument(
            "--template",
            **_PAIR_ARG_KWARGS,
            metavar=("DATA_SET", "TEMPLATE"),
            help="where a data set's copies go",
        )
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--drop",
        **_LIST_ARG_KWARGS,
        metavar="FOLDER",
        help="the feeds' folders, instead of those in INPUT/drop",
    )
    add(
        "--name-pattern",
        default=CSV_NAME_PATTERN,
        help="a regular expression that a permit file's name must contain",
    )
    add(
        "--landing",
        help="route what the feeds offer, land the new weekly files here, and load only those",
    )
    add(
        "--announced-only",
        action="store_true",
        help="load only published files that INPUT/listing_pages announces",
    )
    add("--outbound", help="copy each new permit file, unchanged, to this location")
    add(
        "--retry-failed-uploads",
        action="store_true",
        help="also copy those whose upload failed in INPUT/transfer_log",
    )
    add(
        "--resend",
        **_PAIR_ARG_KWARGS,
        metavar=("FOLDER", "KEY"),
        help="copy this partition's file once more",
    )
    add(
        "--classifiers",
        help="label the records with the classifiers that refit stored here",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--models",
        **_LIST_ARG_KWARGS,
        metavar="MODULE",
        help="modules or .py files whose register(models) adds versions",
    )
    add(
        "--activate",
        **_LIST_ARG_KWARGS,
        metavar="FIELD=VERSION",
        help="run these versions too, and all their combinations",
    )
    add(
        "--active-versions",
        action="store_true",
        help="run the versions that INPUT/model_versions marks as active",
    )
    add(
        "--max-versions",
        type=int,
        default=MAX_ACTIVE_VERSIONS,
        help="refuse more active versions than this",
    )
    add(
        "--max-combinations",
        type=int,
        default=MAX_COMBINATIONS,
        help="refuse more combinations than this",
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    for option, required_option in _OPTION_DEPENDENCIES.items():
        if getattr(options, option, None) and not getattr(options, required_option):
            parser.error(f"--{option.replace('_', '-')} needs --{required_option}")
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    options.run(build_session(options.master), options)
