"""Store survey releases and county codes, and publish permit totals in the survey layout."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.digests import content_digest
from plumbline.operators import county_codes, survey, survey_layout
from plumbline.operators.joins import Lookup, build_pushdown_filter
from plumbline.operators.ordering import rebalance
from plumbline.scratch import materialize
from plumbline.session import run_concurrently, rebind_to_session, session_with_settings
from plumbline.sinks.files import write_files
from plumbline.sinks.filesystem import FileSystem
from plumbline.sinks.lake import Lake
from plumbline.sinks.tables import ChangeCursor, MergedTable, PartitionedTable
from plumbline.sources.folders import list_folders

log = logging.getLogger(__name__)

REJECTED_SURVEY_INPUT = "rejected_survey_input"

# Each task writes only a few releases, so concurrent writers avoid sorting the output (12 rows per line) by release.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def survey_rows(lake: Lake) -> PartitionedTable:
    """Return the long-format survey table, partitioned by release."""
    return lake.partitioned("survey_rows", "file_name")


def read_stored_reports(lake: Lake) -> DataFrame:
    """Read the reports from all stored releases in the wide format used for comparisons."""
    return survey.to_wide(survey_rows(lake).read())


def survey_files(lake: Lake) -> MergedTable:
    """Return the metadata table for ingested monthly releases: status, column count, ID columns, line count and digest."""
    return lake.keyed("survey_files", "file_name")


def current_survey(lake: Lake) -> MergedTable:
    """Return the table holding the latest report for each place and month."""
    return lake.merged("current_survey", survey.latest_reports)


def refresh_month_index(lake: Lake) -> MergedTable:
    """Refresh and return the index of stored releases by month, with a ``month_digest`` of their reported units.

    Only changed releases are processed. A month that no longer appears in a release gets a null digest.
    """
    table = lake.keyed("survey_months", "permit_month", "file_name")
    cursor = ChangeCursor(survey_files(lake), table.name)
    if cursor.is_behind:
        changed_files = cursor.changes().select("file_name")
        units = (
            survey_rows(lake)
            .read_partitions(changed_files)
            .filter(F.col("measure") == "Units")
        )
        month_digests = (
            units.groupBy(F.col("survey_date").alias("permit_month"), "file_name")
            .agg(content_digest(*survey.LONG_COLUMNS).alias("month_digest"))
            .filter(F.col("permit_month").rlike(r"\A\d{6}\z"))
        )
        if table.has_rows():
            previous_digests = (
                table.read()
                .filter(build_pushdown_filter(changed_files, "file_name"))
                .join(changed_files, "file_name", "left_semi")
            )
            joined = month_digests.join(
                previous_digests.withColumnRenamed("month_digest", "old"),
                ["permit_month", "file_name"],
                "full",
            )
            month_digests = joined.filter("NOT month_digest <=> old").drop("old")
        table.merge(month_digests)
        cursor.advance()
    return table


def county_codes_table(lake: Lake) -> PartitionedTable:
    """Return the county code table, partitioned by file."""
    return lake.partitioned("county_codes", "file_name")


def county_code_files(lake: Lake) -> MergedTable:
    """Return the metadata table for ingested county code files: row count, column count and digest."""
    return lake.keyed("county_code_files", "file_name")


def ingest_releases(lake: Lake, lines: DataFrame) -> PartitionedTable:
    """Load complete monthly releases into the long-format table, overwriting releases with the same name.

    ID columns other than the four report keys are stored in the ``other_ids`` map. The shuffle happens
    before each line is unpivoted into 12 rows.
    """
    releases = survey.MonthlyReleases(lines)
    table = survey_rows(lake)
    write_session = session_with_settings(
        lines.sparkSession, _CONCURRENT_WRITER_SETTINGS
    )
    reports = rebalance(
        rebind_to_session(write_session, releases.reports()), ["file_name"], "line_no"
    )
    overlong_lines = releases.overlong_lines().withColumn(
        "reason", F.lit("overlong_line")
    )
    invalid_files = releases.layouts.filter(F.col("status") != "ok").select(
        "file_name", F.col("status").alias("reason")
    )
    run_concurrently(
        lake.spark,
        lambda: table.write(
            reports, clustered=True, replacing=releases.layouts, expand=survey.to_long
        ),
        lambda: lake.set_aside(
            REJECTED_SURVEY_INPUT,
            overlong_lines.unionByName(invalid_files, allowMissingColumns=True),
        ),
    )
    survey_files(lake).merge(releases.layouts)
    return table


def ingest_county_codes(lake: Lake, files: DataFrame) -> PartitionedTable:
    """Load county code files into a table partitioned by file, overwriting files with the same name."""
    table = county_codes_table(lake)
    table.write(county_codes.code_rows(files), replacing=files)
    county_code_files(lake).merge(county_codes.file_sizes(files))
    return table


def ingest_changed_releases(lake: Lake, lines: DataFrame) -> None:
    """Load only new or changed releases."""
    _ingest_changed(
        lake,
        lines,
        survey.compute_release_digests(lines),
        survey_files(lake),
        ingest_releases,
    )


def ingest_changed_codes(lake: Lake, files: DataFrame) -> None:
    """Load only new or changed county code files."""
    _ingest_changed(
        lake,
        files,
        county_codes.file_sizes(files),
        county_code_files(lake),
        ingest_county_codes,
    )


def _ingest_changed(
    lake: Lake,
    df: DataFrame,
    digests: DataFrame,
    metadata_table: MergedTable,
    ingest_fn: Callable,
) -> None:
    if metadata_table.exists():
        digests = materialize(digests)
        ingested_files = metadata_table.read().filter(
            build_pushdown_filter(digests, "file_name")
        )
        changed_files = Lookup(
            digests.join(ingested_files, ["file_name", "digest"], "left_anti").select(
                "file_name"
            )
        )
        if changed_files.rows.isEmpty():
            log.info("%s is up to date", metadata_table.name)
            return
        df = df.join(changed_files.join_side, "file_name", "left_semi")
    ingest_fn(lake, df)


def extract_id_column_names(lake: Lake, lines: DataFrame) -> DataFrame:
    """Return the ID column names of each valid file, and report files with a missing header line."""
    layouts = lake.report("survey_layouts", survey.layouts(lines))
    lake.report_problems(
        "files_without_header",
        layouts.filter(F.col("status") == "no_header").select("file_name"),
    )
    return layouts.select(
        "file_name", F.posexplode("id_names").alias("column_no", "column_name")
    )


def merge_releases(lake: Lake, lines: DataFrame) -> DataFrame:
    """Upsert complete releases into the table of current reports and return it with measures parsed as numbers.

    Precedence depends only on the lines themselves, so the merge is idempotent and order-independent.
    """
    reports = survey.reports(lines)
    table = current_survey(lake)
    reports_missing_keys = reports.filter(~survey.has_required_keys()).select(
        *survey.LINE_KEY, *survey.REPORT_KEY, "figures"
    )
    run_concurrently(
        lake.spark,
        lambda: table.merge(survey.latest_reports(reports)),
        lambda: lake.set_aside("unidentified_survey_lines", reports_missing_keys),
    )
    return survey.parse_measures(table.read())


def publish_permit_totals(
    lake: Lake, modelled_permits: DataFrame, folder: str
) -> DataFrame:
    """Aggregate permits into the survey's wide layout and write the totals to ``folder`` as monthly releases.

    Previously published output for the same month is fully overwritten.
    """
    totals = lake.report(
        "permits_in_survey_layout", survey_layout.compute_wide_totals(modelled_permits)
    )
    folder = str(folder).rstrip("/")
    parent, _, folder_name = folder.rpartition("/")
    files = survey_layout.render_release_files(totals)
    if FileSystem(lake.spark, folder).exists(folder):
        files = survey_layout.with_stale_parts_emptied(
            materialize(files), list_folders(lake.spark, [folder])
        )
    files = files.withColumn("dest_folder", F.lit(folder_name))
    write_results = lake.report("published_releases", write_files(files, parent or "."))
    if failure := write_results.dropna(subset="error").first():
        raise OSError(f"could not publish {failure.dest_name}: {failure.error}")
    return totals
