"""Permit totals in the wide layout of a survey release."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.cells import to_count
from plumbline.functions.csv_text import join_cells
from plumbline.functions.file_names import MONTHLY_RELEASE_SUFFIX
from plumbline.operators.joins import join_lookup
from plumbline.operators.projection import with_pushdown_barrier
from plumbline.schemas import MEASURES, UNIT_GROUPS

PLACE_MONTH_KEY = ["permit_month", "state_fips", "county_fips", "jurisdiction"]
LINES_PER_FILE = 100_000

_GROUP_SUFFIXES = dict(zip(UNIT_GROUPS, ("1", "2", "3_4", "5")))
_MEASURE_NAMES = ("bldgs", "units", "value")

# Every release starts with two header lines and a blank line.
_RELEASE_HEADER = (
    "Survey,State,County,Place,,1-unit,,,2-units,,,3-4 units,,,5+ units,\n"
    f"Date,Code,Code,Name,{','.join(MEASURES * len(UNIT_GROUPS))}\n"
    "\n"
)


def compute_wide_totals(modelled: DataFrame) -> DataFrame:
    """Aggregate to one row per place and month, with buildings, units and value for each survey unit group."""
    records = with_pushdown_barrier(modelled, *PLACE_MONTH_KEY, "unit_group").select(
        *PLACE_MONTH_KEY,
        "unit_group",
        F.lit(1).alias("bldgs"),
        F.coalesce(to_count(F.col("pmt_units")), F.lit(0)).alias("units"),
        F.coalesce(to_count(F.col("pmt_value")), F.lit(0)).alias("value"),
    )
    unit_group = F.col("unit_group")
    is_reportable = (
        (F.col("jurisdiction") != "")
        & F.col("permit_month").isNotNull()
        & unit_group.isin(*UNIT_GROUPS)
    )

    def sum_for_group(group: str, measure: str) -> Column:
        return F.sum(F.when(unit_group == group, F.col(measure)).otherwise(0))

    aggregations = [
        sum_for_group(group, measure).alias(f"{measure}_{suffix}")
        for group, suffix in _GROUP_SUFFIXES.items()
        for measure in _MEASURE_NAMES
    ]
    return records.filter(is_reportable).groupBy(*PLACE_MONTH_KEY).agg(*aggregations)


def render_release_files(
    totals: DataFrame, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Render ``compute_wide_totals`` output as monthly releases: ``permit_month``, ``dest_name`` and ``content``.

    Large months are split into part files of about ``lines_per_file`` lines, each a standalone release.
    The format does not support line breaks in names, so they are replaced with spaces.
    """
    cells = F.array(*[F.col(name).cast("string") for name in totals.columns])
    line = F.translate(join_cells(cells), "\r\n", "  ")
    part_counts = totals.groupBy("permit_month").agg(
        F.ceil(F.count("*") / lines_per_file).alias("parts")
    )
    lines_with_part = join_lookup(totals, part_counts, ["permit_month"]).select(
        "permit_month",
        F.pmod(F.xxhash64(*PLACE_MONTH_KEY), "parts").alias("part"),
        line.alias("line"),
    )
    text = F.concat(
        F.lit(_RELEASE_HEADER),
        F.array_join(F.sort_array(F.collect_list("line")), "\n"),
        F.lit("\n"),
    )
    name = F.format_string(
        f"permits-%s-%s{MONTHLY_RELEASE_SUFFIX}", "permit_month", "part"
    )
    files = lines_with_part.groupBy("permit_month", "part").agg(
        F.encode(text, "UTF-8").alias("content")
    )
    return files.select("permit_month", name.alias("dest_name"), "content")


def with_stale_parts_emptied(files: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Add a header-only release for each ``file_name`` in ``existing_files`` that is a stale part of a month in ``files``.

    Writing the result fully overwrites each month, even if it now has fewer parts.
    """
    month = F.regexp_extract(
        "file_name", rf"\Apermits-(\d+)-\d+{re.escape(MONTHLY_RELEASE_SUFFIX)}\z", 1
    )
    existing_parts = existing_files.select(
        month.alias("permit_month"), F.col("file_name").alias("dest_name")
    )
    stale_parts = existing_parts.join(files, "permit_month", "left_semi").join(
        files, "dest_name", "left_anti"
    )
    return files.unionByName(
        stale_parts.withColumn("content", F.lit(_RELEASE_HEADER.encode()))
    )
