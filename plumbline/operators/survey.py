"""Parse the survey's text releases into reports and convert between wide and long formats.

A *report* is one data line for a place and month. Its value cells (the last twelve columns, where present) are stored
in the ``figures`` array. Jobs use reports wherever possible because the long table has twelve times as many rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.errors import fail_if_any
from plumbline.functions import csv_text
from plumbline.functions.arrays import suffix_duplicate_names, string_array_literal
from plumbline.functions.cells import is_blank, replace_missing, to_count
from plumbline.functions.digests import (
    content_digest,
    merge_partial_digests,
    partial_digests,
)
from plumbline.functions.file_names import is_monthly_release
from plumbline.functions.text import trim_whitespace
from plumbline.operators.joins import Lookup
from plumbline.operators.ordering import first_per_key
from plumbline.operators.projection import with_pushdown_barrier
from plumbline.schemas import MEASURES, UNIT_GROUPS

FIRST_DATA_LINE = 3
NUM_VALUE_COLUMNS = len(UNIT_GROUPS) * len(MEASURES)

# Maps header names to the ID columns that make up the report key.
ID_COLUMNS = {
    "Survey_Date": "survey_date",
    "State_Code": "state_code",
    "County_Code": "county_code",
    "Place_Name": "place_name",
}
REPORT_KEY = list(ID_COLUMNS.values())
LINE_KEY = ["file_name", "line_no"]
LONG_COLUMNS = [*LINE_KEY, "unit_group", "measure", *REPORT_KEY, "value"]
MEASURE_COLUMNS = dict(zip(MEASURES, ("bldgs", "units", "dollars")))


def _is_data_line() -> Column:
    return (F.col("line_no") >= FIRST_DATA_LINE) & ~is_blank(F.col("line"))


def _file_status(has_header: Column, width: Column) -> Column:
    return (
        F.when(~has_header, "no_header")
        .when(width.isNull(), "no_data")
        .when(width <= NUM_VALUE_COLUMNS, "too_narrow")
        .otherwise("ok")
    )


def _id_column_names(
    upper_header: Column, lower_header: Column, num_columns: Column
) -> Column:
    def build_name(index: Column) -> Column:
        name_parts = [
            trim_whitespace(F.split_part(line, F.lit(","), index))
            for line in (upper_header, lower_header)
        ]
        return F.translate(
            F.btrim(F.concat_ws("_", *name_parts), F.lit("_")), " -", "__"
        )

    return F.transform(F.sequence(F.lit(1), num_columns), build_name)


def _digest() -> Column:
    return content_digest("line_no", "line").alias("digest")


def compute_release_digests(lines: DataFrame) -> DataFrame:
    """Compute a ``digest`` of the lines in each monthly release."""
    return (
        lines.filter(is_monthly_release(F.col("file_name")))
        .groupBy("file_name")
        .agg(_digest())
    )


def layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``status``, ``width``, number of ``lines``, ``digest`` and, if valid, ``id_names``.

    Aggregating a string column would force a sort of every line. To avoid that, the first aggregation puts the two
    header lines in their own groups and uses only numeric aggregates for the rest of the file.
    """
    line, line_no = F.col("line"), F.col("line_no")
    header_lines = F.when(line_no == 0, line).alias("upper"), F.when(
        line_no == 1, line
    ).alias("lower")
    partial_stats = lines.groupBy("file_name", *header_lines).agg(
        F.count("*").alias("lines"),
        *partial_digests("line_no", "line"),
        F.min_by(csv_text.count_cells(line), F.when(_is_data_line(), line_no)).alias(
            "width"
        ),
    )
    file_stats = partial_stats.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        merge_partial_digests().alias("digest"),
        F.max("width").alias("width"),
        F.max("upper").alias("upper"),
        F.max("lower").alias("lower"),
    )
    upper = F.col("upper")
    lower = F.col("lower")
    width = F.col("width")
    return (
        file_stats.withColumn(
            "status", _file_status(upper.isNotNull() & lower.isNotNull(), width)
        )
        .withColumn(
            "names",
            F.when(
                F.col("status") == "ok",
                _id_column_names(upper, lower, width - NUM_VALUE_COLUMNS),
            ),
        )
        .select(
            "file_name",
            "status",
            "width",
            "lines",
            "digest",
            suffix_duplicate_names(F.col("names")).alias("id_names"),
        )
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's load status and its counts of short, overlong and duplicate lines.

    Lines are first grouped by cell count, so the width is known without a second pass. The list
    collected for each file has one entry per distinct cell count, not per line.
    """
    line_no = F.col("line_no")
    cell_count = F.array_size(csv_text.split_cells(F.col("data_line")))
    distinct_lines = lines.groupBy(
        "file_name", F.when(_is_data_line(), F.col("line")).alias("data_line")
    ).agg(
        F.count("*").alias("lines"),
        F.min(line_no).alias("first_line"),
        F.count_if(line_no.between(0, 1)).alias("header_lines"),
    )
    by_cell_count = distinct_lines.groupBy("file_name", cell_count.alias("cells")).agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("texts"),
        F.min("first_line").alias("first_line"),
        F.sum("header_lines").alias("header_lines"),
    )
    is_data = F.col("cells").isNotNull()
    file_stats = by_cell_count.groupBy("file_name").agg(
        (F.sum("header_lines") == 2).alias("has_header"),
        F.min_by("cells", F.when(is_data, F.col("first_line"))).alias("width"),
        F.sum(F.when(is_data, F.col("lines")).otherwise(0)).alias("data_lines"),
        F.sum(F.when(is_data, F.col("lines") - F.col("texts")).otherwise(0)).alias(
            "repeated_lines"
        ),
        F.collect_list(F.struct("cells", "lines")).alias("tally"),
    )

    def count_width_mismatches(sign: int) -> Column:
        mismatches = F.filter(
            "tally", lambda entry: F.signum(entry["cells"] - F.col("width")) == sign
        )
        return F.aggregate(
            mismatches, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["lines"]
        )

    return file_stats.select(
        "file_name",
        is_monthly_release(F.col("file_name")).alias("is_monthly"),
        _file_status(F.col("has_header"), F.col("width")).alias("status"),
        "width",
        "data_lines",
        count_width_mismatches(-1).alias("short_lines"),
        count_width_mismatches(1).alias("long_lines"),
        "repeated_lines",
    )


class MonthlyReleases:
    """Parser for the monthly releases in a DataFrame of survey lines, using each file's own header.

    ``layouts`` has one materialized row per release. It is joined to the lines, which are not shuffled unless
    there are too many releases to broadcast.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines.filter(is_monthly_release(F.col("file_name")))
        positions = csv_text.locate_columns(F.col("id_names"), list(ID_COLUMNS))
        # A suffixed duplicate can collide with an existing column name, so apply the suffixes a second time.
        file_layouts = layouts(self._lines).withColumn(
            "id_names", suffix_duplicate_names(F.col("id_names"))
        )
        self._layouts = Lookup(file_layouts.withColumn("positions", positions))
        self.layouts = self._layouts.rows.drop("positions")

    def _data_lines(self, prefilter: Column) -> DataFrame:
        valid_layouts = self._layouts.join_side.filter(F.col("status") == "ok")
        lines = (
            self._lines.filter(_is_data_line())
            .join(valid_layouts, "file_name")
            .filter(prefilter)
        )
        return with_pushdown_barrier(
            lines.withColumn("cells", csv_text.split_cells(F.col("line"))), "cells"
        )

    def overlong_lines(self) -> DataFrame:
        """Return data lines with more cells than their file's width, which cannot be mapped to columns."""
        comma_count = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit(","))
        )
        candidates = self._data_lines(comma_count >= F.col("width"))
        return candidates.filter(F.size("cells") > F.col("width")).select(
            *LINE_KEY, "line"
        )

    def reports(self) -> DataFrame:
        """Parse each data line into ``REPORT_KEY``, ``other_ids`` and ``figures``, skipping overlong lines."""
        cells = F.col("cells")
        positions = F.col("positions")
        width = F.col("width")
        valid_lines = self._data_lines(F.lit(True)).filter(F.size(cells) <= width)
        return valid_lines.select(
            *LINE_KEY,
            *csv_text.extract_known_cells(cells, positions, REPORT_KEY, None),
            csv_text.extract_extra_cells(cells, positions, None).alias("other_ids"),
            F.slice(cells, width - NUM_VALUE_COLUMNS + 1, NUM_VALUE_COLUMNS).alias(
                "figures"
            ),
        )


def reports(lines: DataFrame) -> DataFrame:
    """Parse the reports of all valid monthly releases."""
    return MonthlyReleases(lines).reports()


def _value_at(group_index: Column, measure: str) -> Column:
    return replace_missing(
        F.get("figures", group_index * len(MEASURES) + MEASURES.index(measure)), None
    )


def report_value(unit_group: Column, measure: str) -> Column:
    """Return a report's string value for a unit group and measure, or null if the group is not in the survey."""
    group_index = (
        F.array_position(string_array_literal(UNIT_GROUPS), unit_group) - 1
    ).cast("int")
    return _value_at(group_index, measure)


def to_long(wide: DataFrame) -> DataFrame:
    """Unpivot each report into twelve rows, one per ``unit_group`` and ``measure``, keeping null values."""
    measures = [F.col(name).alias(measure) for measure, name in MEASURE_COLUMNS.items()]
    long = unpivot_unit_groups(wide).unpivot(
        [*wide.drop("figures").columns, "unit_group"], measures, "measure", "value"
    )
    return long.select(*LONG_COLUMNS, *long.drop(*LONG_COLUMNS).columns)


def to_wide(long: DataFrame) -> DataFrame:
    """Pivot long-format rows back into reports. Missing figures are null."""
    figures = [
        F.max(
            F.when(
                (F.col("unit_group") == group) & (F.col("measure") == measure),
                F.col("value"),
            )
        )
        for group in UNIT_GROUPS
        for measure in MEASURES
    ]
    return long.groupBy(*LINE_KEY, *REPORT_KEY).agg(F.array(*figures).alias("figures"))


def unpivot_unit_groups(wide: DataFrame) -> DataFrame:
    """Unpivot each report into four rows, one per unit group, with ``bldgs``, ``units`` and ``dollars`` as strings."""
    exploded = wide.select(
        "*",
        F.posexplode(string_array_literal(UNIT_GROUPS)).alias(
            "group_index", "unit_group"
        ),
    )
    measures = {
        name: _value_at(F.col("group_index"), measure)
        for measure, name in MEASURE_COLUMNS.items()
    }
    return exploded.withColumns(measures).drop("figures", "group_index")


def pivot_measures(wide: DataFrame, strict: bool = False) -> DataFrame:
    """Return the three measures per file, report key and unit group. Duplicate keys get null values.

    With ``strict``, a duplicate key raises an error.
    """
    grouped = wide.groupBy("file_name", *REPORT_KEY).agg(
        F.count("*").alias("source_lines"),
        (F.count("*") > 1).alias("is_duplicate"),
        F.when(F.count("*") == 1, F.any_value("figures")).alias("figures"),
    )
    if strict:
        fail_if_any(
            grouped.filter("is_duplicate").select("file_name", *REPORT_KEY),
            "reported more than once",
        )
    return unpivot_unit_groups(grouped).select(
        "file_name",
        *REPORT_KEY,
        "unit_group",
        "source_lines",
        "is_duplicate",
        *MEASURE_COLUMNS.values(),
    )


def has_required_keys() -> Column:
    """Check that a report's month, state and place are not null. The county is optional."""
    return (
        F.col("survey_date").isNotNull()
        & F.col("state_code").isNotNull()
        & F.col("place_name").isNotNull()
    )


def latest_reports(wide: DataFrame) -> DataFrame:
    """Deduplicate reports that have the required keys, keeping the greatest file name, then highest line number."""
    valid_reports = wide.select(*REPORT_KEY, *LINE_KEY, "figures").filter(
        has_required_keys()
    )
    return first_per_key(
        valid_reports, REPORT_KEY, F.desc("file_name"), F.desc("line_no")
    )


def parse_measures(wide: DataFrame) -> DataFrame:
    """Apply ``unpivot_unit_groups`` and parse each measure as a count. Invalid values become null."""
    counts = [to_count(F.col(name)).alias(name) for name in MEASURE_COLUMNS.values()]
    return unpivot_unit_groups(wide).select(
        *REPORT_KEY, "unit_group", *LINE_KEY, *counts
    )


def compute_current_counts(lines: DataFrame) -> DataFrame:
    """Return the survey counts per place, month and unit group, with all revisions applied."""
    return parse_measures(latest_reports(reports(lines)))


def rollup_by_geography(counts: DataFrame) -> DataFrame:
    """Compute totals per month and unit group at the county, state and national ``level``.

    Pre-aggregates by county so that the three grouping sets expand county rows rather than place rows.
    """
    base_keys = ["survey_date", "unit_group"]
    measures = list(MEASURE_COLUMNS.values())
    keys = [*base_keys, "state_code", "county_code"]
    county_totals = counts.groupBy(*keys).agg(
        F.count("*").alias("places"), *[F.sum(m).alias(m) for m in measures]
    )
    level = F.when(F.grouping("state_code") == 1, "total").when(
        F.grouping("county_code") == 1, "state"
    )
    totals = county_totals.groupingSets([keys, keys[:-1], base_keys], *keys).agg(
        level.otherwise("county").alias("level"),
        *[F.sum(name).alias(name) for name in ("places", *measures)],
    )
    return totals.select("level", *keys, "places", *measures)
