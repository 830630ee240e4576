"""Parse file types and dates from the names of delivered and published files."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.cells import FIRST_YEAR, LAST_YEAR, to_date

# Patterns for the three file types a feed releases, keyed by the registry set that tracks their names.
RELEASE_NAME_PATTERNS = {
    "weekly_files": r"data-feed-\d{4}-\d+\.csv",
    "imputation_files": r"data-feed-permit-imputations-\d{4}-\d+\.csv",
    "issued_date_files": r"data-feed_issued-dates-\d{4}-\d{2}-\d{2}\.csv",
}

# A file is treated as CSV if its name contains "csv" anywhere after the first character, as in X.CSV or x.csv.bak.
CSV_NAME_PATTERN = "(?is).csv"

# A weekly file's partition key is this prefix followed by the date of the week's Monday.
WEEKLY_KEY_PREFIX = "cm_orig_"

# File name suffix of monthly survey releases; any other suffix indicates an annual release.
MONTHLY_RELEASE_SUFFIX = "c.txt"

_WEEKLY_NAME_PATTERN = r"\A[A-Za-z]+-[A-Za-z]+-(\d{4})-(\d+)"
_WEEKLY_SUFFIX_PATTERN = r"-(\d{4})-0*(\d+)\.csv\z"
_ARCHIVE_DAY_PATTERN = r"\d{4}_\d\d_\d\d"
_ARCHIVE_WEEK_PATTERN = r"(\d{4})_(\d\d)"


class NameSlice(NamedTuple):
    """A field sliced from a file name. Negative positions count from the end; ``end=None`` slices to the end."""

    start: int
    end: int | None
    field: str


# A release name such as SO2006A encodes the region, period and release type.
RELEASE_NAME_SLICES = (
    NameSlice(0, 2, "region_code"),
    NameSlice(2, -1, "date_str"),
    NameSlice(-1, None, "suffix"),
)


def classify_release_name(name: Column) -> Column:
    """Return the ``RELEASE_NAME_PATTERNS`` key whose pattern matches the full name, or null if none does."""
    return F.coalesce(
        *[
            F.when(name.rlike(rf"\A{pattern}\z"), file_type)
            for file_type, pattern in RELEASE_NAME_PATTERNS.items()
        ]
    )


def is_monthly_release(name: Column) -> Column:
    """Return whether the name has the monthly survey release suffix."""
    return name.endswith(MONTHLY_RELEASE_SUFFIX)


def is_weekly_name(name: Column) -> Column:
    """Return whether the name has a prefix like ``some-feed-2021-7``, without validating the week number."""
    return name.rlike(_WEEKLY_NAME_PATTERN)


def _extract_int(name: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(name, pattern, group).try_cast("int")


def week_monday(name: Column) -> Column:
    """Return the Monday of the ISO week in a weekly file name, or null for other names and invalid weeks."""
    year = _extract_int(name, _WEEKLY_NAME_PATTERN, 1)
    week = _extract_int(name, _WEEKLY_NAME_PATTERN, 2)
    first_week_date = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_add(first_week_date, 7 * (week - 1) - F.weekday(first_week_date))
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    return F.when((year >= FIRST_YEAR) & week.between(1, weeks_in_year), monday)


def partition_key(name: Column) -> Column:
    """Return the date-based key for a weekly file name (null if the week is invalid), or any other name unchanged."""
    weekly_key = F.concat(
        F.lit(WEEKLY_KEY_PREFIX),
        F.translate(week_monday(name).cast("string"), "-", "_"),
    )
    return F.when(is_weekly_name(name), weekly_key).otherwise(name)


def week_sort_key(path: Column) -> Column:
    """Build a string sort key from the year and week in a ``-YYYY-W.csv`` suffix. Other paths sort first.

    The week is length-prefixed so that it sorts numerically regardless of its number of digits.
    """
    year = F.regexp_extract(path, _WEEKLY_SUFFIX_PATTERN, 1)
    week = F.regexp_extract(path, _WEEKLY_SUFFIX_PATTERN, 2)
    return F.concat(
        F.lpad(year, 4, " "), F.lpad(F.length(week).cast("string"), 4, "0"), week
    )


def archive_date_rule(name: Column) -> Column:
    """Return the date format of an archive file name: ``day`` (``YYYY_MM_DD``), ``week`` (``YYYY_WW``) or ``none``."""
    return (
        F.when(name.rlike(_ARCHIVE_DAY_PATTERN), "day")
        .when(name.rlike(_ARCHIVE_WEEK_PATTERN), "week")
        .otherwise("none")
    )


def parse_archive_date(name: Column) -> Column:
    """Parse the date from an archive file name.

    Archives don't use ISO weeks: week 1 starts on the year's first Monday, and week 0 on the Monday
    on or before 1 January.
    """
    parsed_date = to_date(
        F.translate(F.regexp_extract(name, _ARCHIVE_DAY_PATTERN, 0), "_", "-")
    )
    year = _extract_int(name, _ARCHIVE_WEEK_PATTERN, 1)
    week = _extract_int(name, _ARCHIVE_WEEK_PATTERN, 2)
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    day_before_week = F.date_add(
        year_start, F.when(week == 0, -7).otherwise(7 * week - 8)
    )
    monday = F.when(
        year.between(FIRST_YEAR, LAST_YEAR) & (week <= 53),
        F.next_day(day_before_week, "Monday"),
    )
    return F.when(name.rlike(_ARCHIVE_DAY_PATTERN), parsed_date).when(
        name.rlike(_ARCHIVE_WEEK_PATTERN), monday
    )


def slice_text(text: Column, start: int, end: int | None) -> Column:
    """Return the substring from ``start`` (inclusive) to ``end`` (exclusive), clamped to the string's bounds."""
    length = F.length(text)

    def resolve_offset(position: int) -> Column:
        return (
            F.lit(position)
            if position >= 0
            else F.greatest(length + position, F.lit(0))
        )

    stop = length if end is None else resolve_offset(end)
    return F.substr(text, resolve_offset(start) + 1, stop - resolve_offset(start))
