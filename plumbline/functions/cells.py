"""Parse string cells as missing values, numbers and dates. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.arrays import string_array_literal

# Missing-value markers written by spreadsheets and statistics packages.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MAX_COUNT = 10**12

# Dates outside this year range are sentinel values such as 9999-12-31, or typos.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?)) *\z"
)
_PLAIN_COUNT_PATTERN = r"\A\d{1,12}\z"

# Matches FIRST_YEAR to LAST_YEAR, so a single regex match validates both a date's format and its range.
_YEAR_PATTERN = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

_DATE_FORMAT_PATTERNS = {
    "iso": rf"{_YEAR_PATTERN}-\d\d-\d\d",
    "iso_time": rf"{_YEAR_PATTERN}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "slash": rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}",
    "compact": rf"{_YEAR_PATTERN}(\d\d)(\d\d)",
}


def replace_missing(cell: Column, fill_value: str | None) -> Column:
    """Replace nulls and missing-value markers with ``fill_value``."""
    return F.when(
        ~F.array_contains(string_array_literal(MISSING_MARKERS), cell), cell
    ).otherwise(fill_value)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.ltrim(text) == ""


def to_number(text: Column) -> Column:
    """Parse the text as a double. Stricter than a cast, which also accepts ``5d``, ``0x1p4`` and ``nan``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_count(text: Column) -> Column:
    """Parse the text as a bigint if it is a whole number from 0 to ``MAX_COUNT``, such as ``2.0`` or ``1e1``."""
    number = to_number(text)
    is_count = number.between(0, MAX_COUNT) & (number == F.rint(number))
    return F.when(text.rlike(_PLAIN_COUNT_PATTERN), text.try_cast("bigint")).when(
        is_count, number.try_cast("bigint")
    )


def sum_counts(text: Column) -> Column:
    """Sum the cells that parse as counts, treating all others as 0."""
    return F.sum(F.coalesce(to_count(text), F.lit(0)))


def _matches_date_format(text: Column, *formats: str) -> Column:
    return text.rlike(
        rf"\A *(?:{'|'.join(_DATE_FORMAT_PATTERNS[fmt] for fmt in formats)}) *\z"
    )


def to_date(text: Column) -> Column:
    """Parse a date in ``YYYY-MM-DD`` (with an optional time), ``M/D/YYYY`` or ``YYYYMMDD`` format."""
    iso_text = (
        F.when(
            _matches_date_format(text, "iso", "iso_time"),
            F.substring(F.ltrim(text), 1, 10),
        )
        .when(
            _matches_date_format(text, "slash"),
            F.regexp_replace(text, _DATE_FORMAT_PATTERNS["slash"], "$3-$1-$2"),
        )
        .when(
            _matches_date_format(text, "compact"),
            F.regexp_replace(text, _DATE_FORMAT_PATTERNS["compact"], "$1-$2-$3"),
        )
    )
    return iso_text.try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Return the date format (``iso``, ``iso_time``, ``slash`` or ``compact``), or null for an invalid date."""
    format_name = F.coalesce(
        *[
            F.when(_matches_date_format(text, name), name)
            for name in _DATE_FORMAT_PATTERNS
        ]
    )
    return F.when(to_date(text).isNotNull(), format_name)


def format_year_month(date: Column, separator: str = "") -> Column:
    """Format a date's year and month as a string, independent of the session time zone."""
    return F.replace(
        F.substring(date.cast("string"), 1, 7), F.lit("-"), F.lit(separator)
    )


def format_utc_iso(timestamp: Column) -> Column:
    """Format a timezone-naive UTC timestamp as ISO 8601, with microseconds unless they are zero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    return F.concat(
        F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text),
        F.lit("+00:00"),
    )
