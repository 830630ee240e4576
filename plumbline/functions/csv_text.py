"""Parse CSV text (RFC 4180) into records and cells.

Spark's CSV reader applies one schema to all files and provides no record numbers. The feeds need both
per-file headers and stable record positions, so they are parsed with column expressions. Repetition in the
patterns is possessive or atomic, which keeps matching linear and avoids stack overflows on long cells.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.arrays import string_array_literal
from plumbline.functions.cells import MISSING_MARKERS, is_blank, replace_missing

_QUOTED_CELL = r'"((?:[^"]+|"")*+)"'
_LINE_END = r"(?:\r?\n|\z)"
_NON_BLANK_RECORD = rf'(?<![^\n])(?! *+{_LINE_END})(?:[^"\r\n]+|"[^"]*"|\r(?!\n))++'
_COMMA_AND_CELL = r',((?:[^",]+|"[^"]*"|")*+)'
_NON_EMPTY_CELL = r'(?:[^",]+|"[^"]*")++'
_STRICT_CELL = rf'(?>{_QUOTED_CELL}|[^",\n]*)'

# The %s placeholder is the maximum number of cells after a row's first, or an empty string for no limit.
_STRICT_ROWS = rf"\A(?:{_STRICT_CELL}(?:,{_STRICT_CELL}){{0,%s}}+{_LINE_END})*+\z"

BAD_QUOTING = "a quote is unclosed or misplaced"
TOO_MANY_CELLS = "a record has more cells than the header"


def split_records(text: Column) -> Column:
    """Split a file into non-blank records, including the header. Quoted line breaks do not end a record."""
    return F.regexp_extract_all(text, F.lit(_NON_BLANK_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record on commas outside double quotes and unquote each cell."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_CELL), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def count_cells(record: Column) -> Column:
    """Count the cells that ``split_cells`` would return, without building the array."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    quote_aware_count = F.regexp_count(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_CELL)
    )
    return F.when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, _QUOTED_CELL, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.contains('"'), unquoted).otherwise(cell)


def first_record(text: Column) -> Column:
    """Return a file's first non-blank record, unparsed, or null if there is none."""
    return F.regexp_substr(text, F.lit(_NON_BLANK_RECORD))


def parse_header(text: Column) -> Column:
    """Return the cells of a file's first record, or an empty array if there is none."""
    return F.coalesce(split_cells(first_record(text)), string_array_literal([]))


def is_well_quoted(text: Column) -> Column:
    """Return whether all quotes in a record or file enclose whole cells or are escaped by doubling inside them."""
    return text.rlike(_STRICT_ROWS % "")


def detect_format_error(text: Column, num_columns: Column) -> Column:
    """Return the format error for a file whose header has ``num_columns`` cells, or null if it is well-formed."""
    valid_rows_pattern = F.format_string(
        _STRICT_ROWS, F.greatest(num_columns - 1, F.lit(0))
    )
    return F.when(
        ~F.rlike(text, valid_rows_pattern),
        F.when(is_well_quoted(text), TOO_MANY_CELLS).otherwise(BAD_QUOTING),
    )


def clear_missing_markers(record: Column) -> Column:
    """Replace missing-value markers in a correctly quoted record with empty cells, leaving other cells unchanged."""
    marker_pattern = "|".join(re.escape(marker) for marker in MISSING_MARKERS if marker)
    return F.regexp_replace(
        record,
        rf'(?:"(?:{marker_pattern})?"|{marker_pattern})(?![^,])|({_NON_EMPTY_CELL})',
        "$1",
    )


def mask_cells(record: Column) -> Column:
    """Replace each non-empty cell of a correctly quoted record with ``x``, as in ``x,,x``, for counting cells."""
    return F.regexp_replace(record, _NON_EMPTY_CELL, "x")


def join_cells(cells: Column) -> Column:
    """Serialize cells as a CSV record that round-trips through ``split_cells``. An otherwise blank record is quoted."""

    def quote(cell: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )

    def needs_quotes(text: Column) -> Column:
        return text.rlike(r'[",\r\n]')

    all_text = F.array_join(cells, "")
    escaped_cells = F.transform(
        cells, lambda cell: F.when(needs_quotes(cell), quote(cell)).otherwise(cell)
    )
    record = F.array_join(
        F.when(needs_quotes(all_text), escaped_cells).otherwise(cells), ",", ""
    )
    return F.when((F.size(cells) == 1) & is_blank(all_text), quote(all_text)).otherwise(
        record
    )


def locate_columns(header: Column, known_columns: Sequence[str]) -> Column:
    """Resolve column indices from a file's header, so they are computed once for all its records.

    Returns a struct: ``known`` holds the index of each of ``known_columns`` (-1 if absent), and ``other``
    maps the remaining names to their indices. Duplicate names resolve to their first occurrence.
    """

    def index_of(name: Column | str) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    known_names = string_array_literal(known_columns)
    other_names = F.array_except(header, known_names)
    return F.struct(
        F.transform(known_names, index_of).alias("known"),
        F.map_from_arrays(other_names, F.transform(other_names, index_of)).alias(
            "other"
        ),
    )


def extract_known_cells(
    cells: Column, positions: Column, names: Iterable[str], fill_value: str | None
) -> list[Column]:
    """Return the known cells in ``locate_columns`` order, aliased to ``names``. Missing values become ``fill_value``."""
    known_indices = positions["known"]
    return [
        replace_missing(F.get(cells, F.get(known_indices, index)), fill_value).alias(
            name
        )
        for index, name in enumerate(names)
    ]


def extract_extra_cells(
    cells: Column, positions: Column, fill_value: str | None
) -> Column:
    """Return the remaining cells as a map keyed by column name. Missing values become ``fill_value``."""
    return F.transform_values(
        positions["other"],
        lambda _, index: replace_missing(F.get(cells, index), fill_value),
    )
