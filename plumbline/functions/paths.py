"""Column expressions for building and parsing storage paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 255

# Value substituted into a path template when a run has no upstream key.
DEFAULT_UPSTREAM_KEY = "default_upstream"

# Matches characters that are illegal in file names, combination label separators, and runs of whitespace.
_UNSAFE_CHARS_PATTERN = r'[<>:"/\\|?*;=]|\p{IsWhite_Space}+'


def join_path(folder: Column, name: Column) -> Column:
    """Join a folder and a name with ``/``. Returns null if either is null."""
    return F.concat(folder, F.lit("/"), name)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last ``/``."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last ``/``, or an empty string if there is none."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def sanitize_filename(text: Column, max_length: int = MAX_NAME_LENGTH) -> Column:
    """Convert the text to a portable file name. The result may be empty."""
    return F.substring(
        F.btrim(F.regexp_replace(text, _UNSAFE_CHARS_PATTERN, "_"), F.lit("._")),
        1,
        max_length,
    )


def partition_path(key: Column) -> Column:
    """Convert a partition key to a path with one sanitized segment per ``|``-delimited dimension."""
    return F.array_join(
        F.transform(
            F.split(key, r"\|"), lambda dimension: sanitize_filename(dimension)
        ),
        "/",
    )


def fill_template(template: Column, values: Mapping[str, Column]) -> Column:
    """Substitute each ``{name}`` placeholder with its value. Placeholders inside values are not expanded."""
    placeholder_pattern = rf"\{{(?:{'|'.join(values)})\}}"
    tokens = F.split(template, f"(?={placeholder_pattern})|(?<={placeholder_pattern})")

    def substitute(token: Column) -> Column:
        return F.coalesce(
            *[F.when(token == f"{{{name}}}", value) for name, value in values.items()],
            token,
        )

    return F.array_join(F.transform(tokens, substitute), "")


def resolve_template(template: Column, dataset: Column, partition: Column) -> Column:
    """Resolve the output path for a ``partition_path`` from the template, defaulting to a folder named after the dataset."""
    values = {
        "filename": dataset,
        "partition_path": partition,
        "upstream_partition_key": F.lit(DEFAULT_UPSTREAM_KEY),
    }
    default_path = F.concat(
        join_path(sanitize_filename(dataset), partition), F.lit(".parquet")
    )
    return F.when(
        partition.isNotNull() & (template != ""), fill_template(template, values)
    ).otherwise(default_path)


def sibling_wildcard(path: Column) -> Column:
    """Return a glob, using forward slashes, that matches all Parquet files in the same folder as ``path``."""
    posix_path = F.translate(path, "\\", "/")
    return F.concat(
        F.left(posix_path, F.length(posix_path) - F.length(base_name(posix_path))),
        F.lit("*.parquet"),
    )
