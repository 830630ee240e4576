"""Helpers for array columns."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal. Strings with special or non-ASCII characters are hex-encoded to avoid escaping."""
    if isinstance(value, int):
        return str(value)
    if re.fullmatch(r"[A-Za-z0-9_ .,;:/=+|<>#~-]*", value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal in a single JVM call; ``lit`` needs several calls per element."""
    return F.expr(
        f"cast(array({', '.join(map(sql_literal, values))}) AS array<string>)"
    )


def drop_first(items: Column, count: int) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.filter(items, lambda _, index: index >= count)


def suffix_duplicate_names(names: Column) -> Column:
    """Append ``_2`` to the second occurrence of a name, ``_3`` to the third, and so on."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return F.when(prior_count == 0, name).otherwise(
            F.format_string("%s_%s", name, prior_count + 1)
        )

    return F.transform(names, add_suffix)


def explode_mappings(mappings: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per mapping, with the mapping's entries as columns."""
    return F.inline(
        F.array(
            *[
                F.struct(*[value.alias(name) for name, value in mapping.items()])
                for mapping in mappings
            ]
        )
    )
