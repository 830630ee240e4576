"""Helpers for joining a large table to a smaller one, broadcasting it based on its measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from plumbline.functions.arrays import sql_literal
from plumbline.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Maximum number of keys pushed down to a scan for data skipping.
HINTED_KEYS = 256

_BYTES_PER_FIELD = 16


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows if there are at most ``max_rows``, otherwise return None. Never returns a partial result."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


class Lookup:
    """The smaller side of a join, materialized and measured to decide whether to broadcast it.

    ``rows`` is the materialized DataFrame, and ``join_side`` adds a broadcast hint if it is small enough.
    Materializing also helps when it is large: Spark applies skew join optimization only when both sides
    come directly from a shuffle, which is not the case after an aggregation on the join key.
    """

    def __init__(self, df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        observation = Observation()
        row_bytes = F.octet_length(
            F.struct("*").cast("string")
        ) + _BYTES_PER_FIELD * len(df.columns)
        self.rows = materialize(
            df.observe(observation, F.sum(row_bytes).alias("bytes"))
        )
        self.is_small = (observation.get["bytes"] or 0) <= max_broadcast_bytes
        self.join_side = F.broadcast(self.rows) if self.is_small else self.rows


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str | Column], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a smaller lookup table without sending all rows of a skewed key to one task."""
    return df.join(Lookup(lookup_df).join_side, list(on), how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_aliases = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows of ``df`` that match a row of ``keys_df`` on ``keys``."""
    return join_lookup(df, keys_df.select(*keys), keys, "left_semi").select(*df.columns)


def build_pushdown_filter(keys_df: DataFrame, *keys: str) -> Column:
    """Build a predicate that lets a scan of sorted Parquet skip pages containing none of a small set of keys.

    It keeps every row that matches ``keys_df`` on ``keys``, so it never changes the result of a join with ``keys_df``.
    """
    key_rows = collect_if_small(keys_df.select(*keys).dropna(), HINTED_KEYS)
    if not key_rows:
        return F.lit(key_rows is None)
    in_lists = [
        ", ".join(sorted(set(map(sql_literal, values)))) for values in zip(*key_rows)
    ]
    return F.expr(
        " AND ".join(f"{key} IN ({values})" for key, values in zip(keys, in_lists))
    )
