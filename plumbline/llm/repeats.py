"""Salting of duplicate rows, so that a seeded hash distributes them like distinct rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.frames import store
from plumbline.operators.joins import Lookup
from plumbline.operators.ordering import with_row_number


class DuplicateHashes:
    """Tracks the row hashes (column ``lot``) that occur more than once in ``df`` within a ``group_cols`` group."""

    def __init__(self, df: DataFrame, group_cols: Sequence[str] = ()):
        self._key = [*group_cols, "lot"]
        self._repeated = Lookup(
            df.groupBy(*self._key).count().filter("count > 1").drop("count")
        )
        self._exist = not self._repeated.rows.isEmpty()

    def with_own_lots(self, df: DataFrame) -> DataFrame:
        """Rehash duplicates so that each has a unique ``lot``. ``df`` must hold the same rows, with any columns.

        Large duplicate groups are numbered across multiple tasks. A group's set of hashes is independent of
        partitioning, but the assignment of those hashes to individual rows is not.
        """
        if not self._exist:
            return df
        duplicates = df.join(self._repeated.join_side, self._key, "left_semi")
        materialized = store(
            duplicates.withColumn("serial", F.monotonically_increasing_id())
        )
        numbered = with_row_number(
            materialized, self._key, ["serial"], [F.shiftright("serial", 16)], "repeat"
        )
        salted = numbered.withColumn("lot", F.xxhash64("lot", "repeat")).drop(
            "serial", "repeat"
        )
        return df.join(self._repeated.join_side, self._key, "left_anti").unionByName(
            store(salted)
        )
