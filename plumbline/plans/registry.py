"""The partition registry stored in the lake."""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import join_null_safe
from plumbline.operators.registry_keys import REGISTRY_KEY
from plumbline.schemas import TABLE_SCHEMAS
from plumbline.sinks.lake import Lake

_SCHEMA = TABLE_SCHEMAS["partition_registry"]
_KEY_COLUMNS = ["partition_key", "partition_set", "folder"]

# Tables support only one writer at a time, but concurrent stages all register keys.
_registry_locks: dict[str, threading.Lock] = {}


def _utc_now() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


class PartitionRegistry:
    """The partition keys registered in a lake, seeded from ``initial`` if the lake has no registry yet."""

    def __init__(self, lake: Lake, initial: DataFrame | None = None):
        self._table = lake.merged("partition_registry", sorted_by=REGISTRY_KEY)
        self._turn = _registry_locks.setdefault(self._table.path, threading.Lock())
        with self._turn:
            if initial is not None and not self._table.version():
                self._table.replace(initial.select(*_KEY_COLUMNS, "registered_at"))

    def read(self) -> DataFrame:
        """Return a snapshot of the registered keys. Later changes do not affect the returned DataFrame."""
        return self._table.read(_SCHEMA)

    def _entries(
        self, keys: DataFrame, pushdown_filter: Column | str = "true"
    ) -> DataFrame:
        new_keys = join_null_safe(
            keys.select(*_KEY_COLUMNS).distinct(),
            self.read().filter(pushdown_filter),
            REGISTRY_KEY,
            "anti",
        )
        return new_keys.withColumn("registered_at", _utc_now())

    def add(self, keys: DataFrame, pushdown_filter: Column | str = "true") -> int:
        """Register new keys and return the number added. ``pushdown_filter`` comes from ``build_pushdown_filter``."""
        with self._turn:
            return self._table.merge(self._entries(keys, pushdown_filter)).rows

    def apply(self, changes: DataFrame) -> None:
        """Add and remove keys according to their ``action`` in a single commit. Other rows are unchanged.

        If ``changes`` has no ``folder`` column, removals apply to every folder and additions get a null folder.
        """
        join_keys = [column for column in REGISTRY_KEY if column in changes.columns]
        removals = changes.filter(F.col("action") == "remove").select(*join_keys)
        additions = changes.filter(F.col("action") == "add")
        if "folder" not in changes.columns:
            additions = additions.withColumn("folder", F.lit(None).cast("string"))
        if removals.isEmpty():
            self.add(additions)
            return
        with self._turn:
            remaining_entries = join_null_safe(
                self.read(), removals, join_keys, "left_anti"
            )
            self._table.replace(remaining_entries.union(self._entries(additions)))
