"""Bin-pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned for the whole corpus from a length histogram. The
plan numbers the slots of each length, Spark numbers the pieces, and the two are joined on length and slot number.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm.bin_plan import BinGroup, plan_bins
from plumbline.llm.frames import arrow_schema, shuffle_partitions, store
from plumbline.operators.joins import join_lookup

# Rows with more duplicates than this are salted so that several tasks number them.
DUPLICATES_PER_TASK = 1024

_PARTITION_COLUMNS = ["part", "crowd", "salt"]
_SLOTS_SCHEMA = "length bigint, first_slot bigint, slots bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` so that no sequence exceeds ``capacity``.

    Each ``length`` must be from 1 to ``capacity``. Sequences are numbered from 0 and filled from offset 0 without gaps.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are passed through. Duplicate rows each
    get their own slot. Pieces of equal length are assigned to slots by row hash, so the result is deterministic.
    """
    partitioned = _assign_partitions(pieces.drop("sequence_id", "offset"))
    partition_counts = partitioned.groupBy("length", *_PARTITION_COLUMNS).agg(
        F.count("*").alias("pieces")
    )
    partition_offset = F.sum("pieces").over(
        Window.partitionBy("length").orderBy(*_PARTITION_COLUMNS)
    ) - F.col("pieces")
    partition_counts = store(partition_counts.withColumn("before", partition_offset))

    # Use the active session: createDataFrame on a job's own session would make that one active for all other callers.
    slots = SparkSession.active().createDataFrame(
        _build_slot_table(
            plan_bins(_length_histogram(partition_counts, capacity), capacity)
        ),
        _SLOTS_SCHEMA,
    )
    slot = (
        F.col("before")
        + F.row_number().over(
            Window.partitionBy("length", *_PARTITION_COLUMNS).orderBy("lot")
        )
        - 1
    )
    numbered = partitioned.join(
        partition_counts, ["length", *_PARTITION_COLUMNS]
    ).withColumn("slot", slot)
    joined = join_lookup(numbered, slots, ["length"]).withColumn(
        "place", F.col("slot") - F.col("first_slot")
    )
    return joined.filter("place >= 0 AND place < slots").selectExpr(
        "piece.*",
        "first_sequence + place div per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated token ``ids`` and the pieces' ``offsets``.

    The offsets mark the boundaries that attention must not cross. Each group holds at most one sequence's tokens.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _assign_partitions(pieces: DataFrame) -> DataFrame:
    """Return each ``piece`` with its ``length``, row hash (``lot``) and the partition columns used to number it.

    Lengths can be heavily skewed, especially towards full capacity, so each length is hash-partitioned into one
    partition per task. Duplicate rows share a hash. A hot hash (``crowd``) is salted across consecutive partitions of
    its own; its rows are identical, so it doesn't matter which goes where.
    """
    n_partitions = F.lit(shuffle_partitions(pieces.sparkSession))
    df = pieces.select(F.struct("*").alias("piece"), F.col("length").cast("bigint"))
    row_hash = F.xxhash64(F.col("piece").cast("string"))
    salt = F.pmod(F.monotonically_increasing_id(), n_partitions)
    df = store(df.withColumns({"lot": row_hash, "salt": salt}))
    hot_keys = (
        df.groupBy("lot")
        .count()
        .filter(F.col("count") > DUPLICATES_PER_TASK)
        .selectExpr("lot", "lot AS crowd")
    )
    df = join_lookup(df, hot_keys, ["lot"], "left")
    hot_key_salt = F.when(F.col("crowd").isNotNull(), F.col("salt"))
    return df.withColumns(
        {"part": F.pmod("lot", n_partitions), "salt": hot_key_salt}
    ).fillna(0, ["crowd", "salt"])


def _length_histogram(partition_counts: DataFrame, capacity: int) -> np.ndarray:
    """Return the number of pieces of each length. Only these counts are collected to the driver."""
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, n_pieces in (
        partition_counts.groupBy(valid_length).agg(F.sum("pieces")).collect()
    ):
        if length is None:
            raise ValueError(f"{n_pieces} pieces have no length from 1 to {capacity}")
        counts[length] = n_pieces
    return counts


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Build one row per length in each bin layout, with the slot and sequence ranges it covers."""
    schema = arrow_schema(_SLOTS_SCHEMA)
    rows, next_slot, first_sequence = [], Counter(), 0
    for bin_group in plan:
        offset = 0
        for length, per_sequence in bin_group.layout:
            rows.append(
                (
                    length,
                    next_slot[length],
                    per_sequence * bin_group.count,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_slot[length] += per_sequence * bin_group.count
            offset += per_sequence * length
        first_sequence += bin_group.count
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
