"""Skew-tolerant row numbering and lag over ordered groups of any size.

A window function sorts each group in one task, which fails when one file or site holds much of the table.
Here each group is split into ordered buckets. Windows run within buckets, and values from preceding buckets
come from a table with one row per bucket. No step depends on how rows are partitioned, so results are
deterministic across task retries. Group columns must not be null.

Left joins ensure that the input rows are never the broadcast side and stay partitioned by bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.scratch import materialize

# A block spans from 2**14 to 2**22 ids. Its size is based on a rough estimate and does not affect results.
_BLOCK_BITS = (14, 22)
_STORED_BYTES_PER_ROW = 32
_BLOCKS_PER_CORE = 4


def id_block(df: DataFrame, id_col: str) -> Column:
    """Assign each row to a block of consecutive unique ids, used to split a large group across tasks.

    Block size scales with the input: small enough to use every core, and large enough to avoid small files.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
    estimated_rows = input_bytes // _STORED_BYTES_PER_ROW
    rows_per_block = estimated_rows // (
        _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return F.shiftright(
        id_col, min(max(rows_per_block.bit_length(), _BLOCK_BITS[0]), _BLOCK_BITS[1])
    )


def rebalance(
    df: DataFrame, keys: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Shuffle by ``keys`` into evenly sized partitions. Skewed keys are split, by blocks of ``id_col`` if given."""
    if id_col is None:
        return df.hint("rebalance", *keys)
    return (
        df.withColumn("id_block", id_block(df, id_col))
        .hint("rebalance", *keys, "id_block")
        .drop("id_block")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    buckets: Sequence[Column],
    output_col: str,
    condition: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each group, ordered by ``buckets`` and then ``order_cols``.

    ``buckets`` go from coarse to fine. If ``condition`` is given, only preceding rows that satisfy it are counted.
    """
    bucket_cols = [f"bucket_{level}" for level in range(len(buckets))]
    bucketed_df = df.withColumns(dict(zip(bucket_cols, buckets)))
    row_count = F.count("*") if condition is None else F.count_if(condition)
    sizes_df = bucketed_df.groupBy(*group_cols, *bucket_cols).agg(
        row_count.alias("bucket_rows")
    )
    window = (
        Window.partitionBy(*group_cols, *bucket_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn("in_bucket", row_count.over(window))
        .join(
            _compute_bucket_offsets(sizes_df, group_cols, bucket_cols),
            [*group_cols, *bucket_cols],
            "left",
        )
        .select(
            *df.columns, (F.col("rows_before") + F.col("in_bucket")).alias(output_col)
        )
    )


def _compute_bucket_offsets(
    sizes_df: DataFrame, group_cols: Sequence[str], bucket_cols: Sequence[str]
) -> DataFrame:
    *parent_cols, leaf_col = bucket_cols
    running_total = F.sum("bucket_rows").over(
        Window.partitionBy(*group_cols, *parent_cols).orderBy(leaf_col)
    )
    offsets_df = sizes_df.select(
        *group_cols,
        *bucket_cols,
        (running_total - F.col("bucket_rows")).alias("rows_before"),
    )
    if not parent_cols:
        return offsets_df
    parent_sizes_df = sizes_df.groupBy(*group_cols, *parent_cols).agg(
        F.sum("bucket_rows").alias("bucket_rows")
    )
    parent_offsets_df = _compute_bucket_offsets(
        parent_sizes_df, group_cols, parent_cols
    ).withColumnRenamed("rows_before", "rows_outside")
    return offsets_df.join(parent_offsets_df, [*group_cols, *parent_cols]).select(
        *group_cols,
        *bucket_cols,
        (F.col("rows_before") + F.col("rows_outside")).alias("rows_before"),
    )


def with_file_row_number(permits_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each ``source_file``, ordered by ``record_id``.

    With two levels of buckets, no window partition exceeds 2**26 rows even if the ids are sparse.
    """
    buckets = [F.shiftright("record_id", 40), id_block(permits_df, "record_id")]
    return with_row_number(
        permits_df, ["source_file"], ["record_id"], buckets, output_col
    )


def with_range_bucket(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add ``range_no``, a bucket number that is non-decreasing along ``order_cols``, for any data distribution.

    Range bounds are sampled, so buckets are of similar size even if most rows share one date or timestamp. The result
    is materialized because resampling would assign different bucket numbers.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def with_ordered_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each group. ``order_cols`` must have no ties."""
    return with_row_number(
        with_range_bucket(df, *group_cols, *order_cols),
        group_cols,
        order_cols,
        [F.col("range_no")],
        output_col,
    ).drop("range_no")


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the previous row's ``value_col``, or null for a group's first row. Values must not be null."""
    bucketed_df = df.withColumn("bucket", bucket)
    previous_bucket_value = F.lag("last_value").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    carryover_df = (
        bucketed_df.groupBy(*group_cols, "bucket")
        .agg(F.max_by(value_col, F.struct(*order_cols)).alias("last_value"))
        .select(*group_cols, "bucket", previous_bucket_value.alias("carried"))
    )
    lag_in_bucket = F.lag(value_col).over(
        Window.partitionBy(*group_cols, "bucket").orderBy(*order_cols)
    )
    return (
        bucketed_df.withColumn("in_bucket", lag_in_bucket)
        .join(carryover_df, [*group_cols, "bucket"], "left")
        .select(*df.columns, F.coalesce("in_bucket", "carried").alias(output_col))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the first row per key. Each task deduplicates before the shuffle, so skewed keys are safe."""
    # Leading with the hash lets the sort compare integers instead of keys with a long common prefix.
    rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_cols)
    )
    return (
        df.withColumn("rank_in_key", rank)
        .filter(F.col("rank_in_key") == 1)
        .drop("rank_in_key")
    )
