"""Shared DataFrame helpers for the corpus operators: reading inputs, materialising results and Arrow batching."""

import math
import os
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm.ranges import find_run_starts
from plumbline.scratch import materialize, new_scratch_path, released_afterwards
from plumbline.session import rebind_to_session, session_with_settings
from plumbline.sources.tables import ensure_parallelism, table_path

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times larger than the text, so Python processes it in batches of about this size.
BATCH_BYTES = 2 << 20

# Spark's default batch sizes suit narrow rows. Thousands of full texts per batch strain a small executor's memory.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Query = Callable[[SparkSession, str], DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` or ``embeddings`` with enough parallelism for expensive per-row processing."""
    return ensure_parallelism(spark.read.parquet(table_path(data_dir, name)))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as raw bytes, for operations that don't need to decode it."""
    return text_or_empty().cast("binary").alias("text")


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, for operations that decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents even when ids are null or duplicated."""
    return [
        F.coalesce(F.col("doc_id"), F.lit(0)).alias("key_id"),
        F.xxhash64("doc_id", text_or_empty()).alias("key_hash"),
    ]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def corpus_session(spark: SparkSession) -> SparkSession:
    """Return a session derived from ``spark`` that cleans up its shuffle files after each action.

    It uses small Parquet reader and Arrow batches, unless those sizes are already set on ``spark``.
    """
    batch_conf = {
        key: spark.conf.get(key, default) for key, default in _SMALL_BATCH_CONF.items()
    }
    return session_with_settings(spark, batch_conf | _SHUFFLE_CLEANUP_CONF)


def in_corpus_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` so that it and any DataFrames derived from it run in a ``corpus_session``."""
    return rebind_to_session(corpus_session(df.sparkSession), df)


def corpus_query(query: Query) -> Query:
    """Decorate a query to run in a ``corpus_session`` and rebind its result to the caller's session."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return rebind_to_session(spark, query(corpus_session(spark), data_dir))

    return wrapper


def store(df: DataFrame, path: str | None = None, **options: str | int) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up the shuffle files used to compute it."""
    return rebind_to_session(
        df.sparkSession, materialize(in_corpus_session(df), path, **options)
    )


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``job``, then delete the intermediate results it wrote."""
    result_path = new_scratch_path(spark, "result")
    with released_afterwards(spark):
        return store(job(), result_path)


def split_into_blocks(
    df: DataFrame, row_hash: Column, row_bytes: Column, block_bytes: int
) -> list[DataFrame]:
    """Hash-partition a materialised DataFrame into blocks that each fit in ``block_bytes`` or hold a single row."""
    n_blocks = 1
    while True:
        block_id = F.pmod(row_hash, F.lit(n_blocks))
        sizes = (
            df.groupBy(block_id)
            .agg(F.sum(row_bytes).alias("size"), F.count("*").alias("rows"))
            .where("rows > 1")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [df.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * max_size / block_bytes)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``BATCH_BYTES`` each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = find_run_starts(
        (np.cumsum(lengths, dtype=np.int64) - lengths) // BATCH_BYTES
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of ``df``, whose ``text`` must be non-null. ``func`` returns the ``schema`` columns."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(batch["text"]):
                yield pa.record_batch(
                    list(func(batch[batch_slice])), schema=output_schema
                )

    return df.mapInArrow(apply, schema)
