"""Content digests for change detection on groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent hash that is sensitive to their values and duplicate counts."""
    return F.xxhash64(*partial_digests(*columns))


def partial_digests(*columns: str) -> list[Column]:
    """Return partial aggregates that ``merge_partial_digests`` combines into the ``content_digest`` of all rows."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    hash_sum = F.sum(F.shiftright(row_hash, 32))
    return [
        F.count("*").alias("digest_rows"),
        F.bit_xor(row_hash).alias("digest_bits"),
        hash_sum.alias("digest_sum"),
    ]


def merge_partial_digests() -> Column:
    """Aggregate rows of ``partial_digests`` into a single content digest."""
    return F.xxhash64(
        F.sum("digest_rows"), F.bit_xor("digest_bits"), F.sum("digest_sum")
    )
