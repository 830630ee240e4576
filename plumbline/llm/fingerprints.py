"""Bottom-k sketches of word shingles (Broder, 1997), using only built-in Spark SQL functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a shingle set. A sketch with fewer than ``k``
hashes contains the entire set, so its estimates are exact. Sketches must use the same ``k`` to be merged or compared.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.frames import WORD_PATTERN

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
# Texts are sketched in chunks of this many shingles, so the shingle hash arrays don't grow with text length.
SHINGLES_PER_CHUNK = 4096


def sketch(
    text: Column,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    part_shingles: int = SHINGLES_PER_CHUNK,
) -> Column:
    """Compute the sketch of a text by merging the sketches of its chunks.

    Words are not normalised, and the whitespace between them is ignored. A text with fewer than ``shingle_words`` words
    yields a single shingle. A text that is null or has no words yields an empty sketch.
    """

    def sketch_words(hashes: Column) -> Column:
        last_start = F.greatest(F.size(hashes) - shingle_words + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + part_shingles - 1, last_start)
            )
            return merge(
                acc,
                F.transform(
                    starts,
                    lambda start: F.xxhash64(F.slice(hashes, start, shingle_words)),
                ),
                k,
            )

        empty_sketch = F.array().cast("array<bigint>")
        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(part_shingles))
        return F.when(
            F.size(hashes) > 0, F.aggregate(chunk_starts, empty_sketch, merge_chunk)
        ).otherwise(empty_sketch)

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), sketch_words
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality from the fraction of the hash space below the ``k``-th hash of its sketch."""
    fraction = (
        F.try_element_at(hashes, F.lit(k)).cast("decimal(21,0)")
        + F.expr(f"{2**63 + 1}BD")
    ).cast("double") / 2.0**64
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(
        F.greatest((k - 1) / fraction, F.lit(float(k)))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets from their sketches. Return 1 if both are empty."""
    return _overlap_fraction(F.array_union(left, right), left, right, k, F.lit(1.0))


def estimate_containment(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``left`` that is contained in ``right``. Return 1 if ``left`` is empty.

    The result is null if ``right`` is so much larger that no hash of ``left`` falls within the range its sketch covers.
    """
    return _overlap_fraction(left, left, right, k, F.when(F.size(left) == 0, 1.0))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))), ""
    )


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``distinct_shingles`` for each row, without a shuffle.

    Duplicate rows and null ids are preserved, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    sketches = documents.select(
        "doc_id", sketch(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches_by(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group into one ``sketch``, for example per book or per source.

    Null keys form their own group, and null sketches are treated as empty. Each task emits at most ``k`` hashes per
    group, regardless of the group's size.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def _overlap_fraction(
    hashes: Column, left: Column, right: Column, k: int, default: Column
) -> Column:
    """Return the fraction of ``hashes`` found in both sketches, counting only the hash range that both cover."""
    threshold = F.least(
        F.try_element_at(left, F.lit(k)),
        F.try_element_at(right, F.lit(k)),
        F.lit(2**63 - 1),
    )
    sample_size = _evaluate_once(
        threshold,
        lambda max_hash: F.size(F.filter(hashes, lambda value: value <= max_hash)),
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), sample_size), default
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referencing it inside a lambda would recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
