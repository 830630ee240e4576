"""Fuzzy matching of place names by edit distance, using blocking to avoid a cross join.

Each name gets blocking keys such that any two names within the maximum distance share at least one. Only names
that share a key are compared, so the result is exact and the cost scales with the number of candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2

# Deletion keys are the most selective, but their number grows polynomially with a name's length.
_MAX_DELETION_KEY_LENGTH = 40


def _deletion_blocking_keys(
    names_df: DataFrame, name_col: str, max_distance: int
) -> DataFrame:
    """Generate blocking keys by deleting up to ``max_distance`` characters from each name.

    Names within that distance share at least one such variant. To avoid duplicate variants, deletions go from
    right to left and remove only the last of a run of equal characters. Position 0 deletes nothing.
    """
    variant, position = F.col("rest"), F.col("at")
    variants_df = names_df.withColumns(
        {"rest": F.col(name_col), "at": F.length(name_col) + 1}
    )
    for _ in range(max_distance):
        variants_df = (
            variants_df.withColumn(
                "at",
                F.explode(F.sequence(F.lit(0), F.greatest(position - 1, F.lit(0)))),
            )
            .filter(
                (position == 0)
                | (
                    F.substring(variant, position, 1)
                    != F.substring(variant, position + 1, 1)
                )
            )
            .withColumn(
                "rest",
                F.concat(
                    F.left(variant, position - 1), F.substr(variant, position + 1)
                ),
            )
        )
    return variants_df.select(*names_df.columns, F.xxhash64(variant).alias("key"))


def _segment_blocking_keys(
    names_df: DataFrame, name_col: str, max_distance: int, max_offset: int
) -> DataFrame:
    """Generate blocking keys by splitting each name into ``max_distance + 1`` segments.

    At least one segment is unchanged after ``max_distance`` edits. One join side emits its own segments
    (``max_offset`` 0). The other emits the substrings at every position a segment could have shifted to,
    for every possible length of the matching name (``max_offset`` equal to ``max_distance``).
    """
    num_segments = max_distance + 1
    offsets = F.sequence(F.lit(-max_offset), F.lit(max_offset))
    length = F.length(name_col) + F.col("longer_by")
    segment = F.col("segment")

    def start_of(index: Column) -> Column:
        return F.floor(length * index / num_segments).cast("int")

    segment_text = F.substr(
        name_col,
        start_of(segment) + F.col("moved_by") + 1,
        start_of(segment + 1) - start_of(segment),
    )
    return (
        names_df.withColumn("longer_by", F.explode(offsets))
        .withColumn("moved_by", F.explode(offsets))
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .select(
            *names_df.columns, F.xxhash64(length, segment, segment_text).alias("key")
        )
    )


def _with_blocking_keys(
    df: DataFrame, name_col: str, max_distance: int, max_offset: int
) -> DataFrame:
    repartitioned_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    short_df = repartitioned_df.filter(
        F.length(name_col) <= _MAX_DELETION_KEY_LENGTH + max_offset
    )
    long_df = repartitioned_df.filter(
        F.length(name_col) > _MAX_DELETION_KEY_LENGTH - max_offset
    )
    return _deletion_blocking_keys(short_df, name_col, max_distance).union(
        _segment_blocking_keys(long_df, name_col, max_distance, max_offset)
    )


def match_closest_places(
    names_df: DataFrame, places_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Match each distinct (``state_fips``, ``jurisdiction``) to the closest ``place`` in its state.

    Adds ``matched_place`` and the Levenshtein ``distance``, both null if no place is within
    ``max_distance``. Ties go to the name that sorts first. Both inputs are read more than once.
    """
    join_keys = ["state_fips", "jurisdiction"]
    reference_df = places_df.select(
        "state_fips", F.col("place").alias("jurisdiction"), "place"
    )
    unmatched_df = names_df.select(*join_keys).join(
        reference_df, join_keys, "left_anti"
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by exploding keys, so a broadcast is unsafe.
    candidates_df = _with_blocking_keys(
        unmatched_df, "jurisdiction", max_distance, max_distance
    ).join(
        _with_blocking_keys(places_df, "place", max_distance, 0).hint("merge"),
        ["key", "state_fips"],
    )
    distance = F.levenshtein("jurisdiction", "place", max_distance)
    best_matches_df = (
        candidates_df.select(*reference_df.columns)
        .union(reference_df)
        .filter(distance >= 0)
        .groupBy(*join_keys)
        .agg(
            F.min(
                F.struct(
                    distance.alias("distance"), F.col("place").alias("matched_place")
                )
            ).alias("nearest")
        )
    )
    return names_df.join(best_matches_df, join_keys, "left").select(
        *names_df.columns, "nearest.matched_place", "nearest.distance"
    )


def count_permits_by_place(modelled_df: DataFrame) -> DataFrame:
    """Count ``permits`` per non-empty state code and jurisdiction name."""
    valid_df = modelled_df.filter(
        (F.col("state_fips") != "") & (F.col("jurisdiction") != "")
    )
    return valid_df.groupBy("state_fips", "jurisdiction").agg(
        F.count("*").alias("permits")
    )
