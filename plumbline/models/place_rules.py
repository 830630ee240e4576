"""Jurisdiction models backed by a lookup table. Register the returned rule under a version of your choice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.models import rules
from plumbline.models.registry import Rule
from plumbline.operators import fuzzy, geocoding
from plumbline.operators.joins import join_lookup
from plumbline.scratch import materialize


def _override_jurisdiction(df: DataFrame, override_col: str) -> DataFrame:
    return df.withColumn("jurisdiction", F.coalesce(override_col, "jurisdiction")).drop(
        override_col
    )


def nearest_survey_place_rule(
    places: DataFrame, max_distance: int = fuzzy.MAX_DISTANCE
) -> Rule:
    """Build a rule that corrects the default jurisdiction to the closest survey place within ``max_distance`` edits."""

    def rule(permits: DataFrame) -> DataFrame:
        default_df = rules.jurisdiction(permits)
        join_keys = ["state_fips", "jurisdiction"]
        matches = fuzzy.match_closest_places(
            materialize(fuzzy.count_permits_by_place(default_df)),
            materialize(places),
            max_distance,
        )
        corrections = matches.filter(F.col("distance") > 0).select(
            *join_keys, "matched_place"
        )
        return _override_jurisdiction(
            join_lookup(default_df, corrections, join_keys, "left"), "matched_place"
        )

    return rule


def address_lookup_rule(
    address_ranges: DataFrame, keys: Sequence[str] = ("record_id",)
) -> Rule:
    """Build a rule that geocodes each permit's address to a jurisdiction, falling back to the default if unresolved.

    ``keys`` must uniquely identify a permit; for ingested files, use ``file_id`` and ``row_no``.
    """

    def rule(permits: DataFrame) -> DataFrame:
        default_df = rules.jurisdiction(permits)
        reassigned = geocoding.geocode(default_df, address_ranges, keys).filter(
            F.col("geocode_status") == "reassigned"
        )
        joined = join_lookup(
            default_df, reassigned.select(*keys, "geocoded_jurisdiction"), keys, "left"
        )
        return _override_jurisdiction(joined, "geocoded_jurisdiction")

    return rule
