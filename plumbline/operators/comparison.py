"""Compare modelled permits with the survey."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.cells import sum_counts, to_count
from plumbline.operators import survey
from plumbline.operators.joins import Lookup, join_lookup
from plumbline.operators.projection import with_pushdown_barrier
from plumbline.schemas import UNIT_GROUPS

MATCH_KEY = ["jurisdiction", "permit_month", "state_fips", "county_fips"]
CELL_KEY = ["state_fips", "jurisdiction", "permit_month", "unit_group"]


def _expand_match_keys(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each report into one row per join key that a matching permit could have.

    A permit's missing state or county code acts as a wildcard. Also emitting each report with those codes blank
    allows a plain equi-join, so distinct places that share a name are never paired in the join.
    """

    def explode_with_blank(code_col: str) -> Column:
        return F.explode(
            F.when(F.col(code_col) != "", F.array(code_col, F.lit(""))).otherwise(
                F.array(F.lit(""))
            )
        )

    return (
        reports.withColumnsRenamed(
            {"file_name": "survey_file", "survey_date": "permit_month"}
        )
        .withColumn("jurisdiction", F.upper("place_name"))
        .withColumn("state_fips", explode_with_blank("state_code"))
        .withColumn("county_fips", explode_with_blank("county_code"))
        .select(*MATCH_KEY, *extra_cols)
    )


def pairs(modelled: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each row to every survey line for its place and month, taking the line's units for the row's unit group.

    Adds ``survey_file``, ``line_no`` and ``survey_value``. Unmatched rows are dropped. Both sides are
    shuffled directly into the join, so Spark can split partitions skewed by a high-volume place.
    """
    keyed = with_pushdown_barrier(modelled, *MATCH_KEY, "unit_group")
    survey_lines = _expand_match_keys(reports, "survey_file", "line_no", "figures")
    matched = keyed.filter(F.col("unit_group").isin(*UNIT_GROUPS)).join(
        survey_lines, MATCH_KEY
    )
    return matched.withColumn(
        "survey_value", survey.report_value(F.col("unit_group"), "Units")
    ).drop("figures")


def with_survey_totals(modelled: DataFrame, long_survey: DataFrame) -> DataFrame:
    """Add each row's number of matching lines in the long-format survey table and the sum of their units.

    The survey is pre-aggregated for only the keys present in ``modelled``. Each row then matches at most one total,
    and the rows are not shuffled as long as the totals are small enough to broadcast. Lines for unreferenced places
    are filtered out before each line is exploded into up to four keys.
    """
    join_keys = [*MATCH_KEY, "unit_group"]
    key_lookup = Lookup(modelled.select(*join_keys).distinct())
    places = key_lookup.rows.select(
        F.col("jurisdiction").alias("wanted_place")
    ).distinct()
    places = F.broadcast(places) if key_lookup.is_small else Lookup(places).join_side
    place_matches = F.upper("place_name") == F.col("wanted_place")
    units = long_survey.filter(F.col("measure") == "Units").join(
        places, place_matches, "left_semi"
    )
    totals = (
        _expand_match_keys(units, "unit_group", "value")
        .join(key_lookup.join_side, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("survey_matches"),
            F.sum(to_count(F.col("value"))).alias("survey_units"),
        )
    )
    return join_lookup(modelled, totals, join_keys, "left").fillna(0, "survey_matches")


def is_comparable() -> Column:
    """Return a predicate for permits that have a valid value in every ``CELL_KEY`` column."""
    has_place = (F.col("state_fips") != "") & (F.col("jurisdiction") != "")
    return (
        has_place
        & F.col("permit_month").isNotNull()
        & F.col("unit_group").isin(*UNIT_GROUPS)
    )


def to_survey_cells(survey_figures: DataFrame) -> DataFrame:
    """Project the current survey figures to the ``CELL_KEY`` columns and ``survey_units``."""
    cells = survey_figures.select(
        "state_code", F.upper("place_name"), "survey_date", "unit_group", "units"
    )
    return cells.toDF(*CELL_KEY, "survey_units")


def gap(modelled: DataFrame, survey_figures: DataFrame) -> DataFrame:
    """Compute permit dwellings minus survey units for every cell present on either side.

    The two sides are unioned and aggregated together, replacing an outer join with one partial aggregation.
    """
    permits = with_pushdown_barrier(modelled, *CELL_KEY).select(
        *CELL_KEY, "pmt_units", F.lit(True).alias("is_permit")
    )
    combined = permits.filter(is_comparable()).unionByName(
        to_survey_cells(survey_figures).withColumn("is_permit", F.lit(False)),
        allowMissingColumns=True,
    )
    presence = F.when(F.bool_and("is_permit"), "permits_only").when(
        F.bool_or("is_permit"), "both"
    )
    cells = combined.groupBy(*CELL_KEY).agg(
        presence.otherwise("survey_only").alias("presence"),
        F.count_if("is_permit").alias("permits"),
        sum_counts(F.col("pmt_units")).alias("dwellings"),
        F.sum("survey_units").alias("survey_units"),
    )
    return cells.withColumn("gap", F.col("dwellings") - F.col("survey_units"))


def coverage(gaps: DataFrame) -> DataFrame:
    """Compute, per state and month, the share of surveyed units in places with matching permits."""
    group_keys = ["state_fips", "permit_month"]
    place_totals = (
        gaps.filter(F.col("presence") != "permits_only")
        .groupBy(*group_keys, "jurisdiction")
        .agg(
            F.bool_or(F.col("presence") == "both").alias("is_covered"),
            F.coalesce(F.sum("survey_units"), F.lit(0)).alias("units"),
        )
    )
    state_totals = place_totals.groupBy(*group_keys).agg(
        F.count("*").alias("survey_places"),
        F.count_if("is_covered").alias("covered_places"),
        F.sum("units").alias("survey_units"),
        F.sum(F.when(F.col("is_covered"), F.col("units")).otherwise(0)).alias(
            "covered_units"
        ),
    )
    return state_totals.withColumn(
        "coverage", F.try_divide("covered_units", "survey_units")
    )


def estimate_nonresponse(gaps: DataFrame) -> DataFrame:
    """Estimate units from permits for the cells of surveyed places that have permits but no survey value.

    ``reason`` is ``no_report`` if the place submitted no report for that month, and ``no_figure`` if its
    report omits the units.
    """
    place_keys = ["state_fips", "jurisdiction"]
    is_reported = F.col("presence") != "permits_only"
    # A place has one row per month and unit group, so window partition size is bounded by the date range.
    flagged = gaps.withColumn(
        "is_surveyed", F.bool_or(is_reported).over(Window.partitionBy(*place_keys))
    )
    nonresponse = flagged.filter(
        F.col("is_surveyed") & F.col("survey_units").isNull() & (F.col("permits") > 0)
    )
    reason = F.when(is_reported, "no_figure").otherwise("no_report")
    return nonresponse.select(
        *CELL_KEY,
        reason.alias("reason"),
        "permits",
        F.col("dwellings").alias("estimated_units")
    )


def survey_places(reports: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``state_fips`` and uppercased ``place`` name in the survey."""
    places = reports.select(
        F.col("state_code").alias("state_fips"), F.upper("place_name").alias("place")
    )
    return places.dropna(subset="place").distinct()


def find_unmatched_jurisdictions(modelled: DataFrame, places: DataFrame) -> DataFrame:
    """Return jurisdictions that match no survey place in any state, with permit and file counts and month range."""
    per_file = modelled.groupBy("state", "jurisdiction", "source_file").agg(
        F.count("*").alias("permits"),
        F.min(F.col("permit_month").cast("int")).alias("first_month"),
        F.max(F.col("permit_month").cast("int")).alias("last_month"),
    )
    per_jurisdiction = per_file.groupBy("state", "jurisdiction").agg(
        F.sum("permits").alias("permits"),
        F.count("*").alias("files"),
        F.min("first_month").cast("string").alias("first_month"),
        F.max("last_month").cast("string").alias("last_month"),
    )
    jurisdiction = F.col("jurisdiction")
    return per_jurisdiction.filter(jurisdiction != "").join(
        places, jurisdiction == F.col("place"), "left_anti"
    )
