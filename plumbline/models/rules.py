"""Rule-based models. Each rule takes a permits DataFrame and returns it with derived columns added."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.cells import format_year_month, to_date, to_number
from plumbline.schemas import UNIT_GROUPS

# Unit groups for permits the survey doesn't count: zero dwellings, and a missing or invalid unit count.
NO_UNITS, UNKNOWN_UNITS = "0", "unknown"


def permit_month(permits: DataFrame) -> DataFrame:
    """Add the issue month as ``YYYYMM``, or null if the date cannot be parsed."""
    return permits.withColumn(
        "permit_month", format_year_month(to_date(F.col("pmt_date")))
    )


def unit_group(permits: DataFrame) -> DataFrame:
    """Bucket the unit count into the survey's size groups. The result is never null."""
    units = to_number(F.col("pmt_units"))
    one, two, three_or_four, five_or_more = UNIT_GROUPS
    group = (
        F.when(units == 0, NO_UNITS)
        .when(units == 1, one)
        .when(units == 2, two)
        .when(units.between(3, 4), three_or_four)
        .when(units >= 5, five_or_more)
        .otherwise(UNKNOWN_UNITS)
    )
    return permits.withColumn("unit_group", group)


def jurisdiction(permits: DataFrame) -> DataFrame:
    """Add the uppercased jurisdiction and state, and the state and county FIPS codes (``""`` if missing)."""
    input_cols = {name.lower() for name in permits.columns}
    fips_cols = {
        name: (
            F.coalesce(F.col(source_col).cast("string"), F.lit(""))
            if source_col in input_cols
            else F.lit("")
        )
        for name, source_col in (
            ("state_fips", "site_state_fips"),
            ("county_fips", "site_cnty_fips"),
        )
    }
    return permits.withColumns(
        {
            "jurisdiction": F.upper("site_juris"),
            "state": F.upper("site_state"),
            **fips_cols,
        }
    )


def permit_dwellings(permits: DataFrame) -> DataFrame:
    """Add the raw unit count, replacing nulls with ``"0"``."""
    return permits.withColumn("permit_dwellings", F.coalesce("pmt_units", F.lit("0")))


def jurisdiction_without_city_prefix(permits: DataFrame) -> DataFrame:
    """Experimental: apply the default jurisdiction rule, then trim spaces and strip a leading ``CITY OF``."""
    return jurisdiction(permits).withColumn(
        "jurisdiction", F.regexp_replace(F.trim("jurisdiction"), r"\ACITY OF ", "")
    )


def unit_group_with_blank_as_one(permits: DataFrame) -> DataFrame:
    """Experimental: apply the default unit group rule, treating a null or empty unit count as one unit."""
    group = F.when(F.col("pmt_units") != "", F.col("unit_group")).otherwise(
        UNIT_GROUPS[0]
    )
    return unit_group(permits).withColumn("unit_group", group)


def apply_default_rules(permits: DataFrame) -> DataFrame:
    """Apply all four default rules. Spark prunes any output columns that are not used."""
    return permit_dwellings(jurisdiction(unit_group(permit_month(permits))))
