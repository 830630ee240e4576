"""Estimates of final monthly totals, including late-arriving permits, by the chain ladder method (Mack, 1993).

Permits reach a feed weeks or months after their issue date, so recent months are undercounted relative to the survey.
The raw distribution of past delays understates the gap because it is right-truncated: recent permits with long delays
have not arrived yet. The chain ladder instead computes a development factor for each week of delay, using only permits
old enough for that delay to be observed. The product over the remaining weeks scales known counts to expected totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.arrays import explode_mappings
from plumbline.functions.cells import sum_counts, to_date
from plumbline.functions.file_names import week_monday
from plumbline.functions.paths import base_name, parent_folder
from plumbline.operators.joins import join_lookup
from plumbline.operators.projection import with_pushdown_barrier
from plumbline.operators.totals import PLACE_KEY
from plumbline.scratch import materialize

# Longer delays are treated as date errors.
SETTLED_AFTER_WEEKS = 60

_PLACE_MONTH_KEY = [*PLACE_KEY, "permit_month"]


def estimate_final_totals(
    modelled_df: DataFrame, settled_after_weeks: int = SETTLED_AFTER_WEEKS
) -> DataFrame:
    """Return ``permits``, ``dwellings``, ``expected_permits`` and ``expected_dwellings`` per place and month.

    Expected totals cover permits issued up to the end of their feed's latest week, whether or not they have arrived.
    Growth factors are estimated across all feeds. Records are not deduplicated. A record is counted without scaling if
    it has no date or weekly file, or is dated after that file's week or over ``settled_after_weeks`` before it. The same
    applies to records dated before their feed's first week: only the late ones are observed, which would inflate the factors.
    """
    if settled_after_weeks < 0:
        raise ValueError("settled_after_weeks must not be negative")
    counts_df = materialize(aggregate_by_delay(modelled_df, settled_after_weeks))
    factor = F.coalesce("factor", F.lit(1.0))
    # Safe to broadcast: the factors have at most one row per week up to settled_after_weeks.
    joined_df = counts_df.join(
        F.broadcast(compute_growth_factors(counts_df)), "age", "left"
    )
    return joined_df.groupBy(*_PLACE_MONTH_KEY).agg(
        F.sum("permits").alias("permits"),
        F.sum("dwellings").alias("dwellings"),
        F.sum(F.col("permits") * factor).alias("expected_permits"),
        F.sum(F.col("dwellings") * factor).alias("expected_dwellings"),
    )


def aggregate_by_delay(
    modelled_df: DataFrame, settled_after_weeks: int = SETTLED_AFTER_WEEKS
) -> DataFrame:
    """Count permits and dwellings by place, month, ``delay`` and ``age``.

    ``delay`` is the whole weeks from a permit's date to the end of its file's week, and ``age`` to the end of its feed's
    latest week, capped at ``settled_after_weeks``. Both are null if the delay is not usable for estimation.
    """
    path = F.col("source_file")
    feed_window = Window.partitionBy(parent_folder(F.col("source_file")))
    files_df = (
        modelled_df.select(path)
        .distinct()
        .withColumn("closing_day", F.date_add(week_monday(base_name(path)), 6))
    )
    feed_bounds = {
        "first_day": F.date_sub(F.min("closing_day").over(feed_window), 6),
        "latest_day": F.max("closing_day").over(feed_window),
    }
    parsed_df = modelled_df.select(
        *_PLACE_MONTH_KEY,
        path,
        "pmt_units",
        to_date(F.col("pmt_date")).alias("issued_on")
    )

    def weeks_until(date_col: str) -> Column:
        return F.floor(F.datediff(date_col, "issued_on") / 7)

    delay = weeks_until("closing_day")
    age = F.least(weeks_until("latest_day"), F.lit(settled_after_weeks))
    is_usable = delay.between(0, settled_after_weeks) & (
        F.col("issued_on") >= F.col("first_day")
    )
    joined_df = join_lookup(
        with_pushdown_barrier(parsed_df, "issued_on"),
        files_df.withColumns(feed_bounds),
        ["source_file"],
    )
    grouped = joined_df.groupBy(
        *_PLACE_MONTH_KEY,
        F.when(is_usable, delay).alias("delay"),
        F.when(is_usable, age).alias("age")
    )
    return grouped.agg(
        F.count("*").alias("permits"), sum_counts(F.col("pmt_units")).alias("dwellings")
    )


def compute_growth_factors(counts_df: DataFrame) -> DataFrame:
    """Compute the remaining growth ``factor`` for each ``age`` in the output of ``aggregate_by_delay``.

    A week of delay adds no growth if none of the permits old enough to observe it had arrived earlier.
    """
    permits = F.col("permits")
    week_window = Window.orderBy("week")
    events = explode_mappings(
        [
            {"week": F.col("delay"), "arrived": permits, "entering": permits},
            {
                "week": F.col("age"),
                "arrived": F.lit(0).cast("bigint"),
                "entering": -permits,
            },
        ]
    )
    events_by_week = counts_df.dropna(subset="delay").select(events).groupBy("week")
    weekly_totals_df = events_by_week.agg(
        F.sum("arrived").alias("arrived"), F.sum("entering").alias("entering")
    )
    # A permit counts in the denominator from the week after its delay through the week of its age. There is one row per week.
    prior_total = F.sum("entering").over(
        week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    log_growth_df = weekly_totals_df.withColumn(
        "step", F.log1p(F.try_divide("arrived", prior_total))
    )
    remaining_log_growth = F.sum("step").over(
        week_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return log_growth_df.select(
        F.col("week").alias("age"),
        F.exp(F.coalesce(remaining_log_growth, F.lit(0.0))).alias("factor"),
    )
