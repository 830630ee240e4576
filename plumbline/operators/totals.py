"""Totals over modelled permits. All use partial aggregation, so skew towards one place adds no cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.cells import sum_counts, to_count, to_date
from plumbline.functions.file_names import week_monday
from plumbline.functions.paths import base_name
from plumbline.operators.joins import join_lookup
from plumbline.operators.projection import with_pushdown_barrier

PLACE_KEY = ["state", "jurisdiction"]
MONTHLY_GRAIN = [*PLACE_KEY, "permit_month", "unit_group"]

# Predicted labels for the type of construction that the survey covers.
NEW_HOUSING_CATEGORY = "New Construction"
NEW_HOUSING_CLASS = "Residential"

LATE_AFTER_DAYS = 30


def _file_week_start() -> Column:
    return week_monday(base_name(F.col("source_file")))


def compute_monthly_totals(modelled: DataFrame) -> DataFrame:
    """Aggregate permits, dwellings and value at the survey's grain. Supports batch and streaming input."""
    return modelled.groupBy(*MONTHLY_GRAIN).agg(
        F.count("*").alias("permits"),
        sum_counts(F.col("pmt_units")).alias("dwellings"),
        sum_counts(F.col("pmt_value")).alias("total_value"),
    )


def compute_new_housing_totals(labelled: DataFrame) -> DataFrame:
    """Count permits and dwellings per place and month, both overall and for new residential construction."""
    is_new_housing = (F.col("pred_category") == NEW_HOUSING_CATEGORY) & (
        F.col("pred_class") == NEW_HOUSING_CLASS
    )
    with_units = labelled.withColumn(
        "units", F.coalesce(to_count(F.col("pmt_units")), F.lit(0))
    )
    return with_units.groupBy(*PLACE_KEY, "permit_month").agg(
        F.count("*").alias("permits"),
        F.sum("units").alias("dwellings"),
        F.count_if(is_new_housing).alias("new_permits"),
        F.sum(F.when(is_new_housing, F.col("units")).otherwise(0)).alias(
            "new_dwellings"
        ),
    )


def compute_reporting_lag(modelled: DataFrame) -> DataFrame:
    """Summarize, per place, the lag in days from a permit's date to the end of its source file's week.

    Percentiles are exact. They are computed from a histogram of lag days, so each window partition is
    bounded by the number of distinct lags rather than the number of permits.
    """
    lag, valid_count = F.col("lag"), F.col("on_time")
    files = (
        modelled.select("source_file")
        .distinct()
        .withColumn("closing_day", F.date_add(_file_week_start(), 6))
    )
    lag_days = F.datediff("closing_day", to_date(F.col("pmt_date"))).alias("lag")
    lags = with_pushdown_barrier(
        join_lookup(modelled, files, ["source_file"]).select(*PLACE_KEY, lag_days),
        "lag",
    ).dropna(subset="lag")
    histogram = (
        lags.groupBy(*PLACE_KEY, lag)
        .count()
        .withColumn("on_time", F.when(lag >= 0, F.col("count")).otherwise(0))
    )
    place_window = Window.partitionBy(*PLACE_KEY)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(valid_count).over(place_window.orderBy(lag)),
            "in_all": F.sum(valid_count).over(place_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                (lag >= 0) & (100 * F.col("so_far") >= percent * F.col("in_all")), lag
            )
        )

    return cumulative.groupBy(*PLACE_KEY).agg(
        F.sum(valid_count).alias("permits"),
        F.sum(F.col("count") - valid_count).alias("future_dated"),
        F.sum(F.when(lag > LATE_AFTER_DAYS, valid_count).otherwise(0)).alias(
            "over_30_days"
        ),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(90).alias("p90_lag"),
        lag_percentile(100).alias("max_lag"),
    )


def compute_weekly_running_totals(modelled: DataFrame) -> DataFrame:
    """Compute weekly running totals for each state and permit month.

    Records are aggregated per file before the file name is parsed, and the window runs over one row per week.
    """
    month_key = ["state", "permit_month"]
    per_file = modelled.groupBy(*month_key, "source_file").agg(
        F.count("*").alias("permits"), sum_counts(F.col("pmt_units")).alias("dwellings")
    )
    per_week = (
        with_pushdown_barrier(
            per_file.withColumn("week_monday", _file_week_start()),
            "permit_month",
            "week_monday",
        )
        .dropna(subset=["permit_month", "week_monday"])
        .groupBy(*month_key, "week_monday")
        .agg(
            F.sum("permits").alias("added_permits"),
            F.sum("dwellings").alias("dwellings"),
        )
    )
    month_window = Window.partitionBy(*month_key)
    running_window = month_window.orderBy("week_monday")
    permit_sum = F.sum("added_permits")
    return per_week.select(
        *month_key,
        "week_monday",
        "added_permits",
        permit_sum.over(running_window).alias("permits_so_far"),
        F.sum("dwellings").over(running_window).alias("dwellings_so_far"),
        (permit_sum.over(running_window) / permit_sum.over(month_window)).alias(
            "share_of_final"
        ),
    )
