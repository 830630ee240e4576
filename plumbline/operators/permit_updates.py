"""Deduplication of resent permits and application of later corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.file_names import classify_release_name, week_sort_key
from plumbline.operators import permit_csv
from plumbline.operators.ordering import first_per_key

CURRENT_COLUMNS = [
    "record_id",
    "source_file",
    "pmt_date",
    "pmt_units",
    "pmt_value",
    "site_juris",
]

# The column that each kind of correction file overwrites.
CORRECTION_COLUMNS = {"imputation_files": "pmt_units", "issued_date_files": "pmt_date"}


def has_permit_id() -> Column:
    """Return a condition that is true when ``pmt_id`` is neither null nor empty."""
    return F.coalesce(F.col("pmt_id") != "", F.lit(False))


def latest_per_permit(records: DataFrame, *within: str) -> DataFrame:
    """Return each ``pmt_id``'s record from the latest week, with ``times_sent`` summed over all its records.

    Accepts raw records or its own output, in any order, so it can also compact a stored table. Columns in
    ``within`` are added to the grouping key.
    """
    times_sent = F.col("times_sent") if "times_sent" in records.columns else F.lit(1)
    version = F.struct(
        week_sort_key(F.col("source_file")).alias("week"), *CURRENT_COLUMNS
    )
    return (
        records.filter(has_permit_id())
        .groupBy("pmt_id", *within)
        .agg(F.max(version).alias("current"), F.sum(times_sent).alias("times_sent"))
        .select(
            "pmt_id", *[f"current.{name}" for name in CURRENT_COLUMNS], "times_sent"
        )
    )


def deduplicate_permits(permits_df: DataFrame) -> DataFrame:
    """Return the latest record for each permit, with all columns. Records without an id are all kept."""
    latest_first = (week_sort_key(F.col("source_file")).desc(), F.desc("record_id"))
    latest_df = first_per_key(
        permits_df.filter(has_permit_id()), ["pmt_id"], *latest_first
    )
    return latest_df.union(permits_df.filter(~has_permit_id()))


def select_latest_corrections(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per corrected ``pmt_id``, with its latest ``new_pmt_units`` and ``new_pmt_date``."""
    files_df = deliveries_df.withColumn(
        "kind", classify_release_name(F.col("file_name"))
    ).filter(F.col("kind").isin(*CORRECTION_COLUMNS))
    records_df = permit_csv.records(
        files_df,
        ["kind", "modified_at", "file_id"],
        ["pmt_id", *CORRECTION_COLUMNS.values()],
    )

    def latest_value(kind: str, column: str) -> Column:
        is_applicable = (
            (F.col("kind") == kind) & (F.col(column) != "") & (F.col("pmt_id") != "")
        )
        return F.max_by(
            column, F.when(is_applicable, F.struct("modified_at", "file_id", "row_no"))
        ).alias(f"new_{column}")

    corrections_df = records_df.groupBy("pmt_id").agg(
        *[latest_value(kind, column) for kind, column in CORRECTION_COLUMNS.items()]
    )
    return corrections_df.dropna(how="all", subset=["new_pmt_units", "new_pmt_date"])


def apply_corrections(permits_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Apply unit and date corrections to the permits, and flag where each was applied."""
    updates = {
        column: F.coalesce(f"new_{column}", column)
        for column in CORRECTION_COLUMNS.values()
    }
    flags = {
        "units_corrected": F.isnotnull("new_pmt_units"),
        "date_corrected": F.isnotnull("new_pmt_date"),
    }
    corrected_df = permits_df.join(corrections_df, "pmt_id", "left").withColumns(
        updates | flags
    )
    return corrected_df.select(*permits_df.drop(*flags).columns, *flags)
